"""Entry point for ``python -m martwright JOB ...`` and ``spark-submit``."""

import sys

from martwright.retail.cli import main

if __name__ == "__main__":
    sys.exit(main())
