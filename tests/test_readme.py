"""Check that the README examples run as written."""

from __future__ import annotations

import re
from pathlib import Path
from unittest import mock

README = Path(__file__).parents[1] / "README.md"


def test_readme_examples_run(spark, sample_dir, tmp_path):
    code = "\n".join(
        re.findall(
            r"```python\n(.*?)```", README.read_text(encoding="utf-8"), re.DOTALL
        )
    )
    namespace = {}
    with mock.patch("martwright.session.build_session", return_value=spark):
        exec(
            code.replace("/data/raw", sample_dir).replace(
                "/data/warehouse", str(tmp_path)
            ),
            namespace,
        )
    assert (
        namespace["located"].count() == namespace["source"].read("raw_orders").count()
    )
    assert spark.table("shop_marts.spend").count() > 0
