"""Reference SQL for each job's expected output, stored in ``.sql`` files next to the job code.

The statements run in DuckDB against the raw tables and favour clarity over speed. Tests compare each
job's output with its statement. ``@name`` references another statement, which is inlined as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_FOLDER = Path(__file__).parent
_STATEMENT_REFERENCE = re.compile(r"(?<=\s)@([a-z0-9_]+)")


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and recursively inline the statements it references."""
    (path,) = _FOLDER.rglob(f"{name}.sql")
    return _STATEMENT_REFERENCE.sub(
        lambda match: f"({load_statement(match[1])})",
        path.read_text(encoding="utf-8").strip(),
    )


def statement_names() -> list[str]:
    return sorted(path.stem for path in _FOLDER.rglob("*.sql"))
