"""Helpers for referencing columns and quoting SQL identifiers and literals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str
type Names = str | Sequence[str]


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def as_expression(value: Column | str) -> Column:
    """Convert a SQL string, such as a condition from config, to a Column. Columns are returned unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def as_list(names: Names) -> list[str]:
    """Normalize a single column name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def quoted(name: str) -> str:
    """Quote a name as a single identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_list(names: Names) -> str:
    return ", ".join(map(quoted, as_list(names)))


def sql_text(value: str | None) -> str:
    """Return a SQL string literal, or NULL for None. ``${`` is also escaped to prevent Spark variable substitution."""
    if value is None:
        return "NULL"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def packed(names: Names) -> Column:
    """Pack columns into a struct. Structs compare field by field, with nulls first."""
    return F.expr(f"struct({quoted_list(names)})")
