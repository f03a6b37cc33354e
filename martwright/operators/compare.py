"""Compare two tables or query results using null-safe equality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.names import Names, as_list, quoted, sql_text
from martwright.operators.dedupe import deduplicate_strict
from martwright.operators.merge import join_old_and_new


def diff_rows(
    a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return rows that occur more often on one ``side``, with the ``surplus`` count. Empty if the inputs are equal."""
    return (
        _count_occurrences(a, b, columns)
        .where("_in_a != _in_b")
        .selectExpr(
            "* EXCEPT (_in_a, _in_b)",
            "if(_in_a > _in_b, 'a', 'b') AS side",
            "abs(_in_a - _in_b) AS surplus",
        )
    )


def summarize_diff(
    a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Count the rows in both inputs, only in ``a`` and only in ``b``. Duplicate rows are matched one to one."""
    stack_expr = """stack(3, true, true, shared,
                               true, false, all_a - shared,
                               false, true, all_b - shared) AS (in_a, in_b, row_count)"""
    return (
        _count_occurrences(a, b, columns)
        .selectExpr(
            "sum(least(_in_a, _in_b)) AS shared",
            "sum(_in_a) AS all_a",
            "sum(_in_b) AS all_b",
        )
        .selectExpr(stack_expr, "all_a + all_b - shared AS total")
        .where("row_count > 0")
        .selectExpr(
            "in_a", "in_b", "row_count", "row_count / total * 100 AS percent_of_total"
        )
    )


def diff_by_key(
    a: DataFrame, b: DataFrame, keys: Names, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return each key's ``status`` (identical, changed, only_in_a or only_in_b) and ``changed_columns``.

    Exact duplicates count once. The job fails on a null key or on a key with conflicting rows in one input.
    """
    keys = as_list(keys)
    columns = columns or [name for name in a.columns if name not in keys]
    a, b = (
        deduplicate_strict(df.select(*map(quoted, [*keys, *columns])), keys)
        for df in (a, b)
    )
    diff_exprs = [
        f"if(_old.{quoted(name)} <=> _new.{quoted(name)}, NULL, {sql_text(name)})"
        for name in columns
    ]
    return join_old_and_new(a, b, keys).selectExpr(
        *map(quoted, keys),
        """CASE WHEN _new IS NULL THEN 'only_in_a' WHEN _old IS NULL THEN 'only_in_b'
                WHEN _old = _new THEN 'identical' ELSE 'changed' END AS status""",
        f"if(_old != _new, concat_ws(',', array({', '.join(diff_exprs)})), NULL) AS changed_columns",
    )


def _count_occurrences(
    a: DataFrame, b: DataFrame, columns: Sequence[str] | None
) -> DataFrame:
    columns = [quoted(name) for name in columns or a.columns]
    tagged = a.selectExpr(*columns, "true AS _is_a").unionByName(
        b.selectExpr(*columns, "false AS _is_a")
    )
    return tagged.groupBy(*columns).agg(
        F.expr("count_if(_is_a) AS _in_a"), F.expr("count_if(NOT _is_a) AS _in_b")
    )
