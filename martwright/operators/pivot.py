"""Pivot and unpivot between long and wide formats."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.names import ColumnOrName, Names, as_column, as_list, quoted


def column_label(value: ColumnOrName, suffix: str = "") -> Column:
    """Convert a value to a column name: trim, lowercase, replace spaces with '_' and append ``suffix``."""
    return F.concat(F.translate(F.lower(F.trim(value)), " ", "_"), F.lit(suffix))


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """The sorted non-null values of a column. More than ``spark.sql.pivotMaxValues`` is an error."""
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = (
        df.select(column)
        .where(F.isnotnull(column))
        .distinct()
        .orderBy(column)
        .take(limit + 1)
    )
    if len(rows) > limit:
        raise ValueError(
            f"{column} has more than {limit} values; raise spark.sql.pivotMaxValues to allow that."
        )
    return [row[0] for row in rows]


def pivot_values(
    df: DataFrame,
    keys: Names,
    pivot_column: str,
    values: Sequence,
    value_column: ColumnOrName,
    aggregate: Callable[[Column], Column] = F.sum,
    suffix: str = "",
    fill: Any = 0,
) -> DataFrame:
    """Pivot to one aggregate column per entry in ``values``. Non-matching rows contribute ``fill``.

    Zeros would distort a mean, a minimum or a count; use ``fill=None`` for those.
    """
    column_names = [
        str(pivot_value).strip(" ").lower().replace(" ", "_") + suffix
        for pivot_value in values
    ]
    if len(set(column_names)) < len(column_names):
        raise ValueError(
            f"Some of the values give the same column name: {column_names}."
        )
    aggregations = [
        aggregate(
            F.when(
                F.col(pivot_column) == pivot_value, as_column(value_column)
            ).otherwise(fill)
        ).alias(name)
        for pivot_value, name in zip(values, column_names, strict=True)
    ]
    return df.groupBy(*as_list(keys)).agg(*aggregations)


def pivot_counts(
    df: DataFrame, keys: Names, pivot_column: str, suffix: str = "_count"
) -> DataFrame:
    """Count rows per key, with one column per distinct value of ``pivot_column``, sorted by name.

    Values that normalize to the same name share a column, and rows with a null value are excluded.
    """
    keys = as_list(keys)
    labelled = df.where(F.isnotnull(pivot_column)).select(
        *keys, column_label(pivot_column, suffix).alias("_label")
    )
    column_names = collect_distinct_values(labelled, "_label")
    if not column_names:
        return labelled.select(*keys).distinct()
    counts = labelled.groupBy(*keys).pivot("_label", column_names).count()
    return counts.withColumns(
        {name: F.zeroifnull(quoted(name)) for name in column_names}
    )


def unpivot_counts(
    df: DataFrame, keys: Names, name_column: str, value_column: str
) -> DataFrame:
    """Unpivot a wide table of counts to one row per key and non-key column."""
    keys = as_list(keys)
    if count_columns := [quoted(name) for name in df.columns if name not in keys]:
        return df.unpivot(keys, count_columns, name_column, value_column)
    return df.limit(0).withColumns(
        {name_column: F.lit(""), value_column: F.lit(0).cast("bigint")}
    )
