"""Deduplicate to one row per key. All operators use aggregates, so hot keys are reduced before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.frames import to_comparable
from martwright.functions.names import Names, as_list, packed, quoted, quoted_list

BAD_KEY_MESSAGE = "Null or conflicting key: "


def get_latest_per_key(df: DataFrame, keys: Names, order_by: Names) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key. Nulls sort lowest; null keys form one group."""
    latest_row = F.max_by(packed(_value_columns(df, keys)), packed(order_by))
    return (
        df.groupBy(*as_list(keys))
        .agg(latest_row.alias("_row"))
        .select(*_unpack_columns(df, keys))
    )


def get_first_per_key(
    df: DataFrame, keys: Names, order_by: Names, count_as: str | None = None
) -> DataFrame:
    """Return the first row per key (ascending, nulls last), optionally with the key's row count in ``count_as``."""
    sort_key_sql = ", ".join(
        f"{quoted(name)} IS NULL, {quoted(name)}" for name in as_list(order_by)
    )
    first_row = F.min_by(
        packed(_value_columns(df, keys)), F.expr(f"struct({sort_key_sql})")
    )
    grouped = df.groupBy(*as_list(keys)).agg(
        first_row.alias("_row"), F.count("*").alias("_rows")
    )
    return grouped.select(
        *_unpack_columns(df, keys),
        *([F.col("_rows").alias(count_as)] if count_as else []),
    )


def deduplicate_strict(
    df: DataFrame, keys: Names, allow_null: bool = False
) -> DataFrame:
    """Drop exact duplicates. Evaluation fails on conflicting rows for a key, or a null key unless ``allow_null``."""
    keys, value_columns = as_list(keys), _value_columns(df, keys)
    # xxhash64 skips nulls, so also hash a null flag for each column.
    fingerprint = F.xxhash64(
        to_comparable(df, value_columns),
        *(F.isnull(quoted(name)) for name in value_columns),
    )
    grouped = (
        df.withColumn("_fingerprint", fingerprint)
        .groupBy(*keys)
        .agg(
            F.first(packed(value_columns)).alias("_row"),
            F.expr("min(_fingerprint) = max(_fingerprint) AS _all_copies"),
        )
    )
    is_valid_sql = " AND ".join(
        [
            "_all_copies",
            *(f"{quoted(key)} IS NOT NULL" for key in keys if not allow_null),
        ]
    )
    error_sql = f"raise_error(concat('{BAD_KEY_MESSAGE}', CAST(struct({quoted_list(keys)}) AS string)))"
    return grouped.where(f"if({is_valid_sql}, true, {error_sql})").select(
        *_unpack_columns(df, keys)
    )


def _value_columns(df: DataFrame, keys: Names) -> list[str]:
    return [name for name in df.columns if name not in as_list(keys)] or as_list(keys)


def _unpack_columns(df: DataFrame, keys: Names) -> list[str]:
    """Return the select list that restores the columns of ``df`` from the keys and the ``_row`` struct."""
    return [
        quoted(name) if name in as_list(keys) else f"_row.{quoted(name)}"
        for name in df.columns
    ]
