"""Merge strategies that apply an incoming batch to a target table.

Batches must have one row per key, except in ``delete_insert``. Null keys never match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import to_literal
from martwright.functions.logic import any_of
from martwright.functions.names import Names, as_expression, as_list, packed, quoted
from martwright.operators.joins import anti_join


def delete_insert(target: DataFrame, batch: DataFrame, keys: Names) -> DataFrame:
    """Delete all target rows whose key appears in the batch, then insert the batch."""
    return anti_join(target, batch, keys).unionByName(batch)


def upsert(target: DataFrame, batch: DataFrame, keys: Names) -> DataFrame:
    """Replace target rows with the matching batch rows, and insert rows with new keys."""
    return batch.unionByName(target.join(batch, as_list(keys), "left_anti")).select(
        *map(quoted, target.columns)
    )


def merge_columns(
    target: DataFrame, batch: DataFrame, keys: Names, update_columns: Sequence[str]
) -> DataFrame:
    """Insert rows with new keys and update only ``update_columns`` of matched rows. Nulls overwrite existing values."""

    def build_merge_sql(name: str) -> str:
        use_batch_sql = "_new IS NOT NULL" if name in update_columns else "_old IS NULL"
        return f"if({use_batch_sql}, _new.{quoted(name)}, _old.{quoted(name)}) AS {quoted(name)}"

    return join_old_and_new(target, batch, keys).selectExpr(
        *map(build_merge_sql, target.columns)
    )


def join_old_and_new(old: DataFrame, new: DataFrame, keys: Names) -> DataFrame:
    """Full outer join on ``keys``, returning each side's row as an ``_old`` or ``_new`` struct, or null if absent.

    Rows with a null key never match, so they are salted to avoid shuffling them all to one task.
    """
    keys = as_list(keys)
    null_key_salt = (
        F.when(any_of(map(F.isnull, keys)), F.spark_partition_id())
        .otherwise(0)
        .alias("_spread")
    )
    old_rows = old.select(*keys, null_key_salt, packed(old.columns).alias("_old"))
    new_rows = new.select(*keys, null_key_salt, packed(new.columns).alias("_new"))
    return old_rows.join(new_rows, [*keys, "_spread"], "full").drop("_spread")


def update_rows(
    df: DataFrame, condition: Column | str, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update rows matching ``condition``. Assignments read the original values, and column types are preserved."""
    condition = as_expression(condition)
    return df.withColumns(
        {
            name: F.when(
                condition, to_literal(value).cast(df.schema[name].dataType)
            ).otherwise(F.col(quoted(name)))
            for name, value in assignments.items()
        }
    )
