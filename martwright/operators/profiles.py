"""Low-cost profiling of large tables using mergeable sketches and histograms."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.names import Names, as_list, quoted, quoted_list, sql_text

# 2^14 entries give a standard error of 0.8 percent for both HLL and theta sketches.
SKETCH_LOG_SIZE = 14

# Merge sketches in two stages, so that no single task receives a sketch from every task of a very large scan.
_TASK_GROUP = "pmod(spark_partition_id(), 512) AS _task_group"


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for every column in one scan."""
    partial_aggs = ["count(*) AS rows"]
    profile_exprs = []
    for index, name in enumerate(df.columns):
        # Hash first to support every data type and to count empty strings, which the sketch would skip.
        hash_expr = f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        partial_aggs.append(
            f"hll_sketch_agg({hash_expr}, {SKETCH_LOG_SIZE}) AS sketch_{index}"
        )
        partial_aggs.append(f"count({quoted(name)}) AS filled_{index}")
        profile_exprs.append(
            f"""struct({sql_text(name)} AS column_name, zeroifnull(sum(rows)) AS row_count,
                       zeroifnull(sum(rows - filled_{index})) AS null_count,
                       hll_sketch_estimate(hll_union_agg(sketch_{index})) AS approx_distinct)"""
        )
    partial_df = (
        df.selectExpr("*", _TASK_GROUP)
        .groupBy("_task_group")
        .agg(*map(F.expr, partial_aggs))
    )
    return partial_df.selectExpr(
        f"array({', '.join(profile_exprs)}) AS profiles"
    ).selectExpr("inline(profiles)")


def rolling_approx_distinct(
    df: DataFrame,
    date_col: str,
    value_col: str,
    windows: Mapping[str, int],
    count_as: str,
) -> DataFrame:
    """Return the row count and approximate distinct counts over trailing windows for each day that has rows.

    ``windows`` maps output columns to window lengths in days, including the current day. The table is scanned once
    into daily theta sketches. These keep the smallest hashes, so duplicates and row order do not affect the estimates.
    """
    daily_sketches = (
        df.selectExpr("*", _TASK_GROUP)
        .groupBy(date_col, "_task_group")
        .agg(
            F.count("*").alias("_rows"),
            F.theta_sketch_agg(value_col, SKETCH_LOG_SIZE).alias("_sketch"),
        )
        .groupBy(date_col)
        .agg(
            F.sum("_rows").alias("_rows"),
            F.theta_union_agg("_sketch", SKETCH_LOG_SIZE).alias("_sketch"),
        )
    )
    estimates = [
        F.theta_sketch_estimate(
            F.theta_union_agg(
                F.expr(f"if(_age < {days}, _sketch, NULL)"), SKETCH_LOG_SIZE
            )
        )
        for days in windows.values()
    ]
    return (
        daily_sketches.withColumn(
            "_age", F.expr(f"explode(sequence(0, {max(windows.values()) - 1}))")
        )
        .groupBy(F.date_add(date_col, F.col("_age")))
        .agg(F.expr("sum(if(_age = 0, _rows, NULL))"), *estimates)
        .toDF(date_col, count_as, *windows)
        .where(F.isnotnull(count_as))
    )


def histogram_percentiles(
    df: DataFrame,
    keys: Names,
    value_col: str,
    quantiles: Mapping[str, float],
    count_as: str,
) -> DataFrame:
    """Return the non-null count and the discrete (nearest-rank) percentiles of ``value_col`` for each key.

    For a low-cardinality column, such as whole hours, a histogram is exact and cheaper than a
    quantile sketch. The window processes only one row per distinct value.
    """
    keys, partition_clause = as_list(keys), f"PARTITION BY {quoted_list(keys)}"
    histogram = (
        df.where(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    cumulative = histogram.selectExpr(
        "*",
        f"sum(_rows) OVER ({partition_clause} ORDER BY {quoted(value_col)}) AS _so_far",
        f"sum(_rows) OVER ({partition_clause}) AS _all",
    )
    percentiles = [
        F.expr(
            f"min({quoted(value_col)}) FILTER (WHERE _so_far >= {quantile} * _all)"
        ).alias(name)
        for name, quantile in quantiles.items()
    ]
    return cumulative.groupBy(*keys).agg(F.sum("_rows").alias(count_as), *percentiles)
