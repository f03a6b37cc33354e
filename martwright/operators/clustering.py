"""Cluster a table's rows across files to improve data skipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.frames import to_comparable
from martwright.functions.names import packed
from martwright.operators.sampling import (
    SAMPLES_PER_BOUNDARY,
    range_boundaries,
    sample_for_boundaries,
    with_range_index,
)

RANK_BITS = 8


def cluster_compound(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows by ``columns``, in the given order.

    A hash of the row and its partition id is the last partitioning key, so that skewed values are split
    across partitions, even if their rows are exact duplicates.
    """
    tie_breaker = F.xxhash64(to_comparable(df, df.columns), F.spark_partition_id())
    return df.repartitionByRange(*columns, tie_breaker).sortWithinPartitions(*columns)


def cluster_interleaved(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort rows along a Z-order curve, giving each column equal weight.

    Each value is mapped to its quantile in a sample to normalise for type, range and skew,
    and the bits of the quantiles are interleaved.
    """
    bits = min(RANK_BITS, 63 // len(columns))
    n_ranks = 1 << bits
    rows_per_rank = df.count() / n_ranks
    sample = sample_for_boundaries(df.select(*columns), rows_per_rank)
    samples_per_boundary = max(1, min(SAMPLES_PER_BOUNDARY, int(rows_per_rank)))
    boundaries_by_column = sample.agg(
        *(range_boundaries(packed(name), samples_per_boundary) for name in columns)
    ).first()

    df = df.withColumn("_curve", F.expr("0L"))
    for bit_offset, (name, boundaries) in enumerate(
        zip(columns, boundaries_by_column, strict=True)
    ):
        quantiles = (
            position * n_ranks // (len(boundaries) + 1)
            for position in range(len(boundaries) + 1)
        )
        z_values_sql = ", ".join(
            f"{_spread_bits(quantile, len(columns)) << bit_offset}L"
            for quantile in quantiles
        )
        df = with_range_index(df, "_position", name, boundaries)
        df = df.withColumn(
            "_curve", F.expr(f"_curve + array({z_values_sql})[_position]")
        )
    return cluster_compound(df.drop("_position"), ["_curve"]).drop("_curve")


def _spread_bits(value: int, stride: int) -> int:
    """Move bit ``i`` to position ``i * stride``, leaving room to interleave the other columns' bits."""
    return sum(
        ((value >> bit) & 1) << (bit * stride) for bit in range(value.bit_length())
    )
