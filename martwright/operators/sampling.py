"""Bounded sampling and range boundaries for balancing work across tasks.

Sampling only affects which task processes a row. It never affects results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from martwright.functions.dates import MICROSECOND_JSON_OPTIONS
from martwright.functions.names import Names, as_list, packed

SAMPLES_PER_BOUNDARY = 32

_SEED = 1


def sample_for_boundaries(df: DataFrame, rows_per_range: float) -> DataFrame:
    """Sample about ``SAMPLES_PER_BOUNDARY`` rows for every ``rows_per_range`` input rows."""
    return df.sample(
        min(1.0, SAMPLES_PER_BOUNDARY / max(rows_per_range, 1)), seed=_SEED
    )


def range_boundaries(value: Column, stride: int = SAMPLES_PER_BOUNDARY) -> Column:
    """Aggregate a sampled struct column into range boundaries: every ``stride``-th sorted value, as a JSON string."""
    return _as_json(
        F.filter(
            F.sort_array(F.collect_list(value)),
            lambda _, index: index % stride == stride - 1,
        )
    )


def sorted_array_literal(boundaries: Sequence[str], value_type: StructType) -> Column:
    """Parse the JSON strings from ``range_boundaries`` into a sorted array literal."""
    return F.sort_array(
        F.from_json(
            F.lit(f"[{','.join(boundaries)}]"),
            ArrayType(value_type),
            MICROSECOND_JSON_OPTIONS,
        )
    )


def with_range_index(
    df: DataFrame,
    index_col: str,
    columns: Names,
    boundaries: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Add ``index_col``, the number of boundaries at or below a row's ``columns``; null unless ``where`` matches.

    Uses an unrolled binary search that computes one bit per projection, which supports codegen unlike a loop
    over an array. Each step includes only the boundaries it can compare against, to keep the query plan small.
    """
    where = F.lit(True) if where is None else where
    value_type = df.select(*as_list(columns)).schema
    (sorted_boundaries,) = (
        df.sparkSession.sql("VALUES (1)")
        .select(_as_json(sorted_array_literal(boundaries, value_type)))
        .first()
    )

    df = df.withColumns(
        {"_searched": F.when(where, packed(columns)), index_col: F.when(where, 0)}
    )
    for stride in (
        1 << bit for bit in reversed(range(len(sorted_boundaries).bit_length()))
    ):
        midpoints = sorted_array_literal(
            sorted_boundaries[stride - 1 :: 2 * stride], value_type
        )
        next_bit = F.when(
            F.get(midpoints, F.col(index_col)) <= F.col("_searched"), 1
        ).otherwise(0)
        df = df.withColumn(index_col, F.col(index_col) * 2 + next_bit)
    return df.drop("_searched")


def _as_json(structs: Column) -> Column:
    return F.transform(
        structs, lambda value: F.to_json(value, MICROSECOND_JSON_OPTIONS)
    )
