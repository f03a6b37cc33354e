"""Detect hot (skewed) keys that have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.frames import cached
from martwright.functions.names import Names, as_list, packed, quoted
from martwright.operators.sampling import (
    SAMPLES_PER_BOUNDARY,
    range_boundaries,
    sample_for_boundaries,
)
from martwright.session import get_shuffle_partitions

SLICES_PER_PARTITION = 8
# Caps the sample size and the number of hot keys and range boundaries, regardless of table size.
MAX_SLICES = 16_384
MIN_SLICE_SETTING = "spark.martwright.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000
ONLY_FOR_KEY_COLUMN = "_only_for_key"


@dataclass(frozen=True)
class HotKeys:
    """The hashes of keys that fill at least two slices of a table, and the range boundaries that split their rows.

    Each boundary (cut) is a value of the ``position`` columns: the key columns followed by the sort columns.
    """

    key_hash: str
    position: list[str]
    cuts_by_hash: dict[int, list[str]]

    @classmethod
    def find(cls, df: DataFrame, keys: Names, order_by: Names = ()) -> HotKeys:
        return cls.find_each(df, [(keys, order_by)])[0]

    @classmethod
    def find_each(
        cls,
        df: DataFrame,
        key_specs: Sequence[tuple[Names, Names]],
        total_rows: int | None = None,
        sample_fraction: float = 1.0,
    ) -> list[HotKeys]:
        """Detect hot keys for each ``(keys, order_by)`` pair using a single count and a single sample.

        A row counts towards every pair, unless its ``ONLY_FOR_KEY_COLUMN`` holds the index of a specific one.
        Pass ``total_rows`` to skip the count. In that case ``df`` may be a random sample of the table, with a
        ``sample_fraction`` of at least ``get_sample_fraction(spark)``.
        """
        spark = df.sparkSession
        total_rows = df.count() if total_rows is None else total_rows
        results = [
            cls(_key_hash(df, as_list(keys)), [*as_list(keys), *as_list(order_by)], {})
            for keys, order_by in key_specs
        ]
        num_slices = min(
            MAX_SLICES, SLICES_PER_PARTITION * get_shuffle_partitions(spark)
        )
        rows_per_slice = max(total_rows / num_slices, _min_slice_rows(spark))
        if total_rows < 2 * rows_per_slice:
            return results
        required_columns = [
            name for hot_keys in results for name in hot_keys.position
        ] + [name for name in df.columns if name == ONLY_FOR_KEY_COLUMN]
        sample = sample_for_boundaries(
            df.select(*dict.fromkeys(required_columns)),
            rows_per_slice * sample_fraction,
        )
        with cached(sample) if len(results) > 1 else nullcontext():
            return [
                hot_keys._measured_on(sample, index)
                for index, hot_keys in enumerate(results)
            ]

    def _measured_on(self, sample: DataFrame, index: int) -> HotKeys:
        if ONLY_FOR_KEY_COLUMN in sample.columns:
            sample = sample.where(
                F.isnull(ONLY_FOR_KEY_COLUMN) | (F.col(ONLY_FOR_KEY_COLUMN) == index)
            )
        boundaries_per_key = sample.groupBy(F.expr(self.key_hash)).agg(
            range_boundaries(packed(self.position)).alias("cuts")
        )
        return replace(
            self,
            cuts_by_hash=dict(boundaries_per_key.where("size(cuts) >= 2").collect()),
        )

    def occurring_in(self, df: DataFrame) -> HotKeys:
        """Return only the hot keys that are present in ``df``."""
        present_hashes = (
            df.where(self.is_hot).selectExpr(self.key_hash).distinct().collect()
        )
        return replace(
            self,
            cuts_by_hash={
                hash_value: self.cuts_by_hash[hash_value]
                for (hash_value,) in present_hashes
            },
        )

    def __bool__(self) -> bool:
        return bool(self.cuts_by_hash)

    @property
    def is_hot(self) -> Column:
        hashes_sql = ", ".join(f"{hash_value}L" for hash_value in self.cuts_by_hash)
        return F.expr(f"{self.key_hash} IN ({hashes_sql})" if hashes_sql else "false")

    @property
    def cuts(self) -> list[str]:
        return [
            boundary
            for boundaries in self.cuts_by_hash.values()
            for boundary in boundaries
        ]

    @property
    def slices(self) -> Column:
        """The number of slices for a row's key, or null if the key is not hot."""
        entries_sql = ", ".join(
            f"{hash_value}L, {len(boundaries) + 1}"
            for hash_value, boundaries in self.cuts_by_hash.items()
        )
        return F.when(self.is_hot, F.expr(f"map({entries_sql})[{self.key_hash}]"))

    @property
    def has_large_tie(self) -> bool:
        """Whether rows with identical key and sort values exceed one slice. Range boundaries cannot split them."""
        return len(set(self.cuts)) < len(self.cuts)


def get_sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect hot keys when the row count is not yet known."""
    return SAMPLES_PER_BOUNDARY / max(_min_slice_rows(spark), SAMPLES_PER_BOUNDARY)


def _min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def _key_hash(df: DataFrame, keys: list[str]) -> str:
    """Build the SQL that hashes the keys. Casts keep the hash consistent in tables with wider or narrower key types."""
    types = dict(df.dtypes)
    return f"xxhash64({', '.join(f'try_cast({quoted(key)} AS {types[key]})' for key in keys)})"
