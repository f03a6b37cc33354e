"""Physical table layout: partitioning, bucketing and clustering."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import CALENDAR_UNITS, period_start, truncate_to_period
from martwright.operators.clustering import cluster_compound, cluster_interleaved

DISTRIBUTIONS = ("auto", "key", "even", "all")


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table. It never affects which rows the table contains.

    Attributes:
        partition_by: The partition column.
        date_field: If set, ``partition_by`` is derived by truncating this column to ``granularity``.
        granularity: The period each date partition covers, from ``day`` to ``year``.
        gather: Shuffle rows by period before writing to reduce the number of files per partition.
            Disable it to avoid the shuffle when a load spans only a few periods.
        cluster_by: Columns to sort by, so that filters on them skip files and row groups.
        interleaved: Give the ``cluster_by`` columns equal weight instead of using a compound sort key.
        distribution: ``key`` hashes the ``bucket_by`` columns into ``buckets`` buckets, so that
            identically bucketed tables join without a shuffle. ``even`` writes evenly sized files.
            ``all`` marks a lookup table that readers broadcast as long as it is small.
        appendable: Allow incremental loads into a table without ``partition_by``, avoiding a full rewrite.
    """

    partition_by: str | None = None
    date_field: str | None = None
    granularity: str = "day"
    gather: bool = True
    cluster_by: tuple[str, ...] = ()
    interleaved: bool = False
    distribution: str = "auto"
    bucket_by: tuple[str, ...] = ()
    buckets: int = 0
    appendable: bool = False

    def __post_init__(self) -> None:
        if self.granularity not in CALENDAR_UNITS:
            raise ValueError(
                f"Unknown granularity {self.granularity!r}; choose from {CALENDAR_UNITS}."
            )
        if self.distribution not in DISTRIBUTIONS:
            raise ValueError(
                f"Unknown distribution {self.distribution!r}; choose from {DISTRIBUTIONS}."
            )
        if (self.distribution == "key") != bool(self.bucket_by and self.buckets > 0):
            raise ValueError(
                "Distribution 'key' goes together with bucket_by and buckets."
            )
        if self.date_field and not self.partition_by:
            raise ValueError(
                "date_field needs partition_by, the name of the derived column."
            )
        if self.interleaved and (
            self.partition_by or self.distribution != "auto" or not self.cluster_by
        ):
            raise ValueError(
                "Interleaving needs cluster_by and arranges the whole table by itself."
            )

    @classmethod
    def by_month(cls, partition_column: str, date_field: str) -> Layout:
        """Create a monthly partitioned layout for a table whose loads span only a few months."""
        return cls(
            partition_by=partition_column,
            date_field=date_field,
            granularity="month",
            gather=False,
        )

    @property
    def takes_loads(self) -> bool:
        """Whether partitions can be added and dropped incrementally, without rewriting the table."""
        return self.appendable or self.partition_by is not None

    @property
    def partition_columns(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    @property
    def bucket_order(self) -> tuple[str, ...]:
        return self.cluster_by or self.bucket_by

    def derive(self, df: DataFrame) -> DataFrame:
        """Add or recompute the partition column if it is derived from ``date_field``."""
        if not self.date_field:
            return df
        period = truncate_to_period(self.date_field, self.granularity)
        partition_column = period.alias(
            self.partition_by,
            metadata={"comment": f"The {self.granularity} of {self.date_field}."},
        )
        return df.drop(self.partition_by).select("*", partition_column)

    def from_period_of(self, df: DataFrame, column: str, start: Column) -> DataFrame:
        """Prune partitions that end before ``start``, if ``column`` is the layout's ``date_field``."""
        if column != self.date_field:
            return df
        return df.where(
            F.col(self.partition_by) >= truncate_to_period(start, self.granularity)
        )

    def since(self, start: datetime) -> str:
        """Build a SQL predicate for ``date_field >= start`` that enables partition pruning."""
        first_partition = period_start(start.date(), self.granularity)
        return f"{self.partition_by} >= DATE '{first_partition}' AND {self.date_field} >= TIMESTAMP_NTZ '{start}'"

    def arrange(self, df: DataFrame) -> DataFrame:
        """Shuffle and sort rows for writing.

        Unlike a repartition, a rebalance splits a skewed partition or bucket across as many tasks as needed.
        """
        df = self.derive(df)
        if self.distribution == "key":
            bucket = F.pmod(F.hash(*self.bucket_by), F.lit(self.buckets))
            df = (
                df.withColumn("_bucket", bucket)
                .hint("rebalance", *self.partition_columns, "_bucket")
                .drop("_bucket")
            )
        elif (self.date_field and self.gather) or self.distribution in ("even", "all"):
            df = df.hint("rebalance", *self.partition_columns)
        elif self.interleaved:
            return cluster_interleaved(df, self.cluster_by)
        elif self.cluster_by:
            return cluster_compound(df, [*self.partition_columns, *self.cluster_by])
        return (
            df.sortWithinPartitions(*self.partition_columns, *self.cluster_by)
            if self.cluster_by
            else df
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Layout:
        settings = json.loads(text)
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in settings.items()
            }
        )


DEFAULT_LAYOUT = Layout()
