"""Small DataFrame utilities shared by the whole library."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.functions.dates import MICROSECOND_JSON_OPTIONS
from martwright.functions.names import Names, as_list, packed, quoted
from martwright.session import new_scratch_path, settings
from martwright.sources.files import ManagedFolder


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of config or log entries, that can be read without a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from lineage.

    Small partitions are still coalesced as they would be without caching, which avoids writing small files.
    """
    with settings(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def materialized(df: DataFrame, partition_by: Names = ()) -> DataFrame:
    """Materialize a DataFrame by writing it to the shared scratch directory and reading it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    return _write_and_reload(
        df, new_scratch_path(df.sparkSession, "step"), partition_by
    )


class IterativeMaterializer:
    """Materialize each iteration's result like ``materialized``, then delete the previous iteration's files."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = new_scratch_path(spark, "passes")
        self._latest: ManagedFolder | None = None

    def next(self, df: DataFrame) -> DataFrame:
        previous_folder, self._latest = self._latest, ManagedFolder(
            self._spark, self._parent
        )
        materialized_df = _write_and_reload(df, self._latest.path)
        if previous_folder:
            previous_folder.remove()
        return materialized_df


def _write_and_reload(df: DataFrame, path: str, partition_by: Names = ()) -> DataFrame:
    df.write.partitionBy(as_list(partition_by)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def to_comparable(df: DataFrame, names: Names) -> Column:
    """Combine columns into one sortable, hashable value: a struct, or JSON if they contain maps or variants."""
    types = " ".join(dtype for name, dtype in df.dtypes if name in as_list(names))
    return (
        F.to_json(packed(names), MICROSECOND_JSON_OPTIONS)
        if "map<" in types or "variant" in types
        else packed(names)
    )


def checksum(df: DataFrame) -> Column:
    """Return an aggregate expression for an order-independent checksum of the rows."""
    return F.sum(row_hash(df)).cast("string")


def row_hash(df: DataFrame) -> Column:
    """Return the per-row hash summed by ``checksum``. ``xxhash64`` skips nulls, so null flags are hashed too."""
    columns = list(map(quoted, df.columns))
    return F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20,0)")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For stored data, it is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcast_by_spark(df: DataFrame) -> bool:
    """Check whether a DataFrame's estimated size is within the session's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
