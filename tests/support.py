"""Helpers shared by the tests."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

from pyspark.sql import DataFrame, SparkSession

from martwright.session import CHECKPOINT_SETTING, build_session

DDL_PREFIXES = (
    "ALTER TABLE",
    "CREATE TABLE",
    "DROP TABLE",
    "ALTER VIEW",
    "CREATE OR REPLACE VIEW",
    "DROP VIEW",
)
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Djdk.lang.Process.launchMechanism=VFORK",
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def create_test_session(base_dir: Path) -> SparkSession:
    """Create a small local session in a time zone with daylight saving time, which must not affect any result."""
    spark = build_session(
        "local[4]",
        {
            CHECKPOINT_SETTING: str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "default"),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(FAST_STARTUP_JVM_OPTIONS),
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(days=offset)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def values(df: DataFrame) -> list:
    return [row[0] for row in df.collect()]


def get_query_plan(df: DataFrame) -> str:
    """Return the formatted query plan. Capturing ``explain`` output would mix plans from different threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def stopping(spark: SparkSession, after: int = 0, on: str = "") -> Iterator[None]:
    """Allow the first ``after`` DDL statements containing ``on``, then raise ``SimulatedCrash`` on each later match."""
    original_sql, matched_statements = spark.sql, []

    def patched_sql(statement: str, *args, **kwargs):
        if statement.startswith(DDL_PREFIXES) and on in statement:
            matched_statements.append(statement)
            if len(matched_statements) > after:
                raise SimulatedCrash(statement)
        return original_sql(statement, *args, **kwargs)

    with mock.patch.object(spark, "sql", patched_sql):
        yield
