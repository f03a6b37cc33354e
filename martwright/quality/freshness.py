"""Source freshness: the time since each raw table was last loaded."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.frames import union_all
from martwright.functions.dates import MICROSECOND_JSON_OPTIONS, timestamp_literal
from martwright.functions.names import sql_text
from martwright.quality.rules import Tables
from martwright.sources.files import ManagedFolder


@dataclass(frozen=True)
class FreshnessThresholds:
    """The ages above which a source gets a warning or an error. ``None`` disables a threshold."""

    warn_after: timedelta | None = None
    error_after: timedelta | None = None


@dataclass(frozen=True)
class FreshnessCheck:
    """Freshness settings for one table. Uses the default thresholds unless ``limits`` is set; skipped if not ``enabled``.

    ``where`` filters the rows to check, which avoids scanning the old partitions of a large table.
    """

    table: str
    loaded_at: str = "loaded_at"
    limits: FreshnessThresholds | None = None
    where: str = "true"
    enabled: bool = True


def check_freshness(
    checks: Iterable[FreshnessCheck],
    tables: Tables,
    defaults: FreshnessThresholds,
    as_of: datetime,
) -> DataFrame:
    """Return the latest load time, age and status of each enabled source. An empty source has status ``error``."""
    latest_loads = [
        _get_latest_load(check, tables, check.limits or defaults)
        for check in checks
        if check.enabled
    ]
    if not latest_loads:
        raise ValueError("No source has freshness enabled.")
    return (
        union_all(latest_loads)
        .withColumn("checked_at", timestamp_literal(as_of))
        .withColumn(
            "age_seconds", F.timestamp_diff("SECOND", "max_loaded_at", "checked_at")
        )
        .selectExpr(
            "source",
            "max_loaded_at",
            "checked_at",
            "age_seconds",
            """CASE WHEN age_seconds IS NULL OR age_seconds > error_after THEN 'error'
                    WHEN age_seconds > warn_after THEN 'warn' ELSE 'pass' END AS status""",
        )
    )


def write_report(results: DataFrame, reports_dir: str) -> DataFrame:
    """Write freshness results to a single JSON file in a new directory, for monitoring tools, and read them back."""
    spark = results.sparkSession
    report_path = ManagedFolder(spark, reports_dir).path
    results.coalesce(1).write.options(
        ignoreNullFields="false", **MICROSECOND_JSON_OPTIONS
    ).json(report_path)
    return (
        spark.read.schema(results.schema)
        .options(**MICROSECOND_JSON_OPTIONS)
        .json(report_path)
    )


def _get_latest_load(
    check: FreshnessCheck, tables: Tables, thresholds: FreshnessThresholds
) -> DataFrame:
    return (
        tables(check.table)
        .where(check.where)
        .selectExpr(
            f"{sql_text(check.table)} AS source",
            f"max({check.loaded_at}) AS max_loaded_at",
            f"{_seconds(thresholds.warn_after)} AS warn_after",
            f"{_seconds(thresholds.error_after)} AS error_after",
        )
    )


def _seconds(threshold: timedelta | None) -> str:
    return (
        f"CAST({'NULL' if threshold is None else threshold.total_seconds()} AS double)"
    )
