"""Freshness checks and column profiling for the raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.frames import union_all
from martwright.functions.dates import resolve_run_time
from martwright.operators.profiles import profile_columns
from martwright.quality.freshness import (
    FreshnessCheck,
    FreshnessThresholds,
    check_freshness,
    write_report,
)
from martwright.retail.raw import raw_source
from martwright.sources.warehouse import Target, open_warehouse

DEFAULT_FRESHNESS_THRESHOLDS = FreshnessThresholds(
    warn_after=timedelta(hours=12), error_after=timedelta(hours=24)
)


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Check the age of each source's latest load against its freshness thresholds and write a JSON report."""
    as_of = resolve_run_time(as_of)
    last_week_filter = f"event_timestamp >= TIMESTAMP_NTZ '{as_of - timedelta(days=7)}'"
    checks = (
        FreshnessCheck(
            "raw_events",
            limits=FreshnessThresholds(timedelta(hours=1), timedelta(hours=6)),
            where=last_week_filter,
        ),
        FreshnessCheck(
            "raw_payments",
            limits=FreshnessThresholds(timedelta(hours=2), timedelta(hours=6)),
        ),
        FreshnessCheck("shop_orders"),
        FreshnessCheck("catalog_prices"),
        FreshnessCheck("crm_customers", loaded_at="extracted_at"),
        FreshnessCheck("product_categories", enabled=False),
    )
    results = check_freshness(
        checks, raw_source(spark, source_dir).read, DEFAULT_FRESHNESS_THRESHOLDS, as_of
    )
    return write_report(
        results,
        f"{open_warehouse(spark, target).location}/reports/freshness/{as_of:%Y%m%d_%H%M%S}",
    )


def column_statistics(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    tables: Sequence[str] = ("raw_orders", "raw_events"),
) -> DataFrame:
    """Store row, null and approximate distinct counts for every column of ``tables`` (by default the largest)."""
    source = raw_source(spark, source_dir)
    profiles = union_all(
        profile_columns(source.read(name)).select(F.lit(name).alias("table_name"), "*")
        for name in tables
    )
    return (
        open_warehouse(spark, target)
        .table("audit", "column_statistics")
        .replace(profiles)
        .read()
    )
