"""Streaming jobs. Each processes the files added to a landing directory since its last run.

Checkpoints are stored in the warehouse alongside the tables, so rerunning a job with the same
target resumes where it stopped. If ``every`` is set to a trigger interval, such as ``"1 minute"``,
the job polls for new files until it is stopped.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import truncate_to_period
from martwright.plans.incremental import IncrementalModel
from martwright.plans.snapshots import ChangeHistory, OutOfOrderChangeHistory
from martwright.plans.strategies import Append
from martwright.quality.rules import ForeignKey, Satisfies
from martwright.retail.loads.events import BY_DAY
from martwright.retail.loads.orders import NEWEST_ORDERS
from martwright.retail.raw import COLUMNS, raw_source
from martwright.sources.layout import Layout
from martwright.sources.tables import Table
from martwright.sources.warehouse import Target, open_warehouse
from martwright.streaming.arrivals import FileStreamSource, BatchLoader, start
from martwright.streaming.loaders import (
    ValidatingLoader,
    Scd2Loader,
    IncrementalLoader,
    Measure,
    IncrementalAggregator,
)

# Duplicate rows share a load timestamp, so deduplication only needs to scan that day's partition.
BY_LOAD_DAY = Layout(partition_by="load_date", date_field="loaded_at")
BY_UPDATE_DAY = Layout(partition_by="updated_date", date_field="updated_at")

PAYMENT_RULES = {
    "missing_value": Satisfies("order_id IS NOT NULL AND amount IS NOT NULL"),
    "bad_status": Satisfies(
        "(payment_status IN ('succeeded', 'pending', 'failed')) IS TRUE"
    ),
    "unknown_order": ForeignKey("order_id", "raw_orders"),
}

HOURLY_MEASURES = {
    "deliveries": Measure(F.sum, "1L"),
    "late_deliveries": Measure(
        F.sum, "bigint(loaded_at > event_timestamp + INTERVAL 1 HOUR)"
    ),
    "last_loaded_at": Measure(F.max, "loaded_at"),
}


def append_events(
    spark: SparkSession,
    landing_dir: str,
    target: Target = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append new events to a table partitioned by day. Each file is processed exactly once; late rows are kept."""
    events = FileStreamSource(
        spark, landing_dir, COLUMNS["raw_events"], files_per_batch
    ).read()
    table = open_warehouse(spark, target).table("live", "events")
    return _run_stream(
        events,
        IncrementalLoader(IncrementalModel(Append(), layout=BY_DAY), table),
        table,
        every,
    )


def merge_orders(
    spark: SparkSession,
    landing_dir: str,
    target: Target = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each storefront order, even if changes arrive out of order."""
    columns = (
        "id",
        "customer_id",
        "email",
        "status",
        "total_price",
        "updated_at",
        "loaded_at",
    )
    changes = (
        FileStreamSource(spark, landing_dir, COLUMNS["shop_orders"], files_per_batch)
        .read()
        .where("id IS NOT NULL")
    )
    table = open_warehouse(spark, target).table("live", "orders")
    loader = IncrementalLoader(replace(NEWEST_ORDERS, layout=BY_UPDATE_DAY), table)
    return _run_stream(changes.select(*columns), loader, table, every).select(*columns)


def track_order_history(
    spark: SparkSession,
    landing_dir: str,
    target: Target = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain SCD Type 2 history for storefront orders. Changes must arrive in load order."""
    columns = ("id", "customer_id", "status", "total_price")
    changes = (
        FileStreamSource(spark, landing_dir, COLUMNS["shop_orders"], files_per_batch)
        .read()
        .where("id IS NOT NULL")
    )
    table = open_warehouse(spark, target).table("live", "order_history")
    loader = Scd2Loader(
        ChangeHistory("id", changed_at="updated_at", period="day"), table
    )
    history = _run_stream(
        changes.select(*columns, "updated_at", "loaded_at"), loader, table, every
    )
    return history.select(*columns, "valid_from", "valid_to")


def repair_order_history(
    spark: SparkSession,
    landing_dir: str,
    target: Target = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain SCD Type 2 history for storefront orders, correcting validity intervals for out-of-order files."""
    columns = ("id", "customer_id", "status", "total_price", "loaded_at")
    changes = (
        FileStreamSource(spark, landing_dir, COLUMNS["shop_orders"], files_per_batch)
        .read()
        .where("id IS NOT NULL")
    )
    table = open_warehouse(spark, target).table("live", "order_versions")
    loader = Scd2Loader(OutOfOrderChangeHistory("id", changed_at="updated_at"), table)
    history = _run_stream(changes.select(*columns, "updated_at"), loader, table, every)
    return history.select(*columns, "valid_from", "valid_to")


def ingest_payments(
    spark: SparkSession,
    landing_dir: str,
    source_dir: str,
    target: Target = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate and validate new payments. Return both accepted and quarantined rows, with rejection reasons."""
    payments = FileStreamSource(
        spark, landing_dir, COLUMNS["raw_payments"], files_per_batch
    ).read()
    schema = open_warehouse(spark, target).schema("live")
    accepted_table = schema.table("payments")
    quarantine_table = schema.table("quarantined_payments")
    raw_tables = raw_source(spark, source_dir).read
    loader = ValidatingLoader(
        "payment_id",
        PAYMENT_RULES,
        accepted_table,
        quarantine_table,
        BY_LOAD_DAY,
        raw_tables,
    )
    _run_stream(payments, loader, accepted_table, every)

    columns = ("payment_id", "order_id", "amount", "payment_status")
    valid_df = accepted_table.read().selectExpr(
        *columns, "'accepted' AS destination", "string(NULL) AS reason"
    )
    return valid_df.unionByName(
        quarantine_table.read().selectExpr(
            *columns, "'quarantine' AS destination", "reason"
        )
    )


def count_hourly_events(
    spark: SparkSession,
    landing_dir: str,
    target: Target = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain total and late (over one hour) event counts by hour and type. Exact duplicates count once."""
    events = FileStreamSource(
        spark, landing_dir, COLUMNS["raw_events"], files_per_batch
    ).read()
    valid_df = events.where("event_timestamp IS NOT NULL").select(
        "event_id", "loaded_at", "event_timestamp", "event_type"
    )
    schema = open_warehouse(spark, target).schema("live")
    loader = IncrementalAggregator(
        keys=("event_id", "loaded_at"),
        groups={
            "hour_start": truncate_to_period("event_timestamp", "hour"),
            "event_type": F.col("event_type"),
        },
        measures=HOURLY_MEASURES,
        ledger=schema.table("event_deliveries"),
        ledger_layout=BY_LOAD_DAY,
        summary=schema.table("hourly_events"),
        summary_layout=Layout(partition_by="event_date", date_field="hour_start"),
    )
    return _run_stream(valid_df, loader, loader.summary, every).drop("event_date")


def _run_stream(
    stream_df: DataFrame, load_batch: BatchLoader, table: Table, every: str | None
) -> DataFrame:
    """Run the stream until it terminates and return the table's rows, creating the table even if no data arrived."""
    checkpoint_path = f"{table.schema.warehouse.location}/_checkpoints/{table.schema.name}/{table.name}"
    start(stream_df, load_batch, checkpoint_path, every).awaitTermination()
    if not table.exists():
        load_batch(table.spark.createDataFrame([], stream_df.schema), "empty")
    return table.read()
