"""Table lifecycle jobs: rebuilds, backups, updates and retention.

Each job operates on a table in the ``working`` schema, initializing it from the raw data if
it does not yet exist in the target.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.frames import create_literal_df, materialized, union_all
from martwright.functions.dates import timestamp_literal, resolve_run_time
from martwright.functions.numbers import sum_or_zero
from martwright.operators.joins import null_safe_join
from martwright.plans.incremental import IncrementalModel
from martwright.plans.strategies import Append
from martwright.retail.loads.orders import BY_UPDATE_MONTH
from martwright.retail.raw import load_feed, raw_source
from martwright.retail.staging.views import ORDERS
from martwright.session import run_concurrently
from martwright.sources import maintenance
from martwright.sources.ddl import LOAD_ID_COLUMN
from martwright.sources.layout import DEFAULT_LAYOUT, Layout
from martwright.sources.tables import Table
from martwright.sources.warehouse import Target, open_warehouse

ORDERS_BY_QUARTER = Layout(
    partition_by="order_quarter",
    date_field="ordered_at",
    granularity="quarter",
    gather=False,
)
PAYMENTS_BY_MONTH = Layout(
    partition_by="load_month", date_field="loaded_at", granularity="month"
)


def swap_tables(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    first_built_at: datetime | None = None,
) -> DataFrame:
    """Deduplicate payments into a staging table, promote it to live, and keep the old table for rollback.

    A retry resumes an interrupted swap. A missing live table is initialized with payments loaded before
    ``first_built_at``, or all payments if unset. Returns monthly totals for the ``live`` and ``previous`` tables.
    """
    payments = raw_source(spark, source_dir).read("raw_payments")
    schema = open_warehouse(spark, target).schema("working")
    live_table = schema.table("payments")
    previous_table = schema.table("payments_previous")
    initial_df = (
        payments.where(F.col("loaded_at") < timestamp_literal(first_built_at))
        if first_built_at
        else payments
    )
    dfs_by_table = {live_table: initial_df, live_table.incoming: payments.distinct()}
    run_concurrently(
        spark,
        [
            partial(_create_if_missing, table, df, PAYMENTS_BY_MONTH)
            for table, df in dfs_by_table.items()
        ],
    )
    live_table.promote(previous_table)
    tables_by_slot = {"live": live_table, "previous": previous_table}
    combined_df = union_all(
        table.read().withColumn("slot", F.lit(slot))
        for slot, table in tables_by_slot.items()
    )
    return combined_df.groupBy("slot", "load_month").agg(
        F.expr("count(*) AS row_count"), sum_or_zero("amount").alias("total_amount")
    )


def backup_table(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Back up the orders table, then rebuild it without invalid rows. Return the unfiltered backup."""
    warehouse = open_warehouse(spark, target)
    orders = _create_if_missing(
        warehouse.table("working", "raw_orders"),
        raw_source(spark, source_dir).read("raw_orders"),
    )
    backup = maintenance.backup(
        orders, warehouse.schema("backups"), resolve_run_time(as_of)
    )
    orders.replace(orders.read().where(ORDERS.where))
    return backup.read().select(F.lit(backup.name).alias("backup_name"), "*")


def retention_delete(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    as_of: datetime | None = None,
    days: int = 90,
) -> DataFrame:
    """Delete orders placed more than ``days`` days before ``as_of``, and return the remaining orders."""
    raw_df = raw_source(spark, source_dir).read("raw_orders")
    orders = _create_if_missing(
        open_warehouse(spark, target).table("working", "recent_orders"),
        raw_df,
        ORDERS_BY_QUARTER,
    )
    maintenance.delete_older_than(orders, "ordered_at", days, resolve_run_time(as_of))
    return orders.read().select(*raw_df.columns)


def partition_expiry(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    as_of: datetime | None = None,
    days: int = 90,
    granularity: str = "day",
) -> DataFrame:
    """Drop event partitions older than ``days`` days, and return each partition's row count before and after."""
    layout = Layout(
        "event_date",
        "event_timestamp",
        granularity,
        cluster_by=("user_id", "event_type"),
    )
    table = open_warehouse(spark, target).table("working", "recent_events")
    events = _create_if_missing(
        table, raw_source(spark, source_dir).read("raw_events"), layout
    )
    counts_before = materialized(
        events.read().groupBy("event_date").agg(F.expr("count(*) AS rows_before"))
    )
    maintenance.expire_partitions(events, days, resolve_run_time(as_of))
    counts_after = (
        events.read().groupBy("event_date").agg(F.expr("count(*) AS rows_left"))
    )
    return null_safe_join(counts_before, counts_after, "event_date", "left").selectExpr(
        "event_date",
        "rows_left IS NULL AS expired",
        "rows_before",
        "zeroifnull(rows_left) AS rows_after",
    )


def compact_partitions(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    earlier_loads: Sequence[datetime] = (),
) -> DataFrame:
    """Append new order versions, then compact monthly partitions fragmented across loads by late-arriving rows.

    Returns each month's row count and its number of loads before and after compaction.
    """
    table = open_warehouse(spark, target).table("working", "order_versions")
    model = IncrementalModel(Append(), cursor="loaded_at", layout=BY_UPDATE_MONTH)
    load_feed(
        model, raw_source(spark, source_dir).read("shop_orders"), table, earlier_loads
    )
    loads_per_month = Counter(
        date.fromisoformat(partition.value) for partition in table.partitions()
    )
    maintenance.compact(table)
    counts_after = (
        table.read_with_load()
        .groupBy("updated_month")
        .agg(
            F.count_distinct(LOAD_ID_COLUMN).alias("loads_after"),
            F.expr("count(*) AS row_count"),
        )
    )
    counts_before = create_literal_df(
        spark, list(loads_per_month.items()), "updated_month date, loads_before bigint"
    )
    return counts_before.join(counts_after, "updated_month")


def update_where(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Mark pending, unpaid bank transfers as paid at ``as_of``, and return all payments."""
    table = open_warehouse(spark, target).table("working", "raw_payments")
    payments = _create_if_missing(
        table, raw_source(spark, source_dir).read("raw_payments"), PAYMENTS_BY_MONTH
    )
    is_pending_transfer = "payment_method = 'bank_transfer' AND payment_status = 'pending' AND paid_at IS NULL"
    assignments = {
        "paid_at": timestamp_literal(resolve_run_time(as_of)),
        "payment_status": F.lit("succeeded"),
    }
    maintenance.update_where(payments, is_pending_transfer, assignments)
    return payments.read().drop("load_month")


def table_stats(
    spark: SparkSession, source_dir: str, target: Target = None
) -> DataFrame:
    """Register raw exports as external tables, refresh statistics, and return row count, size and last modified time."""
    source = raw_source(spark, source_dir)
    schema = open_warehouse(spark, target).schema("raw")
    names = (
        "raw_customers",
        "raw_products",
        "raw_orders",
        "raw_payments",
        "raw_events",
    )
    tables = [
        schema.table(name).attach(source.location(name), source.read(name).schema)
        for name in names
    ]
    return maintenance.compute_table_statistics(tables)


def _create_if_missing(
    table: Table, rows: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> Table:
    return table if table.exists() else table.replace(rows, layout)
