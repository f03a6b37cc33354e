"""Incremental loads for the storefront's order feed.

Each job runs once over the feed, and the first run is a full load. All jobs accept these options:

* ``earlier_loads`` backfills a new table by replaying runs at the given timestamps.
* ``full_refresh`` rebuilds the table from the entire feed, recovering rows missed by the cursor.
* ``source_layout`` describes the feed's partitioning. If it is by period of the cursor column, older partitions are pruned.

Orders stop changing after a few weeks, so merged tables are partitioned by the month of the last
update and a run does not rewrite older, unchanged partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.frames import cached, materialized, union_all
from martwright.operators.dedupe import get_latest_per_key
from martwright.operators.joins import semi_join
from martwright.plans.incremental import IncrementalModel
from martwright.plans.strategies import Append, DeleteInsert, Merge, key_range_predicate
from martwright.retail.raw import load_feed, raw_source, iter_run_inputs
from martwright.retail.staging.intermediate import VERSION_ORDER_COLUMNS
from martwright.sources.layout import DEFAULT_LAYOUT, Layout
from martwright.sources.tables import Table
from martwright.sources.warehouse import Target, open_warehouse

ORDER_COLUMNS = (
    "id",
    "customer_id",
    "status",
    "total_price",
    "updated_at",
    "loaded_at",
)
BY_UPDATE_MONTH = Layout.by_month("updated_month", "updated_at")
BY_LOAD_MONTH = Layout.by_month("load_month", "loaded_at")
# Customer IDs are assigned sequentially, so each ID range is a cohort, and older cohorts rarely change.
BY_CUSTOMER_RANGE = Layout(partition_by="customer_range", distribution="even")
CUSTOMERS_PER_RANGE = 1_000_000

CURRENT_ORDERS = IncrementalModel(
    Merge("id", order_by=VERSION_ORDER_COLUMNS),
    cursor="updated_at",
    layout=BY_UPDATE_MONTH,
)
NEWEST_ORDERS = IncrementalModel(
    Merge("id", order_by=VERSION_ORDER_COLUMNS, keep_newer=True), layout=BY_UPDATE_MONTH
)


def incremental_append(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    earlier_loads: Sequence[datetime] = (),
    full_refresh: bool = False,
    source_layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Append order versions newer than the latest stored ``updated_at`` to the order log, without matching on keys."""
    plan = IncrementalModel(
        Append(),
        cursor="updated_at",
        source_layout=source_layout,
        run_column="run_number",
    )
    table = open_warehouse(spark, target).table("storefront", "order_log")
    return load_feed(
        plan,
        _read_orders(spark, source_dir, source_layout),
        table,
        earlier_loads,
        full_refresh,
    )


def incremental_merge_lookback(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    earlier_loads: Sequence[datetime] = (),
    full_refresh: bool = False,
    source_layout: Layout = DEFAULT_LAYOUT,
    lookback_hours: int = 72,
) -> DataFrame:
    """Upsert one row per order, applying a lookback window to the cursor to pick up late-arriving versions."""
    plan = replace(
        CURRENT_ORDERS,
        lookback=timedelta(hours=lookback_hours),
        source_layout=source_layout,
    )
    table = open_warehouse(spark, target).table("storefront", "orders")
    feed = _read_orders(spark, source_dir, source_layout).where("id IS NOT NULL")
    return load_feed(plan, feed, table, earlier_loads, full_refresh).select(
        *ORDER_COLUMNS
    )


def incremental_merge_columns(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    earlier_loads: Sequence[datetime] = (),
    full_refresh: bool = False,
    source_layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Upsert orders, updating only ``status`` and ``updated_at`` so that other columns keep their original values."""
    columns = ("id", "customer_id", "total_price", "status", "created_at", "updated_at")
    feed = _read_orders(
        spark, source_dir, source_layout, (*columns, "loaded_at")
    ).where("id IS NOT NULL")
    status_merge = Merge(
        "id", order_by=VERSION_ORDER_COLUMNS, update_columns=("status", "updated_at")
    )
    plan = replace(CURRENT_ORDERS, strategy=status_merge, source_layout=source_layout)
    table = open_warehouse(spark, target).table("storefront", "booked_orders")
    return load_feed(plan, feed, table, earlier_loads, full_refresh).select(*columns)


def incremental_delete_insert(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    earlier_loads: Sequence[datetime] = (),
    full_refresh: bool = False,
    source_layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Load orders with delete+insert, keeping all of an order's rows from the latest batch that contains it."""
    plan = IncrementalModel(
        DeleteInsert("id"),
        "loaded_at",
        layout=BY_LOAD_MONTH,
        source_layout=source_layout,
        run_column="batch_number",
    )
    table = open_warehouse(spark, target).table("storefront", "last_order_batches")
    feed = _read_orders(spark, source_dir, source_layout)
    return load_feed(plan, feed, table, earlier_loads, full_refresh).select(
        *ORDER_COLUMNS, "batch_number"
    )


def incremental_full_refresh(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    earlier_loads: Sequence[datetime] = (),
    source_layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Load the order table incrementally, then run a full refresh and report what the cursor missed.

    The ``repair`` column shows whether the refresh ``added`` an order, ``corrected`` it or left it ``unchanged``.
    """
    feed = _read_orders(spark, source_dir, source_layout).where("id IS NOT NULL")
    plan = replace(CURRENT_ORDERS, source_layout=source_layout)
    table = open_warehouse(spark, target).table("storefront", "current_orders")
    before_refresh = materialized(
        load_feed(plan, feed, table, earlier_loads).selectExpr(
            "id", "loaded_at AS load_before"
        )
    )
    after_refresh = plan.run(feed, table, full_refresh=True).read()
    repair_expr = """CASE WHEN load_before IS NULL THEN 'added'
                     WHEN load_before != loaded_at THEN 'corrected' ELSE 'unchanged' END"""
    return after_refresh.join(before_refresh, "id", "left").selectExpr(
        *ORDER_COLUMNS, f"{repair_expr} AS repair"
    )


def incremental_customer_metrics(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    earlier_loads: Sequence[datetime] = (),
    full_refresh: bool = False,
    source_layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Maintain per-customer order counts that match a full rebuild, even when an order's status or customer changes."""
    schema = open_warehouse(spark, target).schema("storefront")
    orders = schema.table("order_owners")
    metrics = schema.table("customer_metrics")
    plan = replace(NEWEST_ORDERS, cursor="loaded_at", source_layout=source_layout)
    feed = (
        _read_orders(spark, source_dir, source_layout)
        .where("id IS NOT NULL")
        .drop("total_price")
    )
    for run_input in iter_run_inputs(feed, earlier_loads, orders, full_refresh):
        # Write the metrics first. The orders table holds the cursor and the previous customer IDs, so
        # if the job fails between the two writes, the next run recomputes the same customers.
        with cached(
            run_input if full_refresh else plan.new_rows(run_input, orders)
        ) as new_versions:
            if orders.exists() and not full_refresh:
                update_customer_metrics(
                    new_versions.drop(*source_layout.partition_columns), orders, metrics
                )
            else:
                metrics.replace(
                    _compute_customer_metrics(new_versions), BY_CUSTOMER_RANGE
                )
            plan.run(new_versions, orders, full_refresh)
    return metrics.read().drop("customer_range")


def update_customer_metrics(
    new_versions: DataFrame, orders: Table, metrics: Table
) -> None:
    """Recompute metrics for the customers on both the new and the stored versions of the incoming orders.

    Only the ``customer_range`` partitions that contain an affected customer are rewritten.
    """
    stored_orders = orders.read().select(*new_versions.columns)
    previous_versions = semi_join(
        stored_orders.where(key_range_predicate(new_versions, "id")), new_versions, "id"
    )
    affected_customers = materialized(
        new_versions.unionByName(previous_versions)
        .select("customer_id")
        .dropna()
        .distinct()
    )
    recomputed_metrics = _compute_customer_metrics(
        union_all(
            [
                new_versions,
                previous_versions,
                semi_join(stored_orders, affected_customers, "customer_id"),
            ]
        )
    )
    affected_ranges = {
        str(range_id)
        for (range_id,) in affected_customers.select(_customer_range())
        .distinct()
        .collect()
    }
    affected_partitions = [
        partition
        for partition in metrics.partitions()
        if partition.value in affected_ranges
    ]
    unchanged_metrics = metrics.read(affected_partitions).join(
        affected_customers, "customer_id", "left_anti"
    )
    metrics.patch(
        add=unchanged_metrics.unionByName(recomputed_metrics), drop=affected_partitions
    )


def _customer_range() -> Column:
    return F.expr(f"customer_id div {CUSTOMERS_PER_RANGE} AS customer_range")


def _compute_customer_metrics(versions: DataFrame) -> DataFrame:
    latest_orders = get_latest_per_key(versions, "id", VERSION_ORDER_COLUMNS).where(
        "customer_id IS NOT NULL"
    )
    return latest_orders.groupBy("customer_id", _customer_range()).agg(
        F.expr("count(*) AS total_orders"),
        F.expr("count_if(status = 'completed') AS completed_orders"),
        F.expr("count_if(status = 'cancelled') AS cancelled_orders"),
        F.expr("max(updated_at) AS last_updated_at"),
    )


def _read_orders(
    spark: SparkSession,
    source_dir: str,
    layout: Layout,
    columns: Sequence[str] = ORDER_COLUMNS,
) -> DataFrame:
    return (
        raw_source(spark, source_dir)
        .read("shop_orders")
        .select(*columns, *layout.partition_columns)
    )
