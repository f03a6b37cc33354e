"""Customer marts and rankings for marketing."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import start_of_day, resolve_run_time
from martwright.functions.logic import tier
from martwright.operators.joins import null_aware_anti_join, prepare_for_skew_join
from martwright.operators.ordered import (
    RunningAggregate,
    FrameExtent,
    with_running_aggregates,
)
from martwright.retail.raw import raw_source
from martwright.retail.staging.intermediate import completed_orders, order_metrics
from martwright.retail.staging.views import CUSTOMERS, ORDERS
from martwright.sources.warehouse import Target, open_warehouse

# Marketing-specific thresholds, applied to orders of every status: minimum lifetime value in currency units,
# and maximum days since the last order.
SEGMENT_THRESHOLDS = {"VIP": 1000, "Regular": 500, "Occasional": 100}
STATUS_DAYS = {"Active": 90, "At Risk": 180}


def customer_segments(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    as_of: datetime | None = None,
    segment_floors: Mapping[str, int] = SEGMENT_THRESHOLDS,
    status_days: Mapping[str, int] = STATUS_DAYS,
) -> DataFrame:
    """Publish the mart that segments customers by the value and recency of all their orders."""
    source = raw_source(spark, source_dir)
    customers = CUSTOMERS.read(source).selectExpr(
        "customer_id", "email", "created_at AS customer_since"
    )
    metrics = order_metrics(ORDERS.read(source)).drop("customer_lifespan_days")
    today = start_of_day(resolve_run_time(as_of))
    status_cutoffs = {
        label: today - timedelta(days=days) for label, days in status_days.items()
    }
    segments = customers.join(
        prepare_for_skew_join(metrics, "customer_id"), "customer_id", "left"
    ).withColumns(
        {
            "customer_segment": tier("lifetime_value", segment_floors, "New"),
            "customer_status": tier("last_order_at", status_cutoffs, "Churned"),
        }
    )
    table = open_warehouse(spark, target).table("marketing", "customer_segments")
    return table.replace(
        segments, description="Customers by the value and recency of all their orders."
    ).read()


def customer_running_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order with its customer's running total and overall total.

    Orders with the same timestamp and ID share the same running total.
    """
    source = raw_source(spark, source_dir)
    orders = ORDERS.read(source).select(
        "order_id", "customer_id", "ordered_at", "order_total_cents"
    )
    totals = {
        "customer_total_cents": RunningAggregate.sum(
            "order_total_cents", FrameExtent.WHOLE
        ),
        "running_total_cents": RunningAggregate.sum(
            "order_total_cents", FrameExtent.THROUGH
        ),
    }
    return with_running_aggregates(
        orders, "customer_id", ["ordered_at", "order_id"], totals
    )


def top_customers(spark: SparkSession, source_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` customers by completed-order revenue, ranked from 1."""
    orders = completed_orders(raw_source(spark, source_dir)).dropna(
        subset=["customer_id", "order_total_cents"]
    )
    revenue = orders.groupBy("customer_id").agg(
        F.expr("sum(order_total_cents) AS revenue_cents"),
        F.expr("count(DISTINCT order_id) AS completed_orders"),
    )
    sort_order = [F.desc("revenue_cents"), F.asc("customer_id")]
    rank = F.row_number().over(Window.orderBy(*sort_order)).cast("bigint")
    return (
        revenue.orderBy(*sort_order)
        .limit(count)
        .select(rank.alias("revenue_rank"), "*")
    )


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customers who have never ordered, for targeting in a first-purchase campaign."""
    source = raw_source(spark, source_dir)
    customers = CUSTOMERS.read(source).selectExpr(
        "customer_id", "email", "created_at AS customer_since"
    )
    return null_aware_anti_join(
        customers, ORDERS.read(source).where("customer_id IS NOT NULL"), "customer_id"
    )
