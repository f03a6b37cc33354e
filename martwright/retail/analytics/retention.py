"""Cohort retention and point-in-time customer activity features."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import (
    count_period_boundaries,
    timestamp_literal,
    is_recent,
    truncate_to_period,
)
from martwright.functions.numbers import sum_or_zero
from martwright.retail.raw import raw_source
from martwright.retail.staging.views import CUSTOMERS, ORDERS
from martwright.sources.warehouse import Target, open_warehouse

LAST_QUARTER_START = datetime(2024, 10, 1)


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month.

    Both windows run over monthly aggregates, so partitions stay small even for the busiest customer or cohort.
    """
    orders = ORDERS.read(raw_source(spark, source_dir)).where("customer_id IS NOT NULL")
    customer_months = (
        orders.groupBy(
            "customer_id",
            truncate_to_period("ordered_at", "month").alias("order_month"),
        )
        .agg(F.expr("sum(order_total_cents) AS cents"))
        .selectExpr(
            "*", "min(order_month) OVER (PARTITION BY customer_id) AS cohort_month"
        )
    )
    months_since = count_period_boundaries(
        "cohort_month", "order_month", "month"
    ).alias("months_since")
    cohort_months = (
        customer_months.groupBy("cohort_month", "order_month")
        .agg(
            F.expr("count(*) AS active_customers"),
            sum_or_zero("cents").alias("revenue_cents"),
        )
        .selectExpr(
            "*",
            "first(active_customers) OVER (PARTITION BY cohort_month ORDER BY order_month) AS cohort_size",
        )
    )
    retention = F.expr("active_customers / cohort_size AS retention")
    return cohort_months.select(
        "cohort_month",
        months_since,
        "cohort_size",
        "active_customers",
        retention,
        "revenue_cents",
    )


def customer_features(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    cutoff: datetime = LAST_QUARTER_START,
) -> DataFrame:
    """Publish each customer's order and site activity features as of the cutoff, with no leakage of later activity."""
    source = raw_source(spark, source_dir)
    features = (
        CUSTOMERS.read(source)
        .select("customer_id")
        .distinct()
        .join(_order_features(ORDERS.read(source), cutoff), "customer_id", "left")
        .join(_event_features(source.read("raw_events"), cutoff), "customer_id", "left")
        .fillna(
            0,
            [
                "total_orders",
                "orders_90d",
                "spend_cents",
                "events_30d",
                "active_days_30d",
            ],
        )
    )
    table = open_warehouse(spark, target).table("marketing", "customer_features")
    return table.replace(
        features, description=f"Customer activity before {cutoff}."
    ).read()


def _order_features(orders: DataFrame, cutoff: datetime) -> DataFrame:
    order_totals = (
        orders.where(F.col("ordered_at") < timestamp_literal(cutoff))
        .groupBy("customer_id", "order_id")
        .agg(
            F.expr("max(ordered_at) AS ordered_at"),
            F.expr("sum(order_total_cents) AS cents"),
        )
    )
    return order_totals.groupBy("customer_id").agg(
        F.expr("count(*) AS total_orders"),
        F.count_if(is_recent("ordered_at", timedelta(days=90), cutoff)).alias(
            "orders_90d"
        ),
        F.expr("sum(cents) AS spend_cents"),
        count_period_boundaries(
            F.max("ordered_at"), timestamp_literal(cutoff), "day"
        ).alias("days_since_order"),
    )


def _event_features(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute 30-day event features per customer. Active days use a bitmask to avoid a second distinct count."""
    known_events = events.where(
        F.greatest("event_timestamp", "loaded_at") < timestamp_literal(cutoff)
    )
    recent_events = known_events.where(
        is_recent("event_timestamp", timedelta(days=30), cutoff)
    )
    day_bit = f"shiftleft(1L, datediff(DATE '{cutoff.date()}', date(event_timestamp)))"
    return recent_events.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.expr("count(DISTINCT event_id) AS events_30d"),
        F.expr(f"bigint(bit_count(bit_or({day_bit}))) AS active_days_30d"),
    )
