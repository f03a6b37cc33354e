"""User activity and order fulfillment metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import count_period_boundaries, truncate_to_period
from martwright.functions.logic import map_values
from martwright.functions.numbers import safe_divide
from martwright.operators.dedupe import get_latest_per_key
from martwright.operators.pivot import unpivot_counts, pivot_counts
from martwright.operators.profiles import histogram_percentiles, rolling_approx_distinct
from martwright.operators.sessions import session_progress, sessionize
from martwright.retail.raw import raw_source
from martwright.retail.staging.views import ORDERS
from martwright.sources.warehouse import Target, open_warehouse

FUNNEL_STEPS = ("product_view", "add_to_cart", "checkout", "purchase")
ACTIVE_USER_WINDOWS = {"users_1d": 1, "users_7d": 7, "users_30d": 30}
DELIVERY_PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def user_sessions(
    spark: SparkSession, source_dir: str, timeout_minutes: int = 30
) -> DataFrame:
    """Sessionize each user's events by inactivity timeout, using the most recently loaded version of each event."""
    raw_events = (
        raw_source(spark, source_dir)
        .read("raw_events")
        .selectExpr(
            "event_id",
            "user_id",
            "event_timestamp",
            "event_type = 'purchase' AS is_purchase",
            "loaded_at",
        )
    )
    events = get_latest_per_key(raw_events, "event_id", "loaded_at").where(
        "user_id IS NOT NULL"
    )
    count_conditions = {"event_count": F.lit(True), "purchases": F.col("is_purchase")}
    return sessionize(
        events,
        "user_id",
        "event_timestamp",
        timedelta(minutes=timeout_minutes),
        count_conditions,
    )


def conversion_funnel(
    spark: SparkSession,
    source_dir: str,
    timeout_minutes: int = 30,
    steps: Sequence[str] = FUNNEL_STEPS,
) -> DataFrame:
    """Return daily counts of sessions reaching each funnel step in order, with the conversion rate from the previous step."""
    step = map_values(
        "event_type", {name: number for number, name in enumerate(steps, start=1)}
    ).alias("step")
    raw_events = raw_source(spark, source_dir).read("raw_events")
    raw_events = raw_events.select(
        "event_id", "user_id", "event_timestamp", step, "loaded_at"
    )
    events = get_latest_per_key(raw_events, "event_id", "loaded_at").where(
        "user_id IS NOT NULL"
    )
    sessions = session_progress(
        events,
        "user_id",
        "event_timestamp",
        timedelta(minutes=timeout_minutes),
        "step",
        len(steps),
        like=raw_events,
    )
    step_counts = F.array(
        *(F.count_if(F.col("reached") >= number) for number in range(len(steps) + 1))
    )
    daily = sessions.groupBy(F.expr("date(started_at) AS session_date")).agg(
        step_counts.alias("visits")
    )
    return daily.select(
        "*", F.posexplode(F.lit(list(steps))).alias("before", "step_name")
    ).select(
        "session_date",
        F.expr("before + 1L AS step_number"),
        "step_name",
        F.expr("visits[0] AS total_sessions"),
        F.expr("visits[before + 1] AS reached_sessions"),
        safe_divide(F.expr("visits[before + 1]"), F.expr("visits[before]")).alias(
            "conversion_rate"
        ),
    )


def active_users_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate daily, weekly and monthly active user counts for each day with events."""
    events = raw_source(spark, source_dir).read("raw_events")
    activity = events.selectExpr(
        "date(event_timestamp) AS activity_date", "user_id"
    ).dropna()
    return rolling_approx_distinct(
        activity, "activity_date", "user_id", ACTIVE_USER_WINDOWS, count_as="event_rows"
    )


def pivot_dynamic(
    spark: SparkSession, source_dir: str, target: Target = None
) -> DataFrame:
    """Publish per-user event counts pivoted on the event types found in the data, and return the table unpivoted."""
    events = (
        raw_source(spark, source_dir).read("raw_events").where("user_id IS NOT NULL")
    )
    table = open_warehouse(spark, target).table("product", "user_event_counts")
    table.replace(
        pivot_counts(events, "user_id", "event_type"),
        description="Events per user and type.",
    )
    return unpivot_counts(table.read(), "user_id", "column_name", "event_count")


def fulfillment_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the p50, p90 and p99 hours from order to delivery for each order month."""
    delivered = ORDERS.read(raw_source(spark, source_dir)).where(
        "delivered_at >= ordered_at"
    )
    durations = delivered.select(
        truncate_to_period("ordered_at", "month").alias("order_month"),
        count_period_boundaries("ordered_at", "delivered_at", "hour").alias("hours"),
    )
    return histogram_percentiles(
        durations,
        "order_month",
        "hours",
        DELIVERY_PERCENTILES,
        count_as="delivered_orders",
    )
