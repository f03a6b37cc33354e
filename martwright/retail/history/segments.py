"""Customer segment history, reconstructed from past orders."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import resolve_run_time, period_start
from martwright.functions.numbers import cents_to_units, sum_or_zero
from martwright.retail.marts.core import staged_tables
from martwright.retail.marts.models import TierThresholds, categorized_orders
from martwright.retail.raw import LEDGER_START_DATE
from martwright.sources.warehouse import Target, open_warehouse

_CUSTOMER_WINDOW = "OVER (PARTITION BY customer_id ORDER BY valid_from)"


def customer_segment_history(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    start: date = LEDGER_START_DATE,
    as_of: datetime | None = None,
    segment_floors: Mapping[str, int] = TierThresholds.segment_floors,
    engagement_days: Mapping[str, int] = TierThresholds.engagement_days,
) -> DataFrame:
    """Publish each customer's segment and engagement status as of the first of each month, with one row per change."""
    tables = staged_tables(spark, source_dir)
    tiers = TierThresholds(segment_floors, engagement_days)
    first_month = period_start(start, "month")
    last_month = period_start(resolve_run_time(as_of).date(), "month")
    metrics = _cumulative_customer_metrics(
        categorized_orders(tables), tables("stg_customers"), first_month, last_month
    )
    table = open_warehouse(spark, target).table("snapshots", "customer_segments")
    return table.replace(
        _find_state_changes(metrics, tiers, last_month),
        description="Segment and engagement over time.",
    ).read()


def _cumulative_customer_metrics(
    orders: DataFrame, customers: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute each customer's lifetime value and last order date at each month start that follows new orders.

    There is at most one row per customer and month, which bounds the size of each window partition.
    """
    valid_from = F.greatest(
        _next_month_start(F.col("order_date")), F.lit(first_month)
    ).alias("valid_from")
    monthly = (
        orders.where(F.col("order_date") < last_month)
        .groupBy("customer_id", valid_from)
        .agg(
            sum_or_zero("earned_cents").alias("cents"),
            F.max("order_date").alias("last_order"),
        )
    )
    return monthly.join(
        customers.select("customer_id").distinct(), "customer_id", "left_semi"
    ).selectExpr(
        "*",
        f"sum(cents) {_CUSTOMER_WINDOW} AS lifetime_value_cents",
        f"lead(valid_from) {_CUSTOMER_WINDOW} AS superseded",
    )


def _find_state_changes(
    metrics: DataFrame, tiers: TierThresholds, last_month: date
) -> DataFrame:
    """Return one row per change in a customer's segment or engagement status.

    Between orders, the state only changes when a recency threshold is crossed, so only those dates are evaluated.
    """
    threshold_dates = [
        _next_month_start(F.date_add("last_order", days))
        for days in tiers.engagement_days.values()
    ]
    candidates = metrics.withColumn(
        "day", F.explode(F.array_distinct(F.array("valid_from", *threshold_dates)))
    )
    valid_candidates = candidates.where(
        F.col("day").between(F.col("valid_from"), last_month)
    ).where("(day >= superseded) IS NOT TRUE")
    state = F.struct(
        tiers.segment(cents_to_units("lifetime_value_cents")).alias("customer_segment"),
        tiers.engagement(F.datediff("day", "last_order")).alias("engagement_status"),
    )
    states = valid_candidates.select(
        "customer_id",
        state.alias("state"),
        "lifetime_value_cents",
        F.col("day").alias("valid_from"),
    )
    state_changes = states.selectExpr(
        "*", f"lag(state) {_CUSTOMER_WINDOW} AS earlier"
    ).where("state IS DISTINCT FROM earlier")
    return state_changes.selectExpr(
        "customer_id",
        "state.*",
        "lifetime_value_cents",
        "valid_from",
        f"lead(valid_from) {_CUSTOMER_WINDOW} AS valid_to",
    )


def _next_month_start(date_col: Column) -> Column:
    return F.date_add(F.last_day(date_col), 1)
