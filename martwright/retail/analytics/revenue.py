"""Month-over-month revenue movement analysis."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import (
    resolve_run_time,
    period_start,
    truncate_to_period,
)
from martwright.functions.numbers import sum_or_zero
from martwright.operators.calendars import build_date_spine
from martwright.retail.raw import LEDGER_START_DATE, raw_source
from martwright.retail.staging.intermediate import completed_orders

MOVEMENTS = ("new", "reactivated", "expansion", "contraction", "churned")


def revenue_movements(
    spark: SparkSession,
    source_dir: str,
    start: date = LEDGER_START_DATE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Split each month's change in completed revenue into new, reactivated, expansion, contraction and churned."""
    first_month = period_start(start, "month")
    end = period_start(resolve_run_time(as_of).date(), "month")
    orders = completed_orders(raw_source(spark, source_dir))
    orders = orders.where(F.isnotnull("customer_id") & (F.col("order_date") < end))
    monthly_spend = orders.groupBy(
        "customer_id", truncate_to_period("order_date", "month").alias("month")
    ).agg(sum_or_zero("order_total_cents").alias("cents"))
    monthly_totals = (
        _compute_movements(monthly_spend)
        .groupBy("revenue_month")
        .agg(
            F.expr("sum(before) AS opening_cents"),
            *(
                F.expr(
                    f"sum(if(movement = '{kind}', after - before, 0)) AS {kind}_cents"
                )
                for kind in MOVEMENTS
            ),
            F.expr("sum(after) AS closing_cents"),
            F.expr("count_if(movement != 'churned') AS active_customers"),
            F.expr("count_if(movement = 'new') AS new_customers"),
            F.expr("count_if(movement = 'churned') AS churned_customers"),
        )
    )
    month_spine = build_date_spine(spark, first_month, end, "month", "revenue_month")
    return month_spine.join(monthly_totals, "revenue_month", "left").fillna(0)


def _compute_movements(monthly_spend: DataFrame) -> DataFrame:
    """Return a movement row per customer and active month, plus a churn row after each run of consecutive months."""
    customer_window = "OVER (PARTITION BY customer_id ORDER BY month)"
    with_adjacent_months = monthly_spend.selectExpr(
        "*",
        f"lag(month) {customer_window} = add_months(month, -1) AS continues",
        f"lag(cents) {customer_window} AS last_cents",
        f"lead(month) {customer_window} <=> add_months(month, 1) AS stays",
    )
    movement = """CASE WHEN continues IS NULL THEN 'new' WHEN NOT continues THEN 'reactivated'
                       WHEN cents > last_cents THEN 'expansion' ELSE 'contraction' END"""
    active_row = f"month, {movement}, if(continues, last_cents, 0), cents"
    churn_row = "if(stays, NULL, add_months(month, 1)), 'churned', cents, 0L"
    movements = with_adjacent_months.selectExpr(
        f"stack(2, {active_row}, {churn_row}) AS (revenue_month, movement, before, after)"
    )
    return movements.where("revenue_month IS NOT NULL")
