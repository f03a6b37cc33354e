"""Revenue and payment reports for finance."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import truncate_to_period
from martwright.functions.logic import map_values
from martwright.functions.numbers import (
    exact_sum,
    filtered_metric,
    safe_divide,
    sum_or_zero,
)
from martwright.operators.calendars import build_calendar, fill_missing_days
from martwright.operators.pivot import pivot_values
from martwright.plans.sql_models import (
    AMOUNT_IF,
    CENTS_TO_UNITS,
    SAFE_DIVIDE,
    SqlFunction,
    SqlModel,
)
from martwright.retail.raw import raw_source
from martwright.retail.staging.intermediate import completed_orders, distinct_payments
from martwright.retail.staging.views import ORDERS, PRODUCTS
from martwright.sources.warehouse import Target, open_warehouse

MAIN_PAYMENT_METHODS = {
    "credit_card": "Card",
    "wallet": "Wallet",
    "bank_transfer": "Bank",
}

METHOD_LABELS = SqlFunction(
    "payment_method_labels()",
    "TABLE (payment_method string, label string)",
    "SELECT * FROM VALUES "
    + ", ".join(
        f"('{method}', '{label}')" for method, label in MAIN_PAYMENT_METHODS.items()
    ),
)

DAILY_COLLECTIONS = SqlModel(
    """
    SELECT CAST(paid_at AS date) AS paid_date,
           coalesce(label, 'Unknown') AS method_label,
           count(*) AS attempts,
           count_if(payment_status = 'succeeded') AS succeeded,
           count_if(payment_status = 'failed') AS failed,
           cents_to_units(sum(amount_if(payment_status = 'succeeded', amount))) AS collected,
           safe_divide(count_if(payment_status = 'succeeded'), count_if(payment_status = 'failed'))
               AS succeeded_per_failed
    FROM {payments} LEFT JOIN payment_method_labels() USING (payment_method)
    WHERE paid_at >= :start_date
    GROUP BY 1, 2
    """,
    helpers=(METHOD_LABELS, AMOUNT_IF, CENTS_TO_UNITS, SAFE_DIVIDE),
)


def sql_model(
    spark: SparkSession, source_dir: str, start_date: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Run the analyst-maintained SQL model of payment attempts and amounts collected per day and method."""
    payments = distinct_payments(
        raw_source(spark, source_dir),
        "payment_method",
        "payment_status",
        "amount",
        "paid_at",
    )
    return DAILY_COLLECTIONS.run(
        spark, {"payments": payments}, {"start_date": start_date}
    )


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total order value and distinct customer count per calendar month, across all order statuses."""
    orders = ORDERS.read(raw_source(spark, source_dir))
    return orders.groupBy(
        truncate_to_period("ordered_at", "month").alias("order_month")
    ).agg(
        (exact_sum("order_total_cents").cast("double") / 100).alias("total_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def daily_revenue_by_category(
    spark: SparkSession,
    source_dir: str,
    start: date = date(2023, 1, 1),
    end: date = date(2025, 1, 1),
) -> DataFrame:
    """Return daily completed-order revenue per product category over ``[start, end)``, filling in missing days.

    A product with multiple categories is assigned to the lexicographically first to avoid double-counting orders.
    """
    source = raw_source(spark, source_dir)
    categories = (
        PRODUCTS.read(source)
        .groupBy("product_id")
        .agg(F.expr("min(product_category) AS listed_category"))
    )
    orders = completed_orders(source).where(
        (F.col("order_date") >= start) & (F.col("order_date") < end)
    )
    daily = (
        orders.groupBy("product_id", "order_date")
        .agg(F.expr("count(*) AS orders"), F.expr("sum(order_total_cents) AS cents"))
        .join(categories, "product_id", "left")
        .groupBy(
            "order_date",
            F.expr("coalesce(listed_category, 'Unknown') AS product_category"),
        )
        .agg(
            F.expr("sum(orders) AS order_rows"),
            sum_or_zero("cents").alias("revenue_cents"),
        )
    )
    return fill_missing_days(daily, "product_category", "order_date", start, end)


def date_dimension(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    first_day: date = date(2020, 1, 1),
    last_day: date = date(2024, 12, 31),
    fiscal_first_month: int = 7,
) -> DataFrame:
    """Publish the date dimension with fiscal periods, and return it joined to daily order counts."""
    table = open_warehouse(spark, target).table("marts", "dim_date")
    table.replace(
        build_calendar(spark, first_day, last_day, fiscal_first_month),
        description="Days with their periods.",
    )
    orders = ORDERS.read(raw_source(spark, source_dir))
    daily_counts = orders.groupBy(F.col("order_date").alias("calendar_date")).agg(
        F.expr("count(*) AS order_rows")
    )
    return (
        table.read()
        .join(daily_counts, "calendar_date", "left")
        .fillna(0, ["order_rows"])
    )


def pivot_payment_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot each order's payment amounts, in cents, into one column per main payment method."""
    payments = distinct_payments(
        raw_source(spark, source_dir), "order_id", "payment_method", "amount"
    )
    return pivot_values(
        payments,
        "order_id",
        "payment_method",
        list(MAIN_PAYMENT_METHODS),
        "amount",
        suffix="_amount",
    )


def payment_method_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the charge success rate (by count) and refund rate (by amount) per month and payment method."""
    payments = distinct_payments(
        raw_source(spark, source_dir),
        "payment_method",
        "payment_status",
        "amount",
        "paid_at",
    )
    method = map_values("payment_method", MAIN_PAYMENT_METHODS, "Unknown").alias(
        "method_label"
    )
    settled = payments.where("paid_at IS NOT NULL")
    monthly = settled.groupBy(
        truncate_to_period("paid_at", "month").alias("paid_month"), method
    ).agg(
        filtered_metric(F.count, "amount", "amount > 0").alias("charges"),
        filtered_metric(
            F.count, "amount", "amount > 0 AND payment_status = 'succeeded'"
        ).alias("succeeded"),
        filtered_metric(
            F.sum, "amount", "amount > 0 AND payment_status = 'succeeded'"
        ).alias("collected_cents"),
        filtered_metric(
            F.sum, F.abs("amount"), "amount < 0 AND payment_status = 'succeeded'"
        ).alias("refunded_cents"),
    )
    return monthly.withColumns(
        {
            "success_rate": safe_divide("succeeded", "charges", default=None),
            "refund_rate": safe_divide(
                F.zeroifnull("refunded_cents"), "collected_cents", default=None
            ),
        }
    )
