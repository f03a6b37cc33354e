"""Intermediate models. They are never materialized: Spark inlines them into downstream queries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import (
    count_period_boundaries,
    timestamp_literal,
    is_recent,
    resolve_run_time,
)
from martwright.functions.logic import to_flag
from martwright.functions.numbers import exact_sum
from martwright.functions.text import normalize_email, looks_like_email
from martwright.operators.dedupe import get_first_per_key, get_latest_per_key
from martwright.operators.flatten import flatten_json_column
from martwright.operators.joins import salted_join, left_join_children
from martwright.retail.raw import raw_source
from martwright.retail.staging.views import CUSTOMERS, ORDERS
from martwright.sources.raw import Source

VERSION_ORDER_COLUMNS = ("updated_at", "loaded_at")

EVENT_PROPERTIES = (
    "page",
    "term",
    ("device", ["os", ("screen", [("width", "bigint")])]),
    ("cart", [("units", "bigint"), ("value_cents", "bigint")]),
)


def completed_orders(source: Source) -> DataFrame:
    """Return staged orders whose status is in the ``Completed`` category."""
    completed_statuses = source.read("order_status_mapping").where(
        "status_category = 'Completed'"
    )
    return ORDERS.read(source).join(completed_statuses, "status_code", "left_semi")


def distinct_payments(source: Source, *columns: str) -> DataFrame:
    """Return deduplicated payments with their ID and the given columns. Rows sharing an ID are redeliveries."""
    return source.read("raw_payments").select("payment_id", *columns).distinct()


def current_shop_orders(source: Source, *columns: str) -> DataFrame:
    """Return the latest version of each storefront order, with its ID, version timestamps and the given columns."""
    versions = (
        source.read("shop_orders")
        .where("id IS NOT NULL")
        .select("id", *VERSION_ORDER_COLUMNS, *columns)
    )
    return get_latest_per_key(versions, "id", VERSION_ORDER_COLUMNS)


def current_catalog(source: Source) -> DataFrame:
    """Return each product's name and category as of its latest price change."""
    price_changes = source.read("catalog_prices").drop("price", "unit_cost")
    order_by = ["price_updated_at", "loaded_at"]
    return get_latest_per_key(price_changes, "product_id", order_by).drop(*order_by)


def order_metrics(orders: DataFrame) -> DataFrame:
    """Compute order count, value and lifespan per customer from staged orders, regardless of status."""
    lifetime_value = exact_sum("order_total_cents").cast("double") / 100
    return orders.groupBy("customer_id").agg(
        F.expr("count(*) AS total_orders"),
        lifetime_value.alias("lifetime_value"),
        F.try_divide(lifetime_value, F.count("order_total_cents")).alias(
            "average_order_value"
        ),
        F.expr("min(ordered_at) AS first_order_at"),
        F.expr("max(ordered_at) AS last_order_at"),
        count_period_boundaries(F.min("ordered_at"), F.max("ordered_at"), "day").alias(
            "customer_lifespan_days"
        ),
    )


def customer_order_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order count, value and lifespan per customer. Orders with a null customer ID form one group."""
    return order_metrics(ORDERS.read(raw_source(spark, source_dir)))


def orders_with_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join orders to customers and payments, with one row per payment attempt and the hours to payment."""
    source = raw_source(spark, source_dir)
    orders = ORDERS.read(source).select(
        "order_id", "ordered_at", "order_total", F.col("customer_id").alias("buyer")
    )
    customers = CUSTOMERS.read(source).selectExpr(
        "customer_id AS buyer",
        "customer_id",
        "full_name AS customer_name",
        "email AS customer_email",
        "created_at AS customer_created_at",
    )
    payments = distinct_payments(
        source, "order_id", "payment_method", "paid_at", "payment_status"
    )
    orders_with_customers = salted_join(
        orders, customers, "buyer", "left", spread_by="order_id"
    )
    joined_df = left_join_children(
        orders_with_customers,
        payments,
        "order_id",
        spread_by="payment_id",
        parents_like=orders,
        children_like=source.read("raw_payments"),
    )
    return joined_df.drop("buyer").withColumns(
        {
            "hours_to_payment": count_period_boundaries(
                "ordered_at", "paid_at", "hour"
            ),
            "is_first_order": to_flag("ordered_at = customer_created_at"),
        }
    )


def active_customer_orders(
    spark: SparkSession,
    source_dir: str,
    start: datetime = datetime(2024, 1, 1),
    as_of: datetime | None = None,
) -> DataFrame:
    """Return active customers' orders since ``start``, flagging those from the last 24 hours."""
    source = raw_source(spark, source_dir)
    orders = ORDERS.read(source).where(F.col("ordered_at") >= timestamp_literal(start))
    customers = (
        CUSTOMERS.read(source)
        .where("is_active")
        .selectExpr("customer_id", "full_name AS customer_name")
    )
    recent_flag = is_recent(
        "ordered_at", timedelta(hours=24), resolve_run_time(as_of)
    ).alias("is_recent")
    joined_df = salted_join(orders, customers, "customer_id", spread_by="order_id")
    return joined_df.select(
        "order_id", "customer_id", "customer_name", "ordered_at", recent_flag
    )


def order_line_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the line count and total for each order header. Lines are aggregated before the join."""
    source = raw_source(spark, source_dir)
    lines_by_order = source.read("order_lines").groupBy(
        F.col("l_orderkey").alias("order_id")
    )
    totals = lines_by_order.agg(
        F.expr("count(*) AS line_count"), F.expr("sum(l_extendedprice) AS total_items")
    )
    headers = source.read("order_headers").selectExpr("o_orderkey AS order_id")
    return headers.join(totals, "order_id", "left").fillna(0, ["line_count"])


def deduplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the oldest account per email address. Accounts without a valid email are deduplicated by customer ID."""
    valid_email_expr = (
        f"if({looks_like_email('email')}, {normalize_email('email')}, NULL)"
    )
    accounts = (
        raw_source(spark, source_dir)
        .read("raw_customers")
        .where("customer_id IS NOT NULL")
        .selectExpr(
            "customer_id",
            f"{valid_email_expr} AS email",
            "first_name",
            "last_name",
            "created_at",
        )
        .withColumn("own_group", F.expr("if(email IS NULL, customer_id, NULL)"))
    )
    order_by = ["created_at", "customer_id", "first_name", "last_name"]
    return get_first_per_key(
        accounts, ["email", "own_group"], order_by, count_as="source_rows"
    ).drop("own_group")


def flatten_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten each event's JSON properties (page, search term, device and cart) into typed columns."""
    events = (
        raw_source(spark, source_dir)
        .read("raw_events")
        .select("event_id", "loaded_at", "event_properties")
    )
    return flatten_json_column(events, "event_properties", EVENT_PROPERTIES).drop(
        "event_properties"
    )
