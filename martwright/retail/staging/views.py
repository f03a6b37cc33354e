"""Staging views that normalize values and drop rows with null keys. Duplicates are kept for data tests to detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.text import (
    normalize_code,
    normalize_email,
    full_name,
    parse_money,
    parse_utc_time,
)
from martwright.plans.views import StagingColumn, StagingModel
from martwright.retail.raw import raw_source
from martwright.sources.warehouse import Target, open_warehouse

CUSTOMERS = StagingModel(
    name="stg_customers",
    raw_table="raw_customers",
    description="Customer accounts with tidy names, addresses and country codes.",
    columns=(
        StagingColumn("customer_id", "bigint"),
        StagingColumn("first_name", "string", "trim(first_name)"),
        StagingColumn("last_name", "string", "trim(last_name)"),
        StagingColumn("full_name", "string", full_name("first_name", "last_name")),
        StagingColumn("email", "string", normalize_email("email")),
        StagingColumn("country_code", "string", normalize_code("country_code")),
        StagingColumn("is_active", "boolean", "is_active IS TRUE"),
        StagingColumn("created_at", "timestamp_ntz"),
    ),
    where="customer_id IS NOT NULL",
)

PRODUCTS = StagingModel(
    name="stg_products",
    raw_table="raw_products",
    description="The catalogue, with prices in currency units. A product is on sale unless marked otherwise.",
    columns=(
        StagingColumn("product_id", "bigint"),
        StagingColumn("product_name", "string", "trim(product_name)"),
        StagingColumn("product_category", "string", "trim(category)"),
        StagingColumn("price_cents", "bigint"),
        StagingColumn("price_amount", "double", "price_cents / 100"),
        StagingColumn("currency_code", "string", normalize_code("currency_code")),
        StagingColumn("is_available", "boolean", "is_available IS NOT FALSE"),
    ),
    where="product_id IS NOT NULL",
)

ORDERS = StagingModel(
    name="stg_orders",
    raw_table="raw_orders",
    description="Orders that have an id and a time, with tidy codes, amounts and shipping flags.",
    columns=(
        StagingColumn("order_id", "bigint"),
        StagingColumn("customer_id", "bigint"),
        StagingColumn("product_id", "bigint"),
        StagingColumn("quantity", "bigint"),
        StagingColumn("status_code", "string", normalize_code("status_code")),
        StagingColumn(
            "payment_method_code", "string", normalize_code("payment_method_code")
        ),
        StagingColumn("order_total_cents", "bigint"),
        StagingColumn("order_total", "double", "order_total_cents / 100"),
        StagingColumn("ordered_at", "timestamp_ntz"),
        StagingColumn("order_date", "date", "CAST(ordered_at AS date)"),
        StagingColumn("shipped_at", "timestamp_ntz"),
        StagingColumn("delivered_at", "timestamp_ntz"),
        StagingColumn("is_shipped", "boolean", "shipped_at IS NOT NULL"),
        StagingColumn("is_delivered", "boolean", "delivered_at IS NOT NULL"),
    ),
    where="order_id IS NOT NULL AND ordered_at IS NOT NULL",
)

SHOP_ORDERS = StagingModel(
    name="stg_shop_orders",
    raw_table="shop_orders",
    description="Every version of the storefront's orders, read from text. Unreadable values are null.",
    columns=(
        StagingColumn("order_id", "bigint", "id"),
        StagingColumn("customer_id", "bigint"),
        StagingColumn("order_total", "decimal(10,2)", parse_money("total_price")),
        StagingColumn("order_subtotal", "decimal(10,2)", parse_money("subtotal_price")),
        StagingColumn(
            "discount_amount", "decimal(10,2)", parse_money("discount_amount")
        ),
        StagingColumn("ordered_at", "timestamp_ntz", parse_utc_time("created_at")),
        StagingColumn("updated_at", "timestamp_ntz"),
        StagingColumn("customer_email", "string", normalize_email("email")),
        StagingColumn("currency_code", "string", "upper(currency)"),
        StagingColumn("is_cancelled", "boolean", "cancelled <=> 'true'"),
        StagingColumn("loaded_at", "timestamp_ntz"),
    ),
    where="id IS NOT NULL",
)


def stg_customers(
    spark: SparkSession, source_dir: str, target: Target = None
) -> DataFrame:
    """Publish the staging view of cleaned customers that the marts read."""
    return CUSTOMERS.publish(
        raw_source(spark, source_dir), open_warehouse(spark, target).schema("staging")
    )


def stg_products(
    spark: SparkSession, source_dir: str, target: Target = None
) -> DataFrame:
    """Publish the staging view of cleaned products."""
    return PRODUCTS.publish(
        raw_source(spark, source_dir), open_warehouse(spark, target).schema("staging")
    )


def stg_orders(
    spark: SparkSession, source_dir: str, target: Target = None
) -> DataFrame:
    """Publish the staging view of cleaned orders."""
    return ORDERS.publish(
        raw_source(spark, source_dir), open_warehouse(spark, target).schema("staging")
    )


def stg_shop_orders(
    spark: SparkSession, source_dir: str, target: Target = None
) -> DataFrame:
    """Publish the staging view that renames and parses the storefront feed's string columns."""
    return SHOP_ORDERS.publish(
        raw_source(spark, source_dir), open_warehouse(spark, target).schema("staging")
    )
