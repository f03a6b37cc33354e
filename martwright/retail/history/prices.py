"""Price history built from the catalogue's change feed, and point-in-time enrichment of orders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.frames import materialized
from martwright.operators.history import (
    HistoryLookup,
    point_in_time_join,
    get_versions_as_of,
    build_history_from_changes,
    get_versions_for_keys,
)
from martwright.operators.joins import semi_join
from martwright.plans.snapshots import VERSION_ID, ChangeHistory
from martwright.retail.history.customers import VALIDITY_COLUMNS, customer_history
from martwright.retail.raw import raw_source, iter_run_inputs
from martwright.retail.staging.views import ORDERS
from martwright.session import run_concurrently
from martwright.sources.warehouse import Target, open_warehouse

PRICE_HISTORY = ChangeHistory("product_id", changed_at="price_updated_at")


def price_versions(changes: DataFrame) -> DataFrame:
    """Build the price history directly from the change feed, ignoring changes that arrive after a newer one."""
    return build_history_from_changes(
        changes, PRICE_HISTORY.keys, PRICE_HISTORY.changed_at, PRICE_HISTORY.arrived_at
    )


def snap_product_prices(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    earlier_loads: Sequence[datetime] = (),
) -> DataFrame:
    """Maintain SCD Type 2 price history, incrementally applying the changes loaded since the last run."""
    table = open_warehouse(spark, target).table("snapshots", "snap_product_prices")
    for run_input in iter_run_inputs(
        raw_source(spark, source_dir).read("catalog_prices"), earlier_loads, table
    ):
        PRICE_HISTORY.catch_up(run_input, table)
    return table.read().select(
        VERSION_ID,
        "product_id",
        "product_name",
        "category_id",
        "price",
        "unit_cost",
        *VALIDITY_COLUMNS,
    )


def scd2_as_of(
    spark: SparkSession, source_dir: str, moment: datetime = datetime(2023, 6, 15)
) -> DataFrame:
    """Return the full price list as of the given timestamp."""
    history = price_versions(raw_source(spark, source_dir).read("catalog_prices"))
    return get_versions_as_of(history, moment).select(
        "product_id", "product_name", "price", "unit_cost", *VALIDITY_COLUMNS
    )


def scd2_key_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the price history of discontinued products, with version numbers."""
    source = raw_source(spark, source_dir)
    discontinued = source.read("raw_products").where("NOT is_available")
    history = materialized(
        price_versions(
            semi_join(source.read("catalog_prices"), discontinued, "product_id")
        )
    )
    return get_versions_for_keys(history, discontinued, "product_id").select(
        "product_id", "version_number", "price", *VALIDITY_COLUMNS
    )


def orders_point_in_time(
    spark: SparkSession, source_dir: str, target: Target = None
) -> DataFrame:
    """Enrich each order with the customer name, customer city and product price as of the order timestamp."""
    warehouse = open_warehouse(spark, target)
    customers, prices = run_concurrently(
        spark,
        [
            lambda: customer_history(spark, source_dir, warehouse).read(),
            lambda: snap_product_prices(spark, source_dir, warehouse),
        ],
    )
    return point_in_time_join(
        ORDERS.read(raw_source(spark, source_dir)).select(
            "order_id", "ordered_at", "customer_id", "product_id"
        ),
        "ordered_at",
        HistoryLookup(
            customers,
            "customer_id",
            {"customer_name": "customer_name", "customer_city_at_order": "city"},
        ),
        HistoryLookup(prices, "product_id", {"product_price_at_order": "price"}),
    )
