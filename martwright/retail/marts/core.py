"""Jobs that publish the star schema."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import as_date, resolve_run_time, truncate_to_period
from martwright.functions.keys import surrogate_key
from martwright.quality.rules import Tables
from martwright.retail.marts.contracts import (
    CUSTOMER_DIRECTORY,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FCT_ORDERS,
)
from martwright.retail.marts.models import (
    TierThresholds,
    customer_dimension,
    customers_with_metrics,
    order_facts,
    product_dimension,
)
from martwright.retail.raw import raw_source
from martwright.retail.staging.views import CUSTOMERS, ORDERS, PRODUCTS
from martwright.session import run_concurrently
from martwright.sources.layout import DEFAULT_LAYOUT, Layout
from martwright.sources.tables import Table
from martwright.sources.warehouse import Schema, Target, open_warehouse

STAGING_MODELS = {model.name: model for model in (CUSTOMERS, PRODUCTS, ORDERS)}
MARTS = ("dim_customers", "dim_products", "fct_orders")
BY_ORDER_MONTH = Layout(
    partition_by="order_month", date_field="order_date", granularity="month"
)


def staged_tables(spark: SparkSession, source_dir: str) -> Tables:
    """Return a function that reads raw tables and staging models by name. Staging models are computed on the fly."""
    source = raw_source(spark, source_dir)
    return cache(
        lambda name: (
            STAGING_MODELS[name].read(source)
            if name in STAGING_MODELS
            else source.read(name)
        )
    )


def publish_mart(
    name: str,
    tables: Tables,
    marts: Schema,
    as_of: datetime | None = None,
    tiers: TierThresholds = TierThresholds(),
) -> Table:
    """Validate a mart's schema against its contract, then overwrite its table."""
    model, contract, layout = {
        "dim_customers": (
            partial(customer_dimension, as_of=resolve_run_time(as_of), tiers=tiers),
            DIM_CUSTOMERS,
            DEFAULT_LAYOUT,
        ),
        "dim_products": (
            partial(product_dimension, tiers=tiers),
            DIM_PRODUCTS,
            DEFAULT_LAYOUT,
        ),
        "fct_orders": (
            partial(order_facts, gather=_repartition_by_month),
            FCT_ORDERS,
            replace(BY_ORDER_MONTH, gather=False),
        ),
    }[name]
    return contract.publish(model(tables), marts.table(name), layout)


def _repartition_by_month(orders: DataFrame) -> DataFrame:
    """Repartition and sort orders by month before joins widen the rows, so the write needs no shuffle or sort.

    The ``observe`` call stops Spark from optimizing away a sort that precedes a join. Without it, the writer
    would have to sort the wide fact rows.
    """
    repartitioned = BY_ORDER_MONTH.arrange(orders).drop(BY_ORDER_MONTH.partition_by)
    month = truncate_to_period(BY_ORDER_MONTH.date_field, BY_ORDER_MONTH.granularity)
    return repartitioned.sortWithinPartitions(month).observe(
        "orders_by_month", F.count("*")
    )


def publish_marts(tables: Tables, marts: Schema, as_of: datetime | None = None) -> None:
    run_concurrently(
        marts.spark,
        [partial(publish_mart, name, tables, marts, as_of) for name in MARTS],
    )


def dim_customers(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    as_of: datetime | None = None,
    segment_floors: Mapping[str, int] = TierThresholds.segment_floors,
    engagement_days: Mapping[str, int] = TierThresholds.engagement_days,
    high_value_floor: int = TierThresholds.high_value_floor,
) -> DataFrame:
    """Publish the customer dimension with lifetime value and engagement status."""
    marts = open_warehouse(spark, target).schema("marts")
    tiers = TierThresholds(segment_floors, engagement_days, high_value_floor)
    return publish_mart(
        "dim_customers", staged_tables(spark, source_dir), marts, as_of, tiers
    ).read()


def dim_products(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    performance_floors: Mapping[str, int] = TierThresholds.performance_floors,
    price_floors: Mapping[str, int] = TierThresholds.price_floors,
    popular_from_orders: int = TierThresholds.popular_from_orders,
) -> DataFrame:
    """Publish the product dimension with sales metrics, performance tier and price tier."""
    marts = open_warehouse(spark, target).schema("marts")
    tiers = TierThresholds(
        performance_floors=performance_floors,
        price_floors=price_floors,
        popular_from_orders=popular_from_orders,
    )
    return publish_mart(
        "dim_products", staged_tables(spark, source_dir), marts, tiers=tiers
    ).read()


def fct_orders(
    spark: SparkSession, source_dir: str, target: Target = None
) -> DataFrame:
    """Publish the order fact table, partitioned by month.

    Includes dimension attributes, fulfilment times, per-customer sequence numbers and net revenue.
    """
    marts = open_warehouse(spark, target).schema("marts")
    return (
        publish_mart("fct_orders", staged_tables(spark, source_dir), marts)
        .read()
        .drop("order_month")
    )


def contract_conform(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Add a surrogate key to the customer dimension and conform it to the schema contract used by other teams."""
    customers = customers_with_metrics(
        staged_tables(spark, source_dir), resolve_run_time(as_of)
    ).withColumns(
        {
            "customer_key": surrogate_key("customer_id"),
            "first_order_date": as_date("first_order_at"),
            "last_order_date": as_date("last_order_at"),
        }
    )
    directory = CUSTOMER_DIRECTORY.conform(customers)
    CUSTOMER_DIRECTORY.verify_columns(directory)
    return directory
