"""Transformations that build the star schema from staging and lookup tables.

Orders are aggregated before being joined to a dimension. No broadcast joins are forced: Spark
broadcasts a side when its measured size allows it, and otherwise splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.frames import is_broadcast_by_spark
from martwright.functions.dates import count_period_boundaries, timestamp_literal
from martwright.functions.logic import case_when, to_flag, tier
from martwright.functions.numbers import exact_sum
from martwright.operators.hot_keys import HotKeys
from martwright.operators.joins import salted_join, prepare_for_skew_join
from martwright.operators.ordered import with_sequence_number
from martwright.quality.rules import Tables

# Sort by timestamp and ID; the remaining columns only break ties between rows with a duplicate ID.
ORDER_SEQUENCE = (
    "ordered_at",
    "order_id",
    "product_id",
    "quantity",
    "status_code",
    "payment_method_code",
    "order_total_cents",
    "shipped_at",
    "delivered_at",
)

type Gather = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TierThresholds:
    """Business tier thresholds: minimum amounts in currency units (highest first) and days since the last order."""

    segment_floors: Mapping[str, int] = MappingProxyType(
        {"VIP": 500, "Regular": 200, "Occasional": 50}
    )
    engagement_days: Mapping[str, int] = MappingProxyType(
        {"Active": 30, "At Risk": 90, "Dormant": 180}
    )
    high_value_floor: int = 500
    performance_floors: Mapping[str, int] = MappingProxyType(
        {"Best Seller": 100, "Popular": 50}
    )
    price_floors: Mapping[str, int] = MappingProxyType(
        {"Premium": 100, "Mid-Range": 50}
    )
    popular_from_orders: int = 5

    def segment(self, lifetime_value: Column) -> Column:
        return tier(
            lifetime_value,
            self.segment_floors,
            F.when(lifetime_value > 0, "New").otherwise("Prospect"),
        )

    def engagement(self, days_since_order: Column) -> Column:
        recency_conditions = {
            label: days_since_order <= days
            for label, days in self.engagement_days.items()
        }
        return case_when(
            {"Never Ordered": days_since_order.isNull(), **recency_conditions},
            "Churned",
        )


def customer_dimension(
    tables: Tables, as_of: datetime, tiers: TierThresholds = TierThresholds()
) -> DataFrame:
    """Build the customer dimension with country attributes, order metrics, segment and engagement status."""
    countries = tables("country_codes").selectExpr(
        "country_code",
        "country_name",
        "region AS country_region",
        "currency_code AS country_currency",
    )
    return customers_with_metrics(tables, as_of, tiers).join(
        countries, "country_code", "left"
    )


def customers_with_metrics(
    tables: Tables, as_of: datetime, tiers: TierThresholds = TierThresholds()
) -> DataFrame:
    customers = tables("stg_customers").withColumnRenamed(
        "created_at", "customer_since"
    )
    enriched = customers.join(
        prepare_for_skew_join(_customer_order_metrics(tables), "customer_id"),
        "customer_id",
        "left",
    ).fillna(
        0, ["total_orders", "completed_orders", "cancelled_orders", "lifetime_value"]
    )
    return enriched.withColumns(
        {
            "customer_lifespan_days": count_period_boundaries(
                "first_order_at", "last_order_at", "day"
            ),
            "customer_segment": tiers.segment(F.col("lifetime_value")),
            "engagement_status": tiers.engagement(
                count_period_boundaries(
                    "last_order_at", timestamp_literal(as_of), "day"
                )
            ),
            "is_high_value": F.col("lifetime_value") >= tiers.high_value_floor,
            "is_first_order_same_day": to_flag(
                "date(customer_since) = date(first_order_at)"
            ),
        }
    )


def product_dimension(
    tables: Tables, tiers: TierThresholds = TierThresholds()
) -> DataFrame:
    """Build the product dimension with sales metrics and tiers."""
    enriched = tables("stg_products").join(
        prepare_for_skew_join(_product_sales_metrics(tables), "product_id"),
        "product_id",
        "left",
    )
    default_tier = F.expr("if(total_revenue > 0, 'Regular', 'New/No Sales')")
    return enriched.fillna(
        0, ["total_orders", "total_quantity_sold", "total_revenue", "unique_customers"]
    ).withColumns(
        {
            "product_performance_tier": tier(
                "total_revenue", tiers.performance_floors, default_tier
            ),
            "price_tier": tier("price_amount", tiers.price_floors, "Budget"),
            "is_popular": F.col("total_orders") >= tiers.popular_from_orders,
        }
    )


def find_hot_order_keys(
    orders: DataFrame, total: int | None = None, share: float = 1.0
) -> dict[str, HotKeys]:
    """Find customer and product keys with too many orders for one task. See ``HotKeys.find_each`` for the arguments."""
    sort_columns_by_key = {"customer_id": ORDER_SEQUENCE[:2], "product_id": ()}
    return dict(
        zip(
            sort_columns_by_key,
            HotKeys.find_each(orders, list(sort_columns_by_key.items()), total, share),
            strict=True,
        )
    )


def order_facts(
    tables: Tables,
    hot: Mapping[str, HotKeys] | None = None,
    numbered_after: Column | None = None,
    gather: Gather | None = None,
) -> DataFrame:
    """Build order facts with dimension attributes, fulfilment times and per-customer sequence numbers.

    Args:
        hot: Precomputed ``find_hot_order_keys`` result for the staged orders, if available.
        numbered_after: Sequence number offset, used when the input contains only each customer's latest orders.
        gather: Function that repartitions the orders for writing. See ``enrich_orders``.
    """
    orders = tables("stg_orders")
    hot = hot or find_hot_order_keys(orders)
    numbered = with_sequence_number(
        orders,
        "customer_id",
        ORDER_SEQUENCE,
        "customer_order_number",
        hot["customer_id"],
    )
    if numbered_after is not None:
        numbered = numbered.withColumn(
            "customer_order_number", numbered_after + F.col("customer_order_number")
        )
    return enrich_orders(numbered, tables, hot, gather).withColumns(
        {
            "is_first_order": F.expr("customer_order_number = 1"),
            "hours_to_ship": count_period_boundaries(
                "ordered_at", "shipped_at", "hour"
            ),
            "hours_to_deliver": count_period_boundaries(
                "shipped_at", "delivered_at", "hour"
            ),
            "total_fulfillment_hours": count_period_boundaries(
                "ordered_at", "delivered_at", "hour"
            ),
        }
    )


def enrich_orders(
    orders: DataFrame,
    tables: Tables,
    hot: Mapping[str, HotKeys] | None = None,
    gather: Gather | None = None,
) -> DataFrame:
    """Join orders to their dimensions.

    Duplicate customer or product keys fan out the order rows, which is left for the data quality tests to catch.

    ``gather`` repartitions the orders for writing. Broadcast joins preserve partitioning, so they run
    afterwards and the columns they add are never shuffled.
    """
    customers = tables("stg_customers").join(
        tables("country_codes"), "country_code", "left"
    )
    dimensions_by_key = {
        "customer_id": customers.selectExpr(
            "customer_id",
            "full_name AS customer_name",
            "email AS customer_email",
            "country_code AS customer_country_code",
            "country_name AS customer_country_name",
            "region AS customer_region",
        ),
        "product_id": tables("stg_products").selectExpr(
            "product_id",
            "product_name",
            "product_category",
            "price_amount AS product_unit_price",
        ),
        "status_code": tables("order_status_mapping").selectExpr(
            "status_code",
            "status_name",
            "status_category",
            "is_final AS is_status_final",
        ),
        "payment_method_code": tables("payment_methods").selectExpr(
            "payment_method_code",
            "payment_method_name",
            "payment_category AS payment_method_category",
        ),
    }

    def join_dimension(df: DataFrame, key: str) -> DataFrame:
        dimension = dimensions_by_key[key]
        hot_keys = (hot or {}).get(key)
        return salted_join(
            df, dimension, key, "left", "order_id", tables("stg_orders"), hot_keys
        )

    broadcast_keys = [
        key
        for key, dimension in dimensions_by_key.items()
        if gather and is_broadcast_by_spark(dimension)
    ]
    orders = reduce(
        join_dimension,
        [key for key in dimensions_by_key if key not in broadcast_keys],
        orders,
    )
    if gather:
        orders = reduce(join_dimension, broadcast_keys, gather(orders))
    return orders.selectExpr(
        "*",
        "status_category <=> 'Completed' AS is_completed",
        "status_category <=> 'Cancelled' AS is_cancelled",
        "if(status_category = 'Completed', order_total, 0) AS net_revenue",
    )


def categorized_orders(tables: Tables) -> DataFrame:
    categories = tables("order_status_mapping").select("status_code", "status_category")
    orders = tables("stg_orders").join(categories, "status_code", "left")
    return orders.selectExpr(
        "*",
        "if(status_category = 'Completed', order_total_cents, NULL) AS earned_cents",
    )


def _customer_order_metrics(tables: Tables) -> DataFrame:
    """Compute order metrics per customer. Pre-aggregating to one row per order avoids three distinct counts."""
    per_order = (
        categorized_orders(tables)
        .groupBy("customer_id", "order_id")
        .agg(
            F.expr("any(status_category = 'Completed') AS completed"),
            F.expr("any(status_category = 'Cancelled') AS cancelled"),
            exact_sum("earned_cents").alias("cents"),
            F.expr("count(earned_cents) AS totals"),
            F.expr("min(ordered_at) AS earliest"),
            F.expr("max(ordered_at) AS latest"),
        )
    )
    return per_order.groupBy("customer_id").agg(
        F.expr("count(*) AS total_orders"),
        F.expr("count_if(completed) AS completed_orders"),
        F.expr("count_if(cancelled) AS cancelled_orders"),
        F.expr("double(sum(cents)) / 100 AS lifetime_value"),
        F.expr(
            "try_divide(double(sum(cents)) / 100, sum(totals)) AS average_order_value"
        ),
        F.expr("min(earliest) AS first_order_at"),
        F.expr("max(latest) AS last_order_at"),
    )


def _product_sales_metrics(tables: Tables) -> DataFrame:
    """Compute sales metrics per product.

    Customers are counted separately because a second distinct count in the same aggregation would triple the rows.
    """
    sales = (
        categorized_orders(tables)
        .groupBy("product_id")
        .agg(
            F.expr("count(DISTINCT order_id) AS total_orders"),
            F.expr("sum(quantity) AS total_quantity_sold"),
            (exact_sum("earned_cents").cast("double") / 100).alias("total_revenue"),
            F.expr("count(earned_cents) AS totals"),
            F.expr("min(ordered_at) AS first_sold_at"),
            F.expr("max(ordered_at) AS last_sold_at"),
        )
    )
    customer_counts = (
        tables("stg_orders")
        .groupBy("product_id")
        .agg(F.expr("count(DISTINCT customer_id) AS unique_customers"))
    )
    return (
        sales.join(customer_counts, "product_id")
        .withColumn("avg_order_value", F.try_divide("total_revenue", "totals"))
        .drop("totals")
    )
