"""Marts for the second storefront."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.text import parse_money
from martwright.retail.raw import raw_source
from martwright.retail.staging.intermediate import current_shop_orders
from martwright.sources.warehouse import Target, open_warehouse


def completed_order_revenue(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    exclude_test_orders: bool = True,
) -> DataFrame:
    """Publish revenue net of discounts for each storefront order whose latest version is completed."""
    source = raw_source(spark, source_dir)
    orders = current_shop_orders(
        source, "customer_id", "status", "is_test", "total_price", "discount_amount"
    )
    completed = orders.where("status = 'completed'")
    if exclude_test_orders:
        completed = completed.where("is_test IS NOT TRUE")
    revenue = completed.selectExpr(
        "id AS order_id",
        "customer_id",
        "updated_at",
        f"{parse_money('total_price')} AS order_total",
        f"{parse_money('discount_amount')} AS discount_amount",
    ).selectExpr("*", "order_total - discount_amount AS net_revenue")
    table = open_warehouse(spark, target).table("finance", "completed_order_revenue")
    return table.replace(
        revenue,
        description="Completed storefront orders with their revenue after discount.",
    ).read()
