"""Reconciliation of amounts across orders, prices, discounts and payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import cents_to_units
from martwright.functions.text import parse_money
from martwright.operators.joins import salted_join
from martwright.quality.reconcile import (
    find_above_ratio,
    ledger_imbalance,
    find_mismatched_totals,
    find_outside_tolerance,
)
from martwright.retail.raw import raw_source
from martwright.retail.staging.intermediate import (
    current_shop_orders,
    distinct_payments,
)
from martwright.retail.staging.views import ORDERS, PRODUCTS

TOLERANCE_CENTS = 1


def check_within_tolerance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose total (``value1``) is over one percent off quantity times list price (``value2``)."""
    source = raw_source(spark, source_dir)
    prices = PRODUCTS.read(source).select("product_id", "price_cents")
    priced_orders = salted_join(
        ORDERS.read(source), prices, "product_id", spread_by="order_id"
    ).selectExpr(
        "order_id",
        "product_id",
        "order_total_cents AS value1",
        "try_multiply(quantity, price_cents) AS value2",
    )
    return find_outside_tolerance(priced_orders, "value1", "value2")


def check_totals_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose total differs by more than a cent from the sum of their successful charges."""
    source = raw_source(spark, source_dir)
    payments = distinct_payments(source, "order_id", "amount", "payment_status")
    charges = payments.where("payment_status = 'succeeded' AND amount > 0")
    orders = ORDERS.read(source).selectExpr(
        "order_id", "order_total_cents AS order_total"
    )
    mismatches = find_mismatched_totals(
        orders, charges, "order_id", "order_total", "amount", TOLERANCE_CENTS
    )
    return mismatches.select(
        "order_id",
        *_to_currency_units(
            ["order_total", "calculated_total", "difference"], "decimal(20,2)"
        ),
    )


def check_discount_limit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return storefront orders whose latest version has a discount of more than half the subtotal."""
    orders = current_shop_orders(
        raw_source(spark, source_dir), "discount_amount", "subtotal_price"
    ).selectExpr(
        "id AS order_id",
        f"{parse_money('discount_amount')} AS discount_amount",
        f"{parse_money('subtotal_price')} AS order_subtotal",
    )
    return find_above_ratio(
        orders, "discount_amount", "order_subtotal"
    ).withColumnRenamed("share_pct", "discount_pct")


def check_ledger_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row if completed orders (debits) and successful payments (credits) do not balance, otherwise none."""
    source = raw_source(spark, source_dir)
    debits = (
        ORDERS.read(source)
        .join(source.read("order_status_mapping"), "status_code")
        .selectExpr(
            "'debit' AS entry_type",
            "order_total_cents AS amount",
            "status_category = 'Completed' AS is_posted",
        )
    )
    credits = distinct_payments(source, "amount", "payment_status").selectExpr(
        "'credit' AS entry_type", "amount", "payment_status = 'succeeded' AS is_posted"
    )
    imbalance = ledger_imbalance(debits.unionByName(credits), TOLERANCE_CENTS)
    return imbalance.select(*_to_currency_units(imbalance.columns, "decimal(24,2)"))


def _to_currency_units(columns: list[str], decimal_type: str) -> list[Column]:
    return [
        cents_to_units(F.col(name)).cast(decimal_type).alias(name) for name in columns
    ]
