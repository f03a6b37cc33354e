"""Data diffs between source systems and between snapshots of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_literal
from martwright.functions.text import normalize_email
from martwright.operators.compare import summarize_diff, diff_by_key, diff_rows
from martwright.retail.raw import raw_source

COMPARED_COLUMNS = ("city", "customer_name", "email", "is_deleted", "phone", "segment")


def table_equality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order totals (side a) and successful payments (side b) that have no match on the other side."""
    source = raw_source(spark, source_dir)
    order_totals = source.read("raw_orders").selectExpr(
        "order_id", "order_total_cents AS amount"
    )
    return diff_rows(
        order_totals, source.read("raw_payments").where("payment_status = 'succeeded'")
    )


def compare_relations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which customers and columns changed between the previous CRM extract (a) and the latest (b)."""
    latest, previous = _get_latest_extracts(
        raw_source(spark, source_dir).read("crm_customers"), 2
    )
    return diff_by_key(previous, latest, "customer_id", COMPARED_COLUMNS)


def compare_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize how well customer emails match between the account export (a) and the latest CRM extract (b)."""
    source = raw_source(spark, source_dir)
    (extract,) = _get_latest_extracts(source.read("crm_customers"), 1)
    select_exprs = ("customer_id", f"{normalize_email('email')} AS email")
    return summarize_diff(
        source.read("raw_customers").selectExpr(*select_exprs),
        extract.selectExpr(*select_exprs),
    )


def _get_latest_extracts(extracts: DataFrame, count: int) -> list[DataFrame]:
    """Return the latest ``count`` extracts, newest first, padded with empty DataFrames if fewer exist."""
    timestamps = (
        extracts.select("extracted_at")
        .distinct()
        .orderBy(F.desc("extracted_at"))
        .take(count)
    )
    latest = [
        extracts.where(F.col("extracted_at") == timestamp_literal(timestamp))
        for (timestamp,) in timestamps
    ]
    return latest + [extracts.limit(0)] * (count - len(latest))
