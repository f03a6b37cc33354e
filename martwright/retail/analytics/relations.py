"""Graph analyses: category hierarchy rollups and customer identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.frames import union_all
from martwright.functions.numbers import sum_or_zero
from martwright.functions.text import normalize_email, is_full_match
from martwright.operators.graphs import find_ancestors, find_connected_groups
from martwright.retail.raw import raw_source
from martwright.retail.staging.intermediate import current_catalog
from martwright.retail.staging.views import ORDERS

ACCOUNT_TABLES = ("raw_customers", "crm_customers")
# Exactly one '@', a non-empty local part and a '.' in the domain. Excludes point-of-sale '.invalid' placeholders.
VALID_EMAIL_PATTERN = r"[^@]++@[^@.]*+\.[^@]*+(?<!\.invalid)"


def category_revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each category's root and depth, with product counts and revenue rolled up over its subtree.

    A category with a cycle or a missing parent in its ancestry has no root, but still has a subtree.
    """
    source = raw_source(spark, source_dir)
    product_revenue = (
        ORDERS.read(source)
        .groupBy("product_id")
        .agg(F.expr("sum(order_total_cents) AS cents"))
    )
    category_totals = (
        current_catalog(source)
        .join(product_revenue, "product_id", "left")
        .groupBy(F.col("category_id").alias("node"))
        .agg(F.expr("count(*) AS products"), F.expr("sum(cents) AS cents"))
    )
    paths = find_ancestors(
        source.read("product_categories"), "category_id", "parent_category_id"
    )
    subtree_totals = (
        paths.join(category_totals, "node", "left")
        .groupBy(F.col("ancestor").alias("category_id"))
        .agg(
            F.expr("count(*) AS subtree_categories"),
            sum_or_zero("products").alias("subtree_products"),
            sum_or_zero("cents").alias("subtree_revenue_cents"),
        )
    )
    roots = paths.where("is_root").selectExpr(
        "node AS category_id", "ancestor AS root_id", "steps AS depth"
    )
    return roots.join(subtree_totals, "category_id", "right")


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts that ever shared an email address, directly or transitively, in either source system."""
    source = raw_source(spark, source_dir)
    accounts = union_all(
        source.read(name).select("customer_id", "email") for name in ACCOUNT_TABLES
    )
    emails = accounts.where("customer_id IS NOT NULL").selectExpr(
        "customer_id", f"{normalize_email('email')} AS email"
    )
    edges = emails.selectExpr(
        "customer_id",
        f"if({is_full_match('email', VALID_EMAIL_PATTERN)}, email, NULL) AS address",
    )
    return find_connected_groups(edges, "customer_id", "address")
