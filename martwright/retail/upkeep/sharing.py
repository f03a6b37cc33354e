"""Hash or mask PII in customer data before sharing it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.masks import mask_email, mask_phone
from martwright.operators.privacy import MaskingPolicy, hash_columns, masked_columns
from martwright.retail.raw import raw_source
from martwright.sources.warehouse import Target, open_warehouse

MASKING_POLICIES = (
    MaskingPolicy("crm_customers", "email", mask_email),
    MaskingPolicy("crm_customers", "phone", mask_phone),
    MaskingPolicy("raw_customers", "email", mask_email),
    MaskingPolicy("shop_orders", "email", mask_email),
)
SHARED_CUSTOMER_COLUMNS = (
    "customer_id",
    "email",
    "phone",
    "city",
    "segment",
    "extracted_at",
)


def hash_pii(spark: SparkSession, source_dir: str, hashing: bool = True) -> DataFrame:
    """Return storefront orders for external use, with email addresses hashed unless ``hashing`` is false."""
    orders = raw_source(spark, source_dir).read("shop_orders").drop("loaded_at")
    return hash_columns(orders, "email") if hashing else orders


def mask_columns(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    table: str = "crm_customers",
    columns: Sequence[str] = SHARED_CUSTOMER_COLUMNS,
) -> DataFrame:
    """Publish a view of the given columns of a raw table with masking policies applied. The table is unchanged."""
    select_list = ", ".join(masked_columns(table, columns, MASKING_POLICIES))
    query = f"SELECT {select_list} FROM {raw_source(spark, source_dir).sql_name(table)}"
    return (
        open_warehouse(spark, target)
        .schema("shared")
        .create_view(table, query, "Personal details are masked.")
    )
