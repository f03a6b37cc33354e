"""Declarative data tests for each warehouse layer. They run at warn severity and store their failing rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from martwright.frames import create_literal_df
from martwright.operators.joins import salted_join, anti_join
from martwright.quality.rules import (
    AcceptedValues,
    ForeignKey,
    NotNull,
    Rule,
    Tables,
    Unique,
    positive,
)
from martwright.quality.suite import Check, run_checks
from martwright.retail.marts.core import publish_marts, staged_tables
from martwright.retail.marts.models import enrich_orders
from martwright.sources.warehouse import Target, Warehouse, open_warehouse

FAILURES_SCHEMA = "test_failures"


class ColumnTest(NamedTuple):
    table: str
    column: str
    kind: str
    rule: Rule

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.table}_{self.column}"

    def as_check(self) -> Check:
        return Check(self.name, self.table, self.rule, severity="warn")


def column_tests(
    table: str,
    unique: str,
    not_null: str,
    parents: Mapping[str, str] | None = None,
    accepted: Mapping[str, Sequence[str]] | None = None,
) -> list[ColumnTest]:
    """Build the column tests for a table. ``unique`` and ``not_null`` are whitespace-separated column names."""
    rules = [("unique", column, Unique(column)) for column in unique.split()]
    rules += [("not_null", column, NotNull(column)) for column in not_null.split()]
    rules += [
        ("relationships", column, ForeignKey(column, parents[column]))
        for column in parents or {}
    ]
    rules += [
        ("accepted_values", column, AcceptedValues(column, accepted[column]))
        for column in accepted or {}
    ]
    return [ColumnTest(table, column, kind, rule) for kind, column, rule in rules]


LOOKUP_TESTS = [
    *column_tests(
        "country_codes", unique="country_code", not_null="country_code country_name"
    ),
    *column_tests(
        "order_status_mapping",
        unique="status_code",
        not_null="status_code status_name",
        accepted={"status_category": ("In Progress", "Completed", "Cancelled")},
    ),
    *column_tests(
        "payment_methods",
        unique="payment_method_code",
        not_null="payment_method_code payment_method_name",
    ),
]

SEED_TESTS = [
    *LOOKUP_TESTS,
    *column_tests(
        "raw_customers", unique="customer_id email", not_null="customer_id email"
    ),
    *column_tests(
        "raw_products", unique="product_id", not_null="product_id price_cents"
    ),
    *column_tests(
        "raw_orders",
        unique="order_id",
        not_null="order_id customer_id product_id",
        parents={"customer_id": "raw_customers", "product_id": "raw_products"},
    ),
]

SOURCE_TESTS = [
    *column_tests(
        "raw_customers",
        unique="customer_id email",
        not_null="customer_id first_name last_name email country_code",
        parents={"country_code": "country_codes"},
    ),
    *column_tests(
        "raw_products",
        unique="product_id",
        not_null="product_id product_name price_cents",
    ),
    *column_tests(
        "raw_orders",
        unique="order_id",
        not_null="""order_id customer_id product_id quantity status_code payment_method_code order_total_cents
                    ordered_at""",
        parents={
            "customer_id": "raw_customers",
            "product_id": "raw_products",
            "status_code": "order_status_mapping",
            "payment_method_code": "payment_methods",
        },
    ),
]

STAGING_TESTS = [
    *column_tests(
        "stg_customers",
        unique="customer_id email",
        not_null="customer_id first_name last_name full_name email country_code",
        parents={"country_code": "country_codes"},
    ),
    *column_tests(
        "stg_products",
        unique="product_id",
        not_null="product_id product_name price_cents price_amount",
    ),
    *column_tests(
        "stg_orders",
        unique="order_id",
        not_null="order_id customer_id product_id quantity status_code payment_method_code order_total ordered_at",
        parents={
            "customer_id": "stg_customers",
            "product_id": "stg_products",
            "status_code": "order_status_mapping",
        },
    ),
]

MART_TESTS = [
    *column_tests(
        "dim_customers",
        unique="customer_id email",
        not_null="customer_id full_name email total_orders lifetime_value",
        accepted={
            "customer_segment": ("VIP", "Regular", "Occasional", "New", "Prospect")
        },
    ),
    *column_tests(
        "dim_products",
        unique="product_id",
        not_null="product_id product_name price_amount",
    ),
    *column_tests(
        "fct_orders",
        unique="order_id",
        not_null="order_id customer_id product_id quantity order_total ordered_at net_revenue",
        parents={"customer_id": "dim_customers", "product_id": "dim_products"},
    ),
]

BUSINESS_TESTS = [
    ColumnTest(
        "fct_orders",
        "customer_id",
        "no_orphans",
        ForeignKey("customer_id", "dim_customers", required=True),
    ),
    ColumnTest("fct_orders", "net_revenue", "non_negative", positive("net_revenue")),
]


def run_tests(
    tests: Sequence[ColumnTest], tables: Tables, warehouse: Warehouse
) -> DataFrame:
    """Run the tests, overwrite their failure tables, and return the results by table, column and test type."""
    checks = [test.as_check() for test in tests]
    results = run_checks(
        warehouse.spark, checks, tables, store_in=warehouse.schema(FAILURES_SCHEMA)
    )
    test_metadata = create_literal_df(
        warehouse.spark,
        [(test.name, test.table, test.column, test.kind) for test in tests],
        "check_name string, table_name string, column_name string, test string",
    )
    return test_metadata.join(results, "check_name").select(
        "table_name", "column_name", "test", "failures", "status"
    )


def seed_tests(
    spark: SparkSession, source_dir: str, target: Target = None
) -> DataFrame:
    """Test the keys and required values of the six CSV seed tables, including the lookup tables."""
    return run_tests(
        SEED_TESTS, staged_tables(spark, source_dir), open_warehouse(spark, target)
    )


def source_tests(
    spark: SparkSession, source_dir: str, target: Target = None
) -> DataFrame:
    """Test the three raw exports before cleaning and store the failing rows."""
    return run_tests(
        SOURCE_TESTS, staged_tables(spark, source_dir), open_warehouse(spark, target)
    )


def staging_tests(
    spark: SparkSession, source_dir: str, target: Target = None
) -> DataFrame:
    """Test the staging models for issues that remain after cleaning and store the failing rows."""
    return run_tests(
        STAGING_TESTS, staged_tables(spark, source_dir), open_warehouse(spark, target)
    )


def mart_tests(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Publish the three marts, test the published tables, and store the failing rows."""
    warehouse = open_warehouse(spark, target)
    marts = warehouse.schema("marts")
    publish_marts(staged_tables(spark, source_dir), marts, as_of)
    return run_tests(MART_TESTS, marts.read, warehouse)


def find_orphan_orders(facts: DataFrame, customers: DataFrame) -> DataFrame:
    return anti_join(facts.select("order_id", "customer_id"), customers, "customer_id")


def find_negative_revenue(facts: DataFrame) -> DataFrame:
    return positive("net_revenue").violations(
        facts.select("order_id", "customer_id", "net_revenue", "status_code")
    )


def assert_no_orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order facts with a null or unknown customer, which per-customer reports would silently drop."""
    tables = staged_tables(spark, source_dir)
    orphans = anti_join(tables("stg_orders"), tables("stg_customers"), "customer_id")
    orphan_facts = salted_join(
        orphans, tables("stg_products"), "product_id", "left", like=tables("stg_orders")
    )
    return orphan_facts.select("order_id", "customer_id")


def assert_revenue_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return completed order facts with a negative total."""
    tables = staged_tables(spark, source_dir)
    return find_negative_revenue(
        enrich_orders(tables("stg_orders").where("order_total_cents < 0"), tables)
    )
