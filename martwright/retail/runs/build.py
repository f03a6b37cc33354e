"""Jobs that build the full warehouse, or a single model in multiple environments."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.frames import union_all
from martwright.functions.numbers import sum_or_zero, units_to_cents
from martwright.plans.environments import DEVELOPMENT, DRY_RUN, PRODUCTION, Environment
from martwright.quality.rules import Tables
from martwright.retail.audits.declared import (
    BUSINESS_TESTS,
    LOOKUP_TESTS,
    MART_TESTS,
    SOURCE_TESTS,
    STAGING_TESTS,
    run_tests,
)
from martwright.retail.marts.core import MARTS, STAGING_MODELS, publish_marts
from martwright.retail.raw import LOOKUPS, raw_source
from martwright.session import run_concurrently
from martwright.sources.raw import Source
from martwright.sources.warehouse import Target, Warehouse, open_warehouse

# Each model's key column and the amount column used to reconcile a build with its sources.
CONTROL_COLUMNS = {
    "stg_customers": ("customer_id", None),
    "stg_products": ("product_id", "price_amount"),
    "stg_orders": ("order_id", "order_total"),
    "dim_customers": ("customer_id", "lifetime_value"),
    "dim_products": ("product_id", "total_revenue"),
    "fct_orders": ("order_id", "net_revenue"),
}


def warehouse_build(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Load the lookups, publish the staging views and the marts, and test every layer.

    Returns control totals per model, computed from the published data. Test failures only warn, and
    results are written to ``audit.test_results``. Rerunning the build overwrites everything.
    """
    source = raw_source(spark, source_dir)
    warehouse = open_warehouse(spark, target)
    tables = warehouse_tables(source, warehouse)
    publish_inputs(source, warehouse, [*LOOKUPS, *STAGING_MODELS])
    publish_marts(tables, warehouse.schema("marts"), as_of)
    tests = [*LOOKUP_TESTS, *SOURCE_TESTS, *STAGING_TESTS, *MART_TESTS, *BUSINESS_TESTS]
    warehouse.table("audit", "test_results").replace(
        run_tests(tests, tables, warehouse)
    )
    return union_all(_control_totals(name, tables(name)) for name in CONTROL_COLUMNS)


def get_schema_name(name: str) -> str | None:
    """Return the name of the warehouse schema containing a model or lookup, or None if there is none."""
    layers = {"lookups": LOOKUPS, "staging": STAGING_MODELS, "marts": MARTS}
    return next((layer for layer, names in layers.items() if name in names), None)


def warehouse_tables(source: Source, warehouse: Warehouse) -> Tables:
    """Return a function that reads published lookups and models by name, using the raw source for other names."""
    return cache(
        lambda name: (
            warehouse.schema(layer).read(name)
            if (layer := get_schema_name(name))
            else source.read(name)
        )
    )


def publish_inputs(source: Source, warehouse: Warehouse, names: Iterable[str]) -> None:
    """Publish staging models as views and lookups as tables."""

    def publish(name: str) -> None:
        if name in STAGING_MODELS:
            STAGING_MODELS[name].publish(source, warehouse.schema("staging"))
        else:
            warehouse.table("lookups", name).replace(source.read(name))

    run_concurrently(source.spark, [partial(publish, name) for name in names])


def _control_totals(name: str, df: DataFrame) -> DataFrame:
    key_column, amount_column = CONTROL_COLUMNS[name]
    total_cents = (
        sum_or_zero(units_to_cents(amount_column)) if amount_column else F.lit(None)
    )
    return df.agg(
        F.expr(f"'{name}' AS model"),
        F.expr(f"'{'table' if name in MARTS else 'view'}' AS materialization"),
        F.expr("count(*) AS row_count"),
        F.expr(f"count(DISTINCT {key_column}) AS distinct_ids"),
        total_cents.cast("bigint").alias("amount_cents"),
    )


def limit_in_dev(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    environments: Sequence[str] = (DEVELOPMENT, PRODUCTION, DRY_RUN),
    dev_row_limit: int | None = None,
) -> DataFrame:
    """Build the event table in each environment's schema (limited, full or empty) and return row and column counts."""
    events = raw_source(spark, source_dir).read("raw_events")
    warehouse = open_warehouse(spark, target)

    def build(environment: Environment) -> DataFrame:
        stored = (
            warehouse.table(environment.schema_name("product"), "events")
            .replace(environment.limit(events))
            .read()
        )
        return stored.agg(
            F.lit(environment.name).alias("target"),
            F.expr("count(*) AS row_count"),
            F.expr(f"{len(stored.columns)}L AS column_count"),
        )

    return union_all(
        run_concurrently(
            spark,
            [partial(build, Environment(name, dev_row_limit)) for name in environments],
        )
    )
