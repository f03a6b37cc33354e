"""CI preview of a model change against production data before it is merged."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import resolve_run_time
from martwright.quality.suite import run_checks
from martwright.retail.audits.declared import MART_TESTS
from martwright.retail.marts.contracts import DIM_CUSTOMERS
from martwright.retail.marts.core import publish_mart
from martwright.retail.marts.models import TierThresholds, customer_dimension
from martwright.retail.raw import raw_source
from martwright.retail.runs.build import (
    get_schema_name,
    publish_inputs,
    warehouse_tables,
)
from martwright.session import run_concurrently
from martwright.sources.warehouse import Target, open_warehouse

MODEL = "dim_customers"
UPSTREAM_TABLES = (
    "country_codes",
    "order_status_mapping",
    "stg_customers",
    "stg_orders",
)
PROPOSED_SEGMENT_THRESHOLDS = {"VIP": 1000, "Regular": 500, "Occasional": 100}


def ci_preview_build(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    as_of: datetime | None = None,
    segment_floors: Mapping[str, int] = PROPOSED_SEGMENT_THRESHOLDS,
) -> DataFrame:
    """Report customer segment transitions under new thresholds, leaving existing production tables unchanged.

    Only the changed model is built, from production inputs, in a temporary schema that is dropped
    even if a step fails. Transition counts and test results are written to ``audit``.
    Any required tables missing from production are published first.
    """
    source = raw_source(spark, source_dir)
    warehouse = open_warehouse(spark, target)
    read_production = warehouse_tables(source, warehouse)
    as_of = resolve_run_time(as_of)
    missing = [
        name
        for name in (*UPSTREAM_TABLES, MODEL)
        if not warehouse.table(get_schema_name(name), name).exists()
    ]
    publish_inputs(
        source, warehouse, [name for name in UPSTREAM_TABLES if name in missing]
    )
    if MODEL in missing:
        publish_mart(MODEL, read_production, warehouse.schema("marts"), as_of)

    audit_schema = warehouse.schema("audit")
    with warehouse.temporary_schema("preview") as preview_schema:
        DIM_CUSTOMERS.publish(
            customer_dimension(read_production, as_of, TierThresholds(segment_floors)),
            preview_schema.table(MODEL),
        )
        checks = [test.as_check() for test in MART_TESTS if test.table == MODEL]
        reports = {
            "preview_test_results": run_checks(spark, checks, preview_schema.read),
            "preview_movements": _count_segment_transitions(
                read_production(MODEL), preview_schema.read(MODEL)
            ),
        }
        run_concurrently(
            spark,
            [
                partial(audit_schema.table(name).replace, df)
                for name, df in reports.items()
            ],
        )
    return audit_schema.read("preview_movements")


def _count_segment_transitions(
    production_df: DataFrame, preview_df: DataFrame
) -> DataFrame:
    production_segments = production_df.selectExpr(
        "customer_id", "customer_segment AS production_segment"
    ).distinct()
    preview_segments = preview_df.selectExpr(
        "customer_id", "customer_segment AS preview_segment"
    ).distinct()
    return (
        production_segments.join(preview_segments, "customer_id")
        .groupBy("production_segment", "preview_segment")
        .agg(F.expr("count(*) AS customers"))
    )
