"""Scheduled production run: check source freshness, build the models, then run the assertions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.dates import resolve_run_time
from martwright.plans.audit import RunLog, Step
from martwright.plans.incremental import IncrementalModel
from martwright.plans.strategies import Merge
from martwright.quality.freshness import FreshnessCheck, check_freshness
from martwright.quality.rules import Tables
from martwright.retail.audits.declared import (
    FAILURES_SCHEMA,
    find_negative_revenue,
    find_orphan_orders,
)
from martwright.retail.audits.monitoring import DEFAULT_FRESHNESS_THRESHOLDS
from martwright.retail.marts.core import MARTS, publish_mart, staged_tables
from martwright.session import run_concurrently
from martwright.sources.layout import DEFAULT_LAYOUT, Layout
from martwright.sources.warehouse import Target, Warehouse, open_warehouse

MODELS = (*MARTS, "fct_events")

EVENTS_DESCRIPTION = "Each site event as last loaded."
# The one-microsecond lookback picks up rows with the same load timestamp as the latest stored row.
LATEST_EVENTS = IncrementalModel(
    Merge("event_id", order_by="loaded_at"),
    cursor="loaded_at",
    lookback=timedelta(microseconds=1),
    layout=Layout(partition_by="load_week", date_field="loaded_at", granularity="week"),
)

ASSERTIONS: dict[str, Callable[[Tables], DataFrame]] = {
    "assert_no_orphan_orders": lambda marts: find_orphan_orders(
        marts("fct_orders"), marts("dim_customers")
    ),
    "assert_revenue_non_negative": lambda marts: find_negative_revenue(
        marts("fct_orders")
    ),
}


def daily_production_run(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    as_of: datetime | None = None,
    full_refresh: bool = False,
    source_layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Run the daily pipeline for ``as_of`` (default: now) and return its steps from the audit log.

    Stale events stop the run before any model is written. Rerunning with the same target and
    ``as_of`` resumes the run, skipping steps that an earlier attempt completed.
    Events are upserted unless ``full_refresh`` rebuilds them; ``source_layout`` describes their source partitioning.
    """
    warehouse = open_warehouse(spark, target)
    tables = staged_tables(spark, source_dir)
    as_of = resolve_run_time(as_of)
    run_log = RunLog(warehouse.schema("audit"), "daily", as_of)
    completed = {
        name: step
        for name, step in run_log.recorded().items()
        if step.status not in ("error", "skipped")
    }

    def run_step(name: str, action: Callable[[str], Step]) -> Step:
        if name in completed:
            return completed[name]
        step = action(name)
        run_log.record(step)
        return step

    def build_model(name: str) -> Step:
        marts = warehouse.schema("marts")
        if name in MARTS:
            publish_mart(name, tables, marts, as_of)
        else:
            model = replace(LATEST_EVENTS, source_layout=source_layout)
            model.run(
                tables("raw_events"),
                marts.table(name),
                full_refresh,
                {"description": EVENTS_DESCRIPTION},
            )
        return Step(name, "completed", marts.read(name).count())

    with run_log.running():
        if (
            run_step("freshness", partial(_check_event_freshness, tables, as_of)).status
            == "error"
        ):
            run_log.record(*(Step(name, "skipped") for name in (*MODELS, *ASSERTIONS)))
            run_log.status = "stale"
        else:
            run_concurrently(
                spark, [partial(run_step, name, build_model) for name in MODELS]
            )
            results = run_concurrently(
                spark,
                [
                    partial(run_step, name, partial(_run_assertion, warehouse))
                    for name in ASSERTIONS
                ],
            )
            run_log.tests_failed = sum(result.status != "pass" for result in results)
    return run_log.steps()


def _check_event_freshness(tables: Tables, as_of: datetime, name: str) -> Step:
    result = check_freshness(
        [FreshnessCheck("raw_events")], tables, DEFAULT_FRESHNESS_THRESHOLDS, as_of
    ).first()
    return Step(name, result.status, result.age_seconds)


def _run_assertion(warehouse: Warehouse, name: str) -> Step:
    violations = ASSERTIONS[name](warehouse.schema("marts").read)
    failure_count = (
        warehouse.table(FAILURES_SCHEMA, name).replace(violations).read().count()
    )
    return Step(name, "warn" if failure_count else "pass", failure_count)
