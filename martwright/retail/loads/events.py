"""Incremental loads for site events.

Each job runs once over the feed, and the first run is a full load. All jobs accept these options:

* ``earlier_loads`` backfills a new table by replaying runs at the given timestamps.
* ``full_refresh`` rebuilds the table from the entire feed, recovering rows missed by the cursor.
* ``source_layout`` describes the feed's partitioning. If it is by period of the cursor column, older partitions are pruned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import as_date, resolve_run_time
from martwright.plans.incremental import DailyRefresh, IncrementalModel
from martwright.plans.strategies import Merge
from martwright.retail.raw import (
    load_feed,
    loads_to_replay,
    raw_source,
    iter_run_inputs,
)
from martwright.sources.layout import DEFAULT_LAYOUT, Layout
from martwright.sources.warehouse import Target, open_warehouse

EVENT_COLUMNS = (
    "event_id",
    "user_id",
    "event_type",
    "event_timestamp",
    "event_properties",
    "loaded_at",
)
BY_DAY = Layout(partition_by="event_date", date_field="event_timestamp")
BY_DAY_AND_USER = Layout(
    partition_by="event_date", date_field="event_timestamp", cluster_by=("user_id",)
)

EVENT_FACTS = IncrementalModel(
    Merge("event_id", order_by="loaded_at"),
    cursor="event_timestamp",
    layout=BY_DAY_AND_USER,
    run_column="run_number",
)


def fct_events_incremental(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    earlier_loads: Sequence[datetime] = (),
    full_refresh: bool = False,
    source_layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Update the event fact table by merging events newer than the latest stored event timestamp.

    This is the cheapest incremental strategy, but it misses late-arriving events until the next full refresh.
    """
    events = _read_events(spark, source_dir, source_layout)
    plan = replace(EVENT_FACTS, source_layout=source_layout)
    table = open_warehouse(spark, target).table("product", "fct_events")
    facts = load_feed(plan, events, table, earlier_loads, full_refresh)
    return facts.select(*EVENT_COLUMNS, "event_date", "run_number")


def incremental_merge_predicates(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    earlier_loads: Sequence[datetime] = (),
    full_refresh: bool = False,
    source_layout: Layout = DEFAULT_LAYOUT,
    as_of: datetime | None = None,
    window_days: int = 3,
) -> DataFrame:
    """Merge newly loaded events, matching only against partitions from ``window_days`` before the previous run onward.

    Older partitions are neither scanned nor rewritten, so a correction to an older event is inserted as an extra row.
    """
    events = _read_events(spark, source_dir, source_layout)
    table = open_warehouse(spark, target).table("product", "event_versions")
    run_times = [
        *loads_to_replay(earlier_loads, table, full_refresh),
        resolve_run_time(as_of),
    ]
    for run_time, run_input in zip(
        run_times,
        iter_run_inputs(events, earlier_loads, table, full_refresh),
        strict=True,
    ):
        previous_run = datetime.fromisoformat(
            table.properties().get("run_time", run_time.isoformat())
        )
        merge = Merge(
            "event_id",
            BY_DAY.since(previous_run - timedelta(days=window_days)),
            order_by="loaded_at",
        )
        plan = IncrementalModel(
            merge, cursor="loaded_at", layout=BY_DAY, source_layout=source_layout
        )
        plan.run(
            run_input,
            table,
            full_refresh,
            {"run_time": max(run_time, previous_run).isoformat()},
        )
    return table.read().select(*EVENT_COLUMNS)


def _count_events(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date", "event_type").agg(
        F.expr("count(DISTINCT event_id) AS event_count"),
        F.expr("count(DISTINCT user_id) AS user_count"),
    )


DAILY_EVENT_COUNTS = DailyRefresh(
    _count_events, day="event_date", run_column="run_number"
)


def incremental_insert_overwrite(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    earlier_loads: Sequence[datetime] = (),
    full_refresh: bool = False,
    source_layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Maintain exact daily event and user counts per event type, recomputing only the days with new rows."""
    events = _read_events(spark, source_dir, source_layout)
    plan = replace(DAILY_EVENT_COUNTS, source_layout=source_layout)
    is_partitioned_by_day = (source_layout.date_field, source_layout.granularity) == (
        BY_DAY.date_field,
        BY_DAY.granularity,
    )
    events = events.withColumn(
        "event_date",
        as_date(
            source_layout.partition_by if is_partitioned_by_day else "event_timestamp"
        ),
    )
    table = open_warehouse(spark, target).table("product", "daily_event_counts")
    for run_input in iter_run_inputs(events, earlier_loads, table, full_refresh):
        plan.run(run_input, table, full_refresh)
    return table.read().select(
        "event_date", "event_type", "event_count", "user_count", "run_number"
    )


def _read_events(spark: SparkSession, source_dir: str, layout: Layout) -> DataFrame:
    return (
        raw_source(spark, source_dir)
        .read("raw_events")
        .select(*EVENT_COLUMNS, *layout.partition_columns)
    )
