"""Audit logging for scheduled runs, also used to skip completed steps on retry."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.frames import create_literal_df
from martwright.functions.dates import (
    count_period_boundaries,
    as_date,
    is_recent,
    period_start,
    utc_now,
)
from martwright.sources.layout import Layout
from martwright.sources.tables import Table
from martwright.sources.warehouse import Schema

_RUN_COLUMNS = (
    "run_id string, run_time timestamp_ntz, started_at timestamp_ntz, completed_at timestamp_ntz,"
    " status string, tests_failed bigint"
)
_STEP_COLUMNS = "run_id string, run_time timestamp_ntz, step string, status string, measure bigint, logged_at timestamp_ntz"
_BY_MONTH = Layout.by_month("run_month", "run_time")


class Step(NamedTuple):
    name: str
    status: str
    measure: int | None = None


class RunLog:
    """The audit log of a single run, stored in the ``runs`` and ``run_steps`` tables.

    A run is identified by its job and scheduled time. Entries are upserted, so retries never create
    duplicates. The tables are partitioned by month, and each write overwrites only the run's partition.
    """

    def __init__(self, schema: Schema, job: str, run_time: datetime):
        self.run_id = f"{job}_{run_time:%Y%m%d_%H%M%S}"
        self.status = "running"
        self.tests_failed = 0
        self._spark = schema.spark
        self._run_time = run_time
        self._runs = schema.table("runs")
        self._steps = schema.table("run_steps")

    @contextmanager
    def running(self) -> Iterator[RunLog]:
        """Log the run's start, then on exit log it as completed, failed, or with the ``status`` set by the caller."""
        started_at = utc_now()
        self._log_run(started_at, None)
        try:
            yield self
        except Exception:
            self.status = "failed"
            self._log_run(started_at, utc_now())
            raise
        if self.status == "running":
            self.status = "completed"
        self._log_run(started_at, utc_now())

    def record(self, *steps: Step) -> None:
        entries = [(self.run_id, self._run_time, *step, utc_now()) for step in steps]
        self._put(
            self._steps,
            entries,
            _STEP_COLUMNS,
            F.col("step").isin([step.name for step in steps]),
        )

    def steps(self) -> DataFrame:
        return (
            self._this_month(self._steps)
            .where(F.col("run_id") == self.run_id)
            .select("step", "status", "measure")
        )

    def recorded(self) -> dict[str, Step]:
        """Return the steps already logged for this run, including by earlier attempts, keyed by step name."""
        return (
            {row.step: Step(*row) for row in self.steps().collect()}
            if self._steps.exists()
            else {}
        )

    def _log_run(self, started_at: datetime, completed_at: datetime | None) -> None:
        entry = (
            self.run_id,
            self._run_time,
            started_at,
            completed_at,
            self.status,
            self.tests_failed,
        )
        self._put(self._runs, [entry], _RUN_COLUMNS, F.lit(True))

    def _put(
        self, table: Table, entries: list[tuple], schema_ddl: str, replace_where: Column
    ) -> None:
        log_df = create_literal_df(self._spark, entries, schema_ddl)
        with table.schema.lock_for(table.name):
            if table.exists():
                retained_df = self._this_month(table).where(
                    ~(replace_where & (F.col("run_id") == self.run_id))
                )
                log_df = log_df.unionByName(retained_df.select(*log_df.columns))
            table.overwrite_partitions(log_df.coalesce(1), _BY_MONTH)

    def _this_month(self, table: Table) -> DataFrame:
        return table.read().where(
            F.col("run_month") == period_start(self._run_time.date(), "month")
        )


def summarize_runs(runs: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Summarize recent runs by day: run count, average duration of finished runs in minutes, and failed tests."""
    recent_runs = runs.where(is_recent("started_at", timedelta(days=days), as_of))
    return recent_runs.groupBy(as_date("started_at").alias("run_date")).agg(
        F.count("*").alias("total_runs"),
        F.avg(count_period_boundaries("started_at", "completed_at", "minute")).alias(
            "avg_duration_min"
        ),
        F.sum("tests_failed").alias("total_failed_tests"),
    )
