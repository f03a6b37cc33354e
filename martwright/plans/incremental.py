"""Incremental tables, which load only new rows on each run.

Each run stores its watermark in the target table and commits atomically, so an interrupted run can be
retried without losing or duplicating rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.dates import timestamp_literal
from martwright.operators.schema_change import SchemaDifference, reshape
from martwright.plans.strategies import InsertOverwrite, Strategy
from martwright.session import get_shuffle_partitions
from martwright.sources.ddl import LOAD_ID_COLUMN, Properties
from martwright.sources.layout import DEFAULT_LAYOUT, Layout
from martwright.sources.tables import Table

SCHEMA_POLICIES = ("ignore", "fail", "append_new_columns", "sync_all_columns")


class SchemaChangeError(Exception):
    """Raised when a batch is rejected because its schema differs from the target table's."""

    def __init__(self, table: Table, difference: SchemaDifference):
        super().__init__(f"The batch does not fit {table.sql_name}: {difference}.")
        self.difference = difference


def get_run_count(table: Table) -> int:
    return int(table.properties().get("runs", 0))


@dataclass(frozen=True)
class IncrementalModel:
    """A model that loads its target table incrementally.

    Attributes:
        strategy: How a batch is written to the table.
        cursor: The watermark column. A run loads source rows strictly after its maximum stored value, or all
            rows if there is none yet. Without a cursor, the caller must pass only the batch to load.
        lookback: How far before the watermark to start, to pick up late-arriving rows.
        source_layout: The source's layout, if it is time-partitioned on the cursor column. Enables
            pruning of older partitions. Its partition column is not stored.
        on_schema_change: What to do when a batch's schema differs from the table's. ``ignore`` keeps
            the table's schema, ``fail`` rejects the batch, ``append_new_columns`` adds new columns,
            and ``sync_all_columns`` adopts the batch's schema.
        run_column: A column that records the number of the run that wrote each row.
    """

    strategy: Strategy
    cursor: str | None = None
    lookback: timedelta | int | None = None
    layout: Layout = DEFAULT_LAYOUT
    source_layout: Layout = DEFAULT_LAYOUT
    on_schema_change: str = "ignore"
    run_column: str | None = None

    def __post_init__(self) -> None:
        if self.on_schema_change not in SCHEMA_POLICIES:
            raise ValueError(
                f"Unknown policy {self.on_schema_change!r}; choose from {SCHEMA_POLICIES}."
            )

    def run(
        self,
        source: DataFrame,
        table: Table,
        full_refresh: bool = False,
        properties: Properties | None = None,
    ) -> Table:
        """Load new rows, or all rows on a first run or full refresh. The old table stays readable until replaced."""
        run_number = get_run_count(table) + 1
        needs_rebuild = full_refresh or not table.exists()
        watermark = None if needs_rebuild else self._position(table)
        cursor_state = {
            "cursor": json.dumps(
                [self.cursor, watermark, int(table.properties().get("load", 0))]
            )
        }
        properties = {**(properties or {}), **cursor_state, "runs": run_number}
        new_df = self._after(source, watermark).drop(
            *self.source_layout.partition_columns
        )
        batch = self.layout.derive(self.strategy.reduce(new_df))
        if self.run_column:
            batch = batch.withColumn(self.run_column, F.expr(f"{run_number}L"))
        if needs_rebuild:
            layout = (
                replace(self.layout, appendable=True)
                if self.strategy.only_appends
                else self.layout
            )
            return table.replace(batch, layout, properties=properties)
        self.strategy.apply(
            table, align_columns(table, batch, self.on_schema_change), properties
        )
        return table

    def new_rows(self, source: DataFrame, table: Table) -> DataFrame:
        """Return the source rows the next run would load. The watermark is a literal to allow predicate pushdown."""
        return self._after(source, self._position(table) if table.exists() else None)

    def _after(self, source: DataFrame, watermark: str | None) -> DataFrame:
        if watermark is None:
            return source
        start = F.lit(watermark).cast(source.schema[self.cursor].dataType)
        start = start - F.lit(self.lookback) if self.lookback else start
        return self.source_layout.from_period_of(source, self.cursor, start).where(
            F.col(self.cursor) > start
        )

    def _position(self, table: Table) -> str | None:
        """Return the maximum stored cursor value. Runs save their starting watermark, so only later loads are read."""
        if not self.cursor:
            return None
        target_df = table.read_with_load()
        max_cursor = F.max(self.cursor)
        saved_cursor, saved_watermark, saved_load_id = json.loads(
            table.properties().get("cursor", "[null, null, 0]")
        )
        if saved_cursor == self.cursor and table.layout().takes_loads:
            target_df = target_df.where(F.col(LOAD_ID_COLUMN) > saved_load_id)
            max_cursor = F.greatest(
                max_cursor,
                F.lit(saved_watermark).cast(target_df.schema[self.cursor].dataType),
            )
        return target_df.agg(max_cursor.cast("string")).first()[0]


def align_columns(table: Table, batch: DataFrame, policy: str) -> DataFrame:
    """Align the table and batch schemas according to a schema change policy, and return the batch.

    Adding columns is a metadata-only change. Dropping a column or changing its type rewrites the table.
    """
    target_df = table.read()
    schema_diff = SchemaDifference.between(target_df.schema, batch.schema)
    if not schema_diff:
        return batch
    if policy == "fail":
        raise SchemaChangeError(table, schema_diff)
    if policy == "sync_all_columns" and (schema_diff.removed or schema_diff.retyped):
        table.replace(reshape(target_df, batch.schema), table.layout())
    elif policy != "ignore" and schema_diff.added:
        table.add_columns(
            StructType([batch.schema[name] for name in schema_diff.added])
        )
    return reshape(batch, table.read().schema)


@dataclass(frozen=True)
class DailyRefresh:
    """A daily aggregate that recomputes only the days that received rows since the last run.

    Unlike an event-time watermark, this never misses late-arriving rows, and it supports non-additive
    measures such as distinct counts. ``summarize`` must keep the ``day`` column.
    """

    summarize: Callable[[DataFrame], DataFrame]
    day: str
    loaded_at: str = "loaded_at"
    run_column: str | None = None
    source_layout: Layout = DEFAULT_LAYOUT

    def run(self, source: DataFrame, table: Table, full_refresh: bool = False) -> Table:
        saved_properties = {} if full_refresh else table.properties()
        watermark = datetime.fromisoformat(
            saved_properties.get("loaded_through", datetime.min.isoformat())
        )
        pruned_df = self.source_layout.from_period_of(
            source, self.loaded_at, timestamp_literal(watermark)
        )
        new_df = pruned_df.where(
            F.isnotnull(self.day)
            & (F.col(self.loaded_at) > timestamp_literal(watermark))
        )
        last_load_by_day = dict(
            new_df.groupBy(self.day).agg(F.max(self.loaded_at)).collect()
        )

        date_literals = ", ".join(f"DATE '{day}'" for day in last_load_by_day)
        summary = self.summarize(
            source.where(f"{self.day} IN ({date_literals or 'NULL'})")
        )
        repartitioned_df = summary.repartition(
            get_shuffle_partitions(table.spark), self.day
        )  # One file per day

        model = IncrementalModel(
            InsertOverwrite(),
            layout=Layout(partition_by=self.day),
            run_column=self.run_column,
        )
        properties = {
            "loaded_through": max(last_load_by_day.values(), default=watermark)
        }
        return model.run(repartitioned_df, table, full_refresh, properties)
