"""Micro-batch loaders for streaming queries. Every loader is idempotent, so batches can be safely replayed.

A batch reads and rewrites only the affected partitions, and small loads are compacted as the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.frames import cached, materialized, union_all
from martwright.functions.logic import case_when
from martwright.functions.names import Names, as_list, quoted
from martwright.plans.incremental import IncrementalModel, get_run_count
from martwright.plans.snapshots import ChangeHistory, OutOfOrderChangeHistory
from martwright.plans.strategies import Append, key_range_predicate
from martwright.quality.rules import (
    RowRule,
    Tables,
    no_tables,
    verdict_column,
    with_violation_flags,
)
from martwright.session import run_concurrently
from martwright.sources.ddl import LOAD_ID_COLUMN, value_filter
from martwright.sources.layout import DEFAULT_LAYOUT, Layout
from martwright.sources.maintenance import merge_small_loads
from martwright.sources.tables import Table


@dataclass(frozen=True)
class IncrementalLoader:
    """Apply an incremental model to each batch exactly once, by committing the batch name together with its rows."""

    plan: IncrementalModel
    table: Table

    def __call__(self, batch: DataFrame, name: str) -> None:
        if self.table.properties().get("last_batch") != name:
            self.plan.run(batch, self.table, properties={"last_batch": name})
        merge_small_loads(self.table)


@dataclass(frozen=True)
class Scd2Loader:
    """Apply each batch to an SCD Type 2 table, expiring superseded versions and inserting new ones."""

    plan: ChangeHistory | OutOfOrderChangeHistory
    table: Table

    def __call__(self, batch: DataFrame, name: str) -> None:
        with cached(batch):
            self.plan.run(batch, self.table)
        merge_small_loads(self.table)


@dataclass(frozen=True)
class ValidatingLoader:
    """Deduplicate by key, then route each row to ``accepted`` or, with its first failed rule, to ``quarantine``.

    The ``layout`` must place all rows with the same key in the same partition.
    """

    keys: Names
    rules: Mapping[str, RowRule]
    accepted: Table
    quarantine: Table
    layout: Layout
    tables: Tables = no_tables

    def __call__(self, batch: DataFrame, name: str) -> None:
        new_df = deduplicate_batch(
            batch, self.keys, self.layout, [self.accepted, self.quarantine]
        )
        reason = case_when(
            {rule: verdict_column(index) for index, rule in enumerate(self.rules)}
        )
        flagged_df = with_violation_flags(
            new_df, list(self.rules.values()), self.tables
        )
        with cached(
            flagged_df.select(*map(quoted, new_df.columns), reason.alias("reason"))
        ) as df:
            valid_df = df.where("reason IS NULL").drop("reason")
            invalid_df = df.where("reason IS NOT NULL")
            append = IncrementalModel(Append(), layout=self.layout).run
            writes = [
                partial(append, valid_df, self.accepted),
                partial(append, invalid_df, self.quarantine),
            ]
            run_concurrently(self.accepted.spark, writes)
        merge_small_loads(self.accepted)
        merge_small_loads(self.quarantine)


@dataclass(frozen=True)
class Measure:
    """An aggregate whose partial results can be re-aggregated, such as a sum or a maximum."""

    aggregate: Callable[[Column | str], Column]
    sql: str


@dataclass(frozen=True)
class IncrementalAggregator:
    """Maintain grouped aggregates that count each record exactly once, even if it arrives late or repeatedly.

    New records are appended to ``ledger``, and ``summary`` stores the last aggregated ledger run as a
    high-water mark. A failure between the two writes therefore causes no data loss or double counting.
    If ``summary_layout`` partitions by a grouping column, only the affected partitions are rewritten.
    """

    keys: Names
    groups: Mapping[str, Column]
    measures: Mapping[str, Measure]
    ledger: Table
    ledger_layout: Layout
    summary: Table
    summary_layout: Layout = DEFAULT_LAYOUT

    def __call__(self, batch: DataFrame, name: str) -> None:
        new_df = deduplicate_batch(batch, self.keys, self.ledger_layout, [self.ledger])
        IncrementalModel(
            Append(), layout=self.ledger_layout, run_column="run_number"
        ).run(new_df, self.ledger)

        counted_runs = int(self.summary.properties().get("counted_runs", 0))
        total_runs = get_run_count(self.ledger)
        pending_df = self.ledger.read_with_load().where(
            f"{LOAD_ID_COLUMN} > {counted_runs} AND run_number > {counted_runs}"
        )
        measure_exprs = {
            name: F.expr(measure.sql) for name, measure in self.measures.items()
        }
        df = pending_df.select(
            *(
                expr.alias(name)
                for name, expr in {**self.groups, **measure_exprs}.items()
            )
        )
        layout = self.summary_layout
        properties = {"counted_runs": total_runs}
        if self.summary.exists():
            df = df.unionByName(
                self.summary.read()
                .where(_partition_filter_for_rows(df, layout))
                .select(*df.columns)
            )
        agg_exprs = [
            measure.aggregate(name).alias(name)
            for name, measure in self.measures.items()
        ]
        write_summary = (
            self.summary.overwrite_partitions
            if layout.partition_by
            else self.summary.replace
        )
        write_summary(
            df.groupBy(*self.groups).agg(*agg_exprs), layout, properties=properties
        )
        merge_small_loads(self.ledger)


def deduplicate_batch(
    batch: DataFrame, keys: Names, layout: Layout, target_tables: Sequence[Table]
) -> DataFrame:
    """Deduplicate a batch by key and drop keys that already exist in any target table.

    Only the batch's partitions and key range are scanned. Existing keys are first semi-joined with
    the batch, so a small batch is broadcast and the target tables are never shuffled.
    """
    keys = as_list(keys)
    deduped_df = layout.derive(batch).dropDuplicates(keys)
    target_tables = [table for table in target_tables if table.exists()]
    if not target_tables:
        return deduped_df
    existing_df = union_all(
        table.read().select(*keys, *layout.partition_columns) for table in target_tables
    )
    pruned_df = existing_df.where(_partition_filter_for_rows(batch, layout)).where(
        key_range_predicate(batch, keys)
    )
    return deduped_df.join(
        materialized(pruned_df.join(batch, keys, "left_semi").select(*keys)),
        keys,
        "left_anti",
    )


def _partition_filter_for_rows(rows: DataFrame, layout: Layout) -> str:
    """Build a SQL predicate that selects the partitions the given rows belong to."""
    if not layout.partition_by:
        return "true"
    partition_values = (
        layout.derive(rows)
        .select(F.col(layout.partition_by).cast("string"))
        .distinct()
        .collect()
    )
    return value_filter(layout, (value for (value,) in partition_values))
