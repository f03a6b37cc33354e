"""Incremental load strategies for writing a batch to an existing table.

On a partitioned table, a strategy rewrites only the partitions that contain a matched key. Finding
them scans only the key columns and skips files outside the batch's key range. The remaining
batch rows are written as new partitions.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from martwright.frames import cached, to_comparable
from martwright.functions.logic import to_flag
from martwright.functions.names import Names, as_list, quoted
from martwright.operators.dedupe import get_latest_per_key, deduplicate_strict
from martwright.operators.joins import semi_join
from martwright.operators.merge import delete_insert, merge_columns, upsert
from martwright.sources.ddl import Partition, Properties
from martwright.sources.tables import Table


class Strategy(ABC):
    only_appends = False

    def reduce(self, batch: DataFrame) -> DataFrame:
        """Return the batch rows to load. This is the only step needed for the initial load."""
        return batch

    @abstractmethod
    def apply(
        self, table: Table, batch: DataFrame, properties: Properties | None = None
    ) -> None:
        """Apply a reduced batch to an existing table and set the table properties in the same operation."""


@dataclass(frozen=True)
class Append(Strategy):
    """Append all rows without reading or rewriting existing files."""

    only_appends = True

    def apply(
        self, table: Table, batch: DataFrame, properties: Properties | None = None
    ) -> None:
        table.patch(add=batch, properties=properties)


@dataclass(frozen=True)
class InsertNew(Strategy):
    """Insert rows whose key is not in the table yet. Existing rows are never updated."""

    keys: Names
    only_appends = True

    def reduce(self, batch: DataFrame) -> DataFrame:
        return deduplicate_strict(batch, self.keys)

    def apply(
        self, table: Table, batch: DataFrame, properties: Properties | None = None
    ) -> None:
        table.patch(
            add=batch.join(table.read(), as_list(self.keys), "left_anti"),
            properties=properties,
        )


@dataclass(frozen=True)
class InsertOverwrite(Strategy):
    """Overwrite the partitions present in the batch."""

    def apply(
        self, table: Table, batch: DataFrame, properties: Properties | None = None
    ) -> None:
        table.overwrite_partitions(batch, table.layout(), properties)


@dataclass(frozen=True)
class DeleteInsert(Strategy):
    """Replace all existing rows for each key in the batch, in a single operation. Keys need not be unique.

    Only existing rows that satisfy ``match_where`` can be replaced. A predicate on the partition
    column prunes the older partitions of a large table when searching for matches.
    """

    keys: Names
    match_where: str | None = None

    def matched(self, existing: DataFrame, batch: DataFrame) -> DataFrame:
        return semi_join(existing, batch, self.keys)

    def combine(self, existing: DataFrame, batch: DataFrame) -> DataFrame:
        return delete_insert(existing, batch, self.keys)

    def apply(
        self, table: Table, batch: DataFrame, properties: Properties | None = None
    ) -> None:
        layout = table.layout()
        with cached(batch):
            if layout.takes_loads:
                affected_partitions = self._partitions_with_matches(table, batch)
                merged = (
                    self._next_state(table.read(affected_partitions), batch)
                    if affected_partitions
                    else batch
                )
                table.patch(add=merged, drop=affected_partitions, properties=properties)
            else:
                table.replace(
                    self._next_state(table.read(), batch), layout, properties=properties
                )

    def _partitions_with_matches(
        self, table: Table, batch: DataFrame
    ) -> list[Partition]:
        candidates = (
            table.read_with_load()
            .where(self.match_where or "true")
            .where(key_range_predicate(batch, self.keys))
        )
        return table.partitions_of(self.matched(candidates, batch))

    def _next_state(self, existing: DataFrame, batch: DataFrame) -> DataFrame:
        if self.match_where is None:
            return self.combine(existing, batch)
        return self.combine(existing.where(self.match_where), batch).unionByName(
            existing.where(~to_flag(self.match_where))
        )


@dataclass(frozen=True, kw_only=True)
class Merge(DeleteInsert):
    """Upsert one row per key. Rows with a null key never match and are inserted.

    Attributes:
        order_by: Deduplicate the batch by keeping the row with the highest values in these columns.
            If unset, conflicting rows for the same key fail the run.
        update_columns: Update only these columns of matched rows.
        exclude_columns: Update all but these columns of matched rows.
        keep_newer: Keep an existing row if it is newer by ``order_by``, so batches can arrive out of order.
    """

    order_by: Names = ()
    update_columns: Sequence[str] | None = None
    exclude_columns: Sequence[str] | None = None
    keep_newer: bool = False

    def __post_init__(self) -> None:
        if self.update_columns is not None and self.exclude_columns is not None:
            raise ValueError(
                "Give either the columns to update or the columns to exclude, not both."
            )
        if self.keep_newer and (not self.order_by or self._listed_columns is not None):
            raise ValueError("keep_newer compares whole rows and needs order_by.")

    @property
    def _listed_columns(self) -> Sequence[str] | None:
        return (
            self.exclude_columns if self.update_columns is None else self.update_columns
        )

    def reduce(self, batch: DataFrame) -> DataFrame:
        has_null_key = F.expr(
            " OR ".join(f"{quoted(key)} IS NULL" for key in as_list(self.keys))
        )
        batch = batch.withColumn(
            "_keyless_row", F.when(has_null_key, to_comparable(batch, batch.columns))
        )
        dedupe_keys = [*as_list(self.keys), "_keyless_row"]
        if self.order_by:
            return get_latest_per_key(batch, dedupe_keys, self.order_by).drop(
                "_keyless_row"
            )
        return deduplicate_strict(batch, dedupe_keys, allow_null=True).drop(
            "_keyless_row"
        )

    def matched(self, existing: DataFrame, batch: DataFrame) -> DataFrame:
        return existing.join(batch, as_list(self.keys), "left_semi")

    def combine(self, existing: DataFrame, batch: DataFrame) -> DataFrame:
        if self.keep_newer:
            return self.reduce(existing.unionByName(batch))
        if self._listed_columns is None:
            return upsert(existing, batch, self.keys)
        if unknown := [
            name for name in self._listed_columns if name not in existing.columns
        ]:
            raise ValueError(f"The table has no columns {unknown}.")
        is_include_list = self.update_columns is not None
        columns_to_update = [
            name
            for name in existing.columns
            if (name in self._listed_columns) == is_include_list
        ]
        return merge_columns(existing, batch, self.keys, columns_to_update)


def key_range_predicate(batch: DataFrame, keys: Names) -> Column:
    """Build a literal min/max filter on the first key. With increasing keys, footer statistics then skip most files."""
    key = as_list(keys)[0]
    if not isinstance(batch.schema[key].dataType, IntegralType | StringType):
        return F.lit(True)
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    return F.col(key).between(min_key, max_key)
