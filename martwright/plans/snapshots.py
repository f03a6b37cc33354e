"""Slowly changing dimension (SCD) tables, loaded from full extracts or a change feed.

A type 2 table partitions each key's latest version separately from superseded versions. A run reads and
rewrites only the latest versions, so its cost does not grow with the length of the history.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.frames import cached, materialized
from martwright.functions.dates import timestamp_literal, truncate_to_period
from martwright.functions.keys import surrogate_key
from martwright.functions.names import Names, as_list
from martwright.operators.dedupe import (
    BAD_KEY_MESSAGE,
    get_first_per_key,
    deduplicate_strict,
)
from martwright.operators.history import (
    IS_LATEST,
    VALID_FROM,
    VALID_TO,
    TimestampStrategy,
    ChangeTest,
    apply_extract,
    apply_scd_type3,
    build_history_from_changes,
    build_history_from_extracts,
    with_valid_to,
)
from martwright.operators.joins import semi_join
from martwright.operators.merge import upsert
from martwright.plans.incremental import align_columns, get_run_count
from martwright.plans.strategies import InsertNew, Merge, key_range_predicate
from martwright.sources.ddl import Properties
from martwright.sources.layout import Layout
from martwright.sources.tables import Table

VERSION_ID = "scd_id"
HISTORY_PART = "history_part"
SUPERSEDED = "superseded"
OPEN_VERSIONS = f"{HISTORY_PART} != '{SUPERSEDED}' AND {VALID_TO} IS NULL"
# With at least this many pending extracts, partitioning them once is cheaper than scanning the source for each.
MIN_EXTRACTS_TO_SPLIT = 5

_HISTORY_LAYOUT = Layout(partition_by=HISTORY_PART)
_SCD_METADATA_COLUMNS = {
    VALID_FROM: "timestamp_ntz",
    VALID_TO: "timestamp_ntz",
    VERSION_ID: "string",
    HISTORY_PART: "string",
}


class InvalidExtractError(Exception):
    """Raised when an extract contains a null key or conflicting rows for the same key."""


@contextmanager
def _translate_key_errors() -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if error_match := re.search(f"{BAD_KEY_MESSAGE}.*", str(error)):
            raise InvalidExtractError(error_match[0]) from error
        raise


def last_extract(table: Table) -> datetime:
    return datetime.fromisoformat(
        table.properties().get("last_extract", datetime.min.isoformat())
    )


@dataclass(frozen=True)
class Dimension(ABC):
    """Base class for dimension tables updated from successive full extracts."""

    keys: Names

    def run(self, extract: DataFrame, table: Table, as_of: datetime) -> Table:
        """Deduplicate and apply the extract taken at ``as_of``. No-op unless it is newer than the last one applied."""
        if as_of > last_extract(table):
            with _translate_key_errors():
                self._apply(
                    deduplicate_strict(extract, self.keys),
                    table,
                    as_of,
                    {"last_extract": as_of.isoformat()},
                )
        return table

    def catch_up(
        self, extracts: DataFrame, as_of_col: str, table: Table, where: str = "true"
    ) -> Table:
        """Apply all pending extracts, oldest first.

        Rows that do not match ``where`` are treated as missing from the extract. ``as_of_col`` is not stored.
        """
        pending_df = extracts.where(
            F.col(as_of_col) > timestamp_literal(last_extract(table))
        )
        extract_times = sorted(
            as_of for (as_of,) in pending_df.select(as_of_col).distinct().collect()
        )
        if len(extract_times) >= MIN_EXTRACTS_TO_SPLIT:
            pending_df = materialized(pending_df, partition_by=as_of_col)
        for as_of in extract_times:
            self.run(
                pending_df.where(F.col(as_of_col) == timestamp_literal(as_of))
                .where(where)
                .drop(as_of_col),
                table,
                as_of,
            )
        if not table.exists():
            self._apply(extracts.limit(0).drop(as_of_col), table, datetime.min, {})
        return table

    @abstractmethod
    def _apply(
        self, extract: DataFrame, table: Table, as_of: datetime, properties: Properties
    ) -> None: ...


@dataclass(frozen=True)
class Type0Dimension(Dimension):
    """SCD type 0: inserts new keys and retains the original values of existing keys."""

    def _apply(
        self, extract: DataFrame, table: Table, as_of: datetime, properties: Properties
    ) -> None:
        if table.exists():
            InsertNew(self.keys).apply(
                table, align_columns(table, extract, "append_new_columns"), properties
            )
        else:
            table.replace(extract, Layout(appendable=True), properties=properties)


@dataclass(frozen=True)
class Type1Dimension(Dimension):
    """SCD type 1: upserts each extract. Keys missing from the extract are retained."""

    def _apply(
        self, extract: DataFrame, table: Table, as_of: datetime, properties: Properties
    ) -> None:
        if table.exists():
            extract = align_columns(table, extract, "append_new_columns")
            extract = upsert(table.read(), extract, self.keys)
        table.replace(extract, properties=properties)


@dataclass(frozen=True)
class Type3Dimension(Dimension):
    """SCD type 3: stores the current and previous values of the ``tracked`` columns in the same row."""

    tracked: Names

    def _apply(
        self, extract: DataFrame, table: Table, as_of: datetime, properties: Properties
    ) -> None:
        target_df = table.read() if table.exists() else None
        table.replace(
            apply_scd_type3(target_df, extract, self.keys, self.tracked, as_of),
            properties=properties,
        )


@dataclass(frozen=True)
class Snapshot(Dimension):
    """SCD type 2: adds a version for each change that ``test`` detects.

    With ``close_missing``, a key missing from an extract has its open version closed at the extract time.
    """

    test: ChangeTest
    close_missing: bool = False

    def backfill(self, extracts: DataFrame, as_of_col: str, table: Table) -> Table:
        """Build a new table from all extracts in one pass if using ``TimestampStrategy``; otherwise run ``catch_up``.

        An invalid key in any extract fails the entire single-pass build.
        """
        if table.exists() or not isinstance(self.test, TimestampStrategy):
            return self.catch_up(extracts, as_of_col, table)
        (last_extract_time,) = extracts.agg(F.max(as_of_col)).first()
        versions = build_history_from_extracts(
            extracts, self.keys, self.test.updated_at, as_of_col, self.close_missing
        )
        properties = {"last_extract": last_extract_time or datetime.min}
        with _translate_key_errors():
            return table.replace(
                self._stored(versions), _HISTORY_LAYOUT, properties=properties
            )

    def _apply(
        self, extract: DataFrame, table: Table, as_of: datetime, properties: Properties
    ) -> None:
        merge_extract = partial(
            apply_extract,
            keys=self.keys,
            test=self.test,
            as_of=as_of,
            close_missing=self.close_missing,
        )
        if not table.exists():
            table.replace(
                self._stored(merge_extract(None, extract)),
                _HISTORY_LAYOUT,
                properties=properties,
            )
            return
        extract = _align_with_history(table, extract)
        latest_partitions = [
            partition
            for partition in table.partitions()
            if partition.value != SUPERSEDED
        ]
        versions = merge_extract(
            table.read(latest_partitions).drop(VERSION_ID, HISTORY_PART), extract
        )
        table.patch(
            add=self._stored(versions), drop=latest_partitions, properties=properties
        )

    def _stored(self, versions: DataFrame) -> DataFrame:
        return _with_storage_columns(
            versions, self.keys, F.when(F.col(IS_LATEST), "latest")
        ).drop(IS_LATEST)


@dataclass(frozen=True)
class ChangeHistory:
    """SCD type 2 history from a feed with any number of changes per key. Batches must be applied in arrival order.

    A change no later than its key's open version is ignored as stale, so replaying a batch is idempotent.
    Set a ``period`` such as ``"day"`` for keys that stop changing, such as orders: open versions are then
    partitioned by their start period, and a batch rewrites only the partitions that contain its keys.
    """

    keys: Names
    changed_at: str
    arrived_at: str = "loaded_at"
    period: str | None = None

    def run(self, changes: DataFrame, table: Table) -> Table:
        properties = {"runs": get_run_count(table) + 1}
        if not table.exists():
            return table.replace(
                self._versions(changes), _HISTORY_LAYOUT, properties=properties
            )
        changes = _align_with_history(table, changes)
        candidates = (
            table.read_with_load()
            .where(OPEN_VERSIONS)
            .where(key_range_predicate(changes, self.keys))
        )
        affected_partitions = table.partitions_of(
            semi_join(candidates, changes, self.keys)
        )
        open_versions = table.read(affected_partitions).drop(*_SCD_METADATA_COLUMNS)
        table.patch(
            add=self._versions(changes, open_versions),
            drop=affected_partitions,
            properties=properties,
        )
        return table

    def catch_up(self, feed: DataFrame, table: Table) -> Table:
        """Apply the rows of a full change feed that arrived at or after the newest stored open version."""
        if table.exists():
            (watermark,) = (
                table.read().where(OPEN_VERSIONS).agg(F.max(self.arrived_at)).first()
            )
            feed = feed.where(
                F.col(self.arrived_at) >= timestamp_literal(watermark or datetime.min)
            )
        return self.run(feed, table)

    def _versions(
        self, changes: DataFrame, open_versions: DataFrame | None = None
    ) -> DataFrame:
        """Build the versions to write, treating stored versions as having arrived first even if the batch is older."""
        combined_df = changes.withColumn("_arrived", F.col(self.arrived_at))
        if open_versions is not None:
            combined_df = combined_df.unionByName(
                open_versions, allowMissingColumns=True
            )
        versions = build_history_from_changes(
            combined_df, self.keys, self.changed_at, "_arrived"
        ).drop("_arrived")
        period_suffix = (
            [truncate_to_period(VALID_FROM, self.period).cast("string")]
            if self.period
            else []
        )
        latest_partition = F.concat_ws("_", F.lit("latest"), *period_suffix)
        return _with_storage_columns(
            versions, self.keys, F.when(F.isnull(VALID_TO), latest_partition)
        )


@dataclass(frozen=True)
class OutOfOrderChangeHistory:
    """SCD type 2 history from a change feed whose batches may arrive out of order or be replayed.

    Each distinct key and change time is one version, deduplicated by earliest arrival. Late-arriving rows
    are inserted between existing versions. The table is partitioned by the ``period`` in which versions
    start, and a batch rewrites only the partitions in which an existing version changes.
    """

    keys: Names
    changed_at: str
    arrived_at: str = "loaded_at"
    period: str = "day"

    def run(self, changes: DataFrame, table: Table) -> Table:
        changes = changes.withColumnRenamed(self.changed_at, VALID_FROM)
        merge_keys = [*as_list(self.keys), VALID_FROM]
        if not table.exists():
            return table.replace(
                self._versions(changes),
                Layout(f"valid_{self.period}", VALID_FROM, self.period),
            )
        candidates = (
            table.read()
            .where(key_range_predicate(changes, self.keys))
            .select(*changes.columns, VALID_TO)
        )
        with cached(semi_join(candidates, changes, self.keys)) as existing_versions:
            rebuilt_versions = self._versions(
                existing_versions.drop(VALID_TO).unionByName(changes)
            )
            Merge(merge_keys).apply(
                table,
                table.layout().derive(rebuilt_versions.subtract(existing_versions)),
            )
        return table

    def _versions(self, df: DataFrame) -> DataFrame:
        return with_valid_to(
            get_first_per_key(df, [*as_list(self.keys), VALID_FROM], self.arrived_at),
            self.keys,
        )


def _with_storage_columns(
    versions: DataFrame, keys: Names, latest_partition: Column
) -> DataFrame:
    partition_value = F.ifnull(latest_partition, F.lit(SUPERSEDED))
    return versions.withColumns(
        {
            VERSION_ID: surrogate_key(*as_list(keys), VALID_FROM),
            HISTORY_PART: partition_value,
        }
    )


def _align_with_history(table: Table, df: DataFrame) -> DataFrame:
    """Add new source columns to the history table, and fill columns missing from the source with null."""
    padded_df = df.selectExpr(
        "*",
        *(
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in _SCD_METADATA_COLUMNS.items()
        ),
    )
    return align_columns(table, padded_df, "append_new_columns").drop(
        *_SCD_METADATA_COLUMNS
    )
