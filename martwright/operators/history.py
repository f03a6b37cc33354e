"""Build and query slowly changing dimension (SCD) history.

An SCD type 2 version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null
while the version is open. A timestamp on a boundary therefore matches only the newer version.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_literal
from martwright.functions.names import Names, as_list, quoted, quoted_list
from martwright.operators.dedupe import deduplicate_strict
from martwright.operators.hot_keys import ONLY_FOR_KEY_COLUMN, HotKeys
from martwright.operators.joins import semi_join
from martwright.operators.merge import join_old_and_new
from martwright.operators.ordered import (
    RunningAggregate,
    FrameExtent,
    with_running_aggregates,
    with_sequence_number,
)
from martwright.operators.sampling import sorted_array_literal, with_range_index

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
IS_LATEST = "is_latest"

# Versions sort before facts at equal timestamps, so a fact matches a version that starts at the same time.
_TIMELINE_ORDER = ("_time", "_is_fact")


@dataclass(frozen=True)
class TimestampStrategy:
    """Detect a change when a row's update timestamp is later than its open version's ``valid_from``."""

    updated_at: str

    def changed(self, columns: Sequence[str]) -> Column:
        return F.expr(f"_new.{quoted(self.updated_at)} > _old.valid_from")

    def change_time(self, as_of: datetime) -> Column:
        return F.coalesce(
            F.col(f"_new.{quoted(self.updated_at)}"), timestamp_literal(as_of)
        )


@dataclass(frozen=True)
class CheckColumnsStrategy:
    """Detect a change by null-safe comparison of the ``watched`` columns. ``None`` compares all columns."""

    watched: tuple[str, ...] | None = None

    def changed(self, columns: Sequence[str]) -> Column:
        names = map(quoted, self.watched or columns)
        return F.expr(
            " OR ".join(f"_new.{name} IS DISTINCT FROM _old.{name}" for name in names)
        )

    def change_time(self, as_of: datetime) -> Column:
        return timestamp_literal(as_of)


type ChangeTest = TimestampStrategy | CheckColumnsStrategy


def apply_extract(
    latest: DataFrame | None,
    extract: DataFrame,
    keys: Names,
    test: ChangeTest,
    as_of: datetime,
    close_missing: bool,
) -> DataFrame:
    """Merge a full extract, with one row per key, into the latest SCD type 2 version of each key.

    ``latest`` includes the closed versions of deleted keys, so a reinserted key cannot overlap its
    previous version. Returns the existing versions, closed where necessary, plus the new ones.
    ``is_latest`` is false for a version that has been superseded and will never change again.
    """
    if latest is None:
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        latest = extract.limit(0).withColumns(
            {VALID_FROM: null_timestamp, VALID_TO: null_timestamp}
        )
    no_open_version = F.expr("_old IS NULL OR _old.valid_to IS NOT NULL")
    opens_version = F.isnotnull("_new") & (
        no_open_version | test.changed(extract.columns)
    )
    is_deleted = (
        F.lit(close_missing)
        & F.isnull("_new")
        & (timestamp_literal(as_of) > F.col("_old.valid_from"))
    )
    compared = join_old_and_new(latest, extract, keys).withColumns(
        {
            "_opens_at": F.when(
                opens_version, F.greatest(test.change_time(as_of), "_old.valid_to")
            ),
            "_vanished_at": F.when(is_deleted, timestamp_literal(as_of)),
        }
    )

    def build_version_sql(
        side: str, valid_from: str, valid_to: str, is_latest: str
    ) -> str:
        fields_sql = ", ".join(
            f"{side}.{quoted(name)} AS {quoted(name)}" for name in extract.columns
        )
        return f"struct({fields_sql}, {valid_from} AS valid_from, {valid_to} AS valid_to, {is_latest} AS is_latest)"

    old_version = build_version_sql(
        "_old",
        "_old.valid_from",
        "coalesce(_old.valid_to, _opens_at, _vanished_at)",
        "_opens_at IS NULL",
    )
    new_version = build_version_sql(
        "_new", "_opens_at", "CAST(NULL AS timestamp_ntz)", "true"
    )
    return compared.selectExpr(f"inline(array({old_version}, {new_version}))").where(
        "valid_from IS NOT NULL"
    )


def build_history_from_extracts(
    extracts: DataFrame,
    keys: Names,
    updated_at: str,
    extracted_at: str,
    close_missing: bool,
) -> DataFrame:
    """Backfill history in one pass, equivalent to ``apply_extract`` with ``TimestampStrategy`` on each extract in order.

    Evaluation fails on a null key, or on conflicting rows for a key within an extract. Each key therefore has at most
    one row per extract, which bounds the size of the window partitions.
    """
    extract_times = (
        sorted(row[0] for row in extracts.select(extracted_at).distinct().collect())
        if close_missing
        else []
    )
    extracted_at_sql = quoted(extracted_at)
    window_sql = f"PARTITION BY {quoted_list(keys)} ORDER BY {extracted_at_sql}"

    # A key counts as deleted at the first extract after both this one and its latest update, unless it reappears by then.
    records = _with_columns_in_order(
        deduplicate_strict(extracts, [*as_list(keys), extracted_at]),
        _newest=f"max(coalesce({quoted(updated_at)}, {extracted_at_sql})) OVER ({window_sql})",
        _seen_again=f"lead({extracted_at_sql}) OVER ({window_sql})",
        _known_until=f"greatest({extracted_at_sql}, _newest)",
    )
    records = _with_columns_in_order(
        _with_next_timestamp(records, "_next_extract", "_known_until", extract_times),
        _vanished_at="if(_next_extract >= _seen_again, NULL, _next_extract)",
        # The active version starts at the latest update, but no earlier than the key's last deletion.
        _last_gap=f"max(_vanished_at) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        valid_from="greatest(_newest, _last_gap)",
        _opens=f"valid_from IS DISTINCT FROM lag(valid_from) OVER ({window_sql})",
        # The end time is only available on a version's last row, so fill it backward to the first row.
        _ends_at=f"coalesce(_vanished_at, nullif(lead(valid_from) OVER ({window_sql}), valid_from))",
        valid_to=f"coalesce(_ends_at, lead(_ends_at) IGNORE NULLS OVER ({window_sql}))",
    )
    data_columns = [quoted(name) for name in extracts.columns if name != extracted_at]
    is_latest_sql = f"lead(valid_from) OVER ({window_sql}) IS NULL AS {IS_LATEST}"
    return records.where("_opens").selectExpr(
        *data_columns, VALID_FROM, VALID_TO, is_latest_sql
    )


def _with_columns_in_order(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns sequentially, so each expression can reference the previous ones."""
    for name, sql in expressions.items():
        df = df.selectExpr("*", f"{sql} AS {name}")
    return df


def _with_next_timestamp(
    df: DataFrame, name: str, time_column: str, timestamps: Sequence[datetime]
) -> DataFrame:
    """Add a column with the first of the sorted ``timestamps`` after ``time_column``, or null if there is none."""
    boundaries = [
        json.dumps({time_column: timestamp.isoformat(timespec="microseconds")})
        for timestamp in timestamps
    ]
    boundary_array = sorted_array_literal(boundaries, df.select(time_column).schema)
    return with_range_index(df, name, time_column, boundaries).withColumn(
        name, F.get(boundary_array, F.col(name))[time_column]
    )


def build_history_from_changes(
    changes: DataFrame, keys: Names, changed_at: str, arrived_at: str
) -> DataFrame:
    """Build history from a change log in one pass, equivalent to taking a snapshot after each change arrives.

    A change opens a version if it is strictly later than all previously received changes for its key;
    stale changes and duplicates are dropped. With a key's changes sorted latest first, the earliest
    arrival among the preceding rows determines both whether a row is kept and when its version ends.
    """
    changed_at_sql = quoted(changed_at)
    arrived_at_sql = quoted(arrived_at)
    with_sort_keys = changes.selectExpr(
        "*",
        f"timestampdiff(MICROSECOND, {changed_at_sql}, TIMESTAMP_NTZ '1970-01-01') AS _latest_first",
        f"struct({arrived_at_sql} AS arrived, {changed_at_sql} AS changed) AS _arrival",
    )
    successor = {"_next": RunningAggregate.min("_arrival", FrameExtent.BEFORE)}
    with_successor = with_running_aggregates(
        with_sort_keys, keys, ["_latest_first", arrived_at], successor
    )
    versions = with_successor.where("_next IS NULL OR _arrival < _next")
    return versions.selectExpr(
        *map(quoted, changes.columns),
        f"{changed_at_sql} AS valid_from",
        "_next.changed AS valid_to",
    )


def with_valid_to(versions: DataFrame, keys: Names) -> DataFrame:
    """Add ``valid_to`` as the key's next ``valid_from``. ``valid_from`` must be unique within each key."""
    with_sort_key = versions.selectExpr(
        "*",
        "timestampdiff(MICROSECOND, valid_from, TIMESTAMP_NTZ '1970-01-01') AS _latest_first",
    )
    end_dated = with_running_aggregates(
        with_sort_key,
        keys,
        "_latest_first",
        {VALID_TO: RunningAggregate.min(VALID_FROM, FrameExtent.BEFORE)},
    )
    return end_dated.select(*map(quoted, versions.columns), VALID_TO)


def get_current_versions(history: DataFrame) -> DataFrame:
    return history.where(F.isnull(VALID_TO))


def get_versions_as_of(
    history: DataFrame, as_of: datetime, inclusive_end: bool = False
) -> DataFrame:
    """Return the versions valid at ``as_of``. Set ``inclusive_end`` if the history's ``valid_to`` is inclusive."""
    timestamp = timestamp_literal(as_of)
    return history.where(
        (F.col(VALID_FROM) <= timestamp)
        & _is_not_expired(F.col(VALID_TO), timestamp, inclusive_end)
    )


def get_versions_for_keys(
    history: DataFrame, keys_df: DataFrame, keys: Names
) -> DataFrame:
    """Return all versions of the keys in ``keys_df``, with a chronological ``version_number`` starting at 1."""
    return with_sequence_number(
        semi_join(history, keys_df, keys), keys, VALID_FROM, "version_number"
    )


def find_gaps_and_overlaps(history: DataFrame, keys: Names) -> DataFrame:
    """Return versions that do not start at ``covered_until``, the latest end time of their key's earlier versions.

    ``finding`` is either ``overlap``, which never occurs in a valid history, or ``gap``, when the key was absent.
    ``covered_until`` is null if an earlier version is still open.
    """
    with_end = history.withColumn(
        "_end", F.expr("struct(valid_to IS NULL AS is_open, valid_to)")
    )
    with_coverage = with_running_aggregates(
        with_end,
        keys,
        VALID_FROM,
        {"_covered": RunningAggregate.max("_end", FrameExtent.BEFORE)},
    )
    discontinuities = with_coverage.where(
        "_covered IS NOT NULL AND _covered.valid_to IS DISTINCT FROM valid_from"
    )
    finding_sql = "if(_covered.valid_to < valid_from, 'gap', 'overlap') AS finding"
    return discontinuities.selectExpr(
        *map(quoted, as_list(keys)),
        finding_sql,
        "_covered.valid_to AS covered_until",
        VALID_FROM,
    )


@dataclass(frozen=True)
class HistoryLookup:
    """A history table to join to facts on ``keys``. ``columns`` maps output names to history columns."""

    history: DataFrame
    keys: Names
    columns: Mapping[str, str]
    inclusive_end: bool = False


def point_in_time_join(
    facts: DataFrame, time_column: str, *lookups: HistoryLookup
) -> DataFrame:
    """Join each fact to the versions valid at its timestamp, with nulls where no version matches.

    A range join would pair every fact with every version of the same key. Instead, facts and versions
    are unioned into one timeline per key and the last version is forward-filled, so each fact is returned
    exactly once and the cost grows with facts plus versions. One sample detects the hot keys for all lookups.
    """
    version_dfs = (
        _to_timeline_rows(lookup).withColumn(ONLY_FOR_KEY_COLUMN, F.lit(index))
        for index, lookup in enumerate(lookups)
    )
    all_timelines = _build_timeline(
        facts, time_column, *(version_df.drop("_version") for version_df in version_dfs)
    )
    hot_keys_per_lookup = HotKeys.find_each(
        all_timelines, [(lookup.keys, _TIMELINE_ORDER) for lookup in lookups]
    )
    for lookup, hot_keys in zip(lookups, hot_keys_per_lookup, strict=True):
        last_version = {"_last": RunningAggregate.max("_version", FrameExtent.BEFORE)}
        forward_filled = with_running_aggregates(
            _build_timeline(facts, time_column, _to_timeline_rows(lookup)),
            lookup.keys,
            _TIMELINE_ORDER,
            last_version,
            hot_keys,
        )
        is_valid = _is_not_expired(
            F.col("_last.valid_to"), F.col("_time"), lookup.inclusive_end
        )
        matched = forward_filled.where("_is_fact").withColumn(
            "_match", F.when(is_valid, F.col("_last.row"))
        )
        facts = matched.select(*map(quoted, facts.columns), "_match.*")
    return facts


def _build_timeline(
    facts: DataFrame, time_column: str, *version_dfs: DataFrame
) -> DataFrame:
    timeline = facts.selectExpr(
        "*", f"{quoted(time_column)} AS _time", "true AS _is_fact"
    )
    for version_df in version_dfs:
        timeline = timeline.unionByName(version_df, allowMissingColumns=True)
    return timeline


def _to_timeline_rows(lookup: HistoryLookup) -> DataFrame:
    keys = as_list(lookup.keys)
    fields_sql = ", ".join(
        f"{quoted(source)} AS {quoted(name)}" for name, source in lookup.columns.items()
    )
    return lookup.history.dropna(subset=[*keys, VALID_FROM]).selectExpr(
        *map(quoted, keys),
        "valid_from AS _time",
        "false AS _is_fact",
        f"struct(valid_from, valid_to, struct({fields_sql}) AS row) AS _version",
    )


def apply_scd_type3(
    target: DataFrame | None,
    extract: DataFrame,
    keys: Names,
    tracked_columns: Names,
    as_of: datetime,
) -> DataFrame:
    """Apply SCD type 3: update ``<column>_current``, ``_previous`` and ``_changed_at`` only when the value changes."""
    keys, tracked_columns = as_list(keys), as_list(tracked_columns)
    if target is None:
        placeholders = {
            f"{name}_{suffix}": F.col(name)
            for name in tracked_columns
            for suffix in ("current", "previous")
        }
        target = extract.limit(0).withColumns(
            placeholders
            | {
                f"{name}_changed_at": timestamp_literal(as_of)
                for name in tracked_columns
            }
        )
    output_columns = []
    for name in tracked_columns:
        incoming = F.col(f"_new.{name}")
        current = F.col(f"_old.{name}_current")
        has_changed = F.expr(
            "_old IS NOT NULL AND _new IS NOT NULL"
        ) & ~incoming.eqNullSafe(current)
        output_columns += [
            F.when(F.isnull("_new"), current)
            .otherwise(incoming)
            .alias(f"{name}_current"),
            F.when(has_changed, current)
            .otherwise(F.col(f"_old.{name}_previous"))
            .alias(f"{name}_previous"),
            F.when(has_changed, timestamp_literal(as_of))
            .otherwise(F.col(f"_old.{name}_changed_at"))
            .alias(f"{name}_changed_at"),
        ]
    return join_old_and_new(target, extract, keys).select(*keys, *output_columns)


def _is_not_expired(valid_to: Column, timestamp: Column, inclusive_end: bool) -> Column:
    return valid_to.isNull() | (
        valid_to >= timestamp if inclusive_end else valid_to > timestamp
    )
