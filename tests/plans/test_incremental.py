from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martwright.plans.incremental import (
    DailyRefresh,
    IncrementalModel,
    SchemaChangeError,
)
from martwright.plans.strategies import (
    Append,
    DeleteInsert,
    InsertNew,
    InsertOverwrite,
    Merge,
)
from martwright.sources.layout import DEFAULT_LAYOUT, Layout
from tests.support import (
    SimulatedCrash,
    collect_multiset,
    day,
    get_query_plan,
    stopping,
    values,
)

COLUMNS = "id int, at timestamp_ntz, note string"
BY_DAY = Layout(partition_by="day", date_field="at")
FIRST_BATCH = [(1, day(1), "a"), (2, day(2), "b"), (3, day(3), "c")]
SECOND = [(2, day(4), None), (4, day(4), "d")]
MERGED_ROWS = [FIRST_BATCH[0], FIRST_BATCH[2], *SECOND]


def read_stored_rows(table) -> Counter:
    return collect_multiset(table.schema.read(table.name), "id", "at", "note")


@pytest.mark.parametrize("layout", [DEFAULT_LAYOUT, BY_DAY], ids=["plain", "by_day"])
@pytest.mark.parametrize(
    ("strategy", "expected"),
    [
        (Append(), FIRST_BATCH + SECOND),
        (InsertNew("id"), [*FIRST_BATCH, SECOND[1]]),
        (DeleteInsert("id"), MERGED_ROWS),
        (Merge("id"), MERGED_ROWS),
        (
            Merge("id", exclude_columns=["note"]),
            [FIRST_BATCH[0], FIRST_BATCH[2], (2, day(4), "b"), SECOND[1]],
        ),
    ],
    ids=["append", "insert_new", "delete_insert", "merge", "merge_columns"],
)
def test_interrupted_run_can_be_retried(
    spark, frame, table, strategy, expected, layout
):
    model = IncrementalModel(strategy, cursor="at", layout=layout)
    model.run(frame(COLUMNS, FIRST_BATCH), table)
    with pytest.raises(SimulatedCrash), stopping(spark, after=1):
        model.run(frame(COLUMNS, FIRST_BATCH + SECOND), table)
    model.run(frame(COLUMNS, FIRST_BATCH + SECOND), table)
    assert read_stored_rows(table) == Counter(expected)


def test_merge_rewrites_only_previous_partition_of_moved_key(frame, table):
    model = IncrementalModel(Merge("id"), layout=BY_DAY)
    files_before = set(
        model.run(frame(COLUMNS, FIRST_BATCH), table).read().inputFiles()
    )
    model.run(frame(COLUMNS, [*SECOND, (5, day(1), "late")]), table)
    (rewritten_file,) = files_before - set(table.read().inputFiles())
    assert "2024-01-03" in rewritten_file
    assert "2024-01-03" not in [partition.value for partition in table.partitions()]


def test_rows_at_or_before_cursor_require_lookback_or_full_refresh(frame, table):
    model = IncrementalModel(Merge("id"), cursor="at")
    all_rows = [*FIRST_BATCH, (5, day(3), "tied"), (6, day(2), "late")]
    model.run(frame(COLUMNS, FIRST_BATCH), table)
    assert read_stored_rows(model.run(frame(COLUMNS, all_rows), table)) == Counter(
        FIRST_BATCH
    )
    lookback_model = replace(model, lookback=timedelta(days=1))
    assert read_stored_rows(
        lookback_model.run(frame(COLUMNS, all_rows), table)
    ) == Counter(all_rows[:-1])
    assert read_stored_rows(
        model.run(frame(COLUMNS, all_rows), table, full_refresh=True)
    ) == Counter(all_rows)


@pytest.mark.parametrize("first", [[], [(9, None, "undated")]])
def test_loads_all_rows_when_target_has_no_cursor_value(frame, table, first):
    model = IncrementalModel(Merge("id"), cursor="at", layout=BY_DAY)
    model.run(frame(COLUMNS, first), table)
    assert read_stored_rows(
        model.run(frame(COLUMNS, first + FIRST_BATCH), table)
    ) == Counter(first + FIRST_BATCH)


def test_cursor_filter_is_pushed_down(spark, warehouse, table):
    model = IncrementalModel(Append(), cursor="id")
    source_df = warehouse.table("main", "source").replace(spark.range(9)).read()
    assert "GreaterThan(id,4)" in get_query_plan(
        model.new_rows(source_df, model.run(spark.range(5), table))
    )


def test_older_source_partitions_are_pruned(frame, warehouse, table):
    model = IncrementalModel(
        Append(), cursor="at", lookback=timedelta(hours=1), source_layout=BY_DAY
    )
    source_df = (
        warehouse.table("main", "source")
        .replace(frame(COLUMNS, FIRST_BATCH + SECOND), BY_DAY)
        .read()
    )
    new_rows_df = model.new_rows(
        source_df, model.run(frame(COLUMNS, FIRST_BATCH), table)
    )
    assert re.search(r"PartitionFilters: .*>= 2024-01-03", get_query_plan(new_rows_df))
    assert collect_multiset(new_rows_df.drop("day")) == Counter(
        [FIRST_BATCH[2], *SECOND]
    )


def test_merge_supports_variant_and_map_columns(spark, table):
    for version in (1, 2):
        df = spark.range(version).selectExpr(
            "id", f"parse_json('[{version}]') AS doc", "map('a', id) AS tags"
        )
        IncrementalModel(Merge("id"), layout=Layout(cluster_by=("id",))).run(
            df.union(df), table
        )
    assert collect_multiset(table.read().selectExpr("id", "to_json(doc)")) == Counter(
        [(0, "[2]"), (1, "[2]")]
    )


def test_failed_full_refresh_preserves_existing_table(frame, table):
    model = IncrementalModel(Merge("id"))
    model.run(frame(COLUMNS, FIRST_BATCH), table)
    with pytest.raises(Exception, match="conflicting key"):
        model.run(frame(COLUMNS, FIRST_BATCH + SECOND), table, full_refresh=True)
    assert read_stored_rows(table) == Counter(FIRST_BATCH)


def test_merge_inserts_all_distinct_rows_with_null_keys(frame, table):
    null_key_rows = [(None, day(1), "a"), (None, day(2), "b")]
    assert read_stored_rows(
        IncrementalModel(Merge("id", order_by="at")).run(
            frame(COLUMNS, null_key_rows * 2), table
        )
    ) == Counter(null_key_rows)


@pytest.mark.parametrize(
    "layout",
    [DEFAULT_LAYOUT, Layout("month", "at", "month")],
    ids=["plain", "by_month"],
)
def test_merge_matches_only_target_rows_satisfying_predicate(frame, table, layout):
    model = IncrementalModel(
        Merge("id", match_where="at >= '2024-01-04'"), layout=layout
    )
    first_batch = [*FIRST_BATCH, (4, None, "undated")]
    second_batch = [(key, day(9), "new") for key in (2, 3, 4)]
    for rows in (first_batch, second_batch):
        model.run(frame(COLUMNS, rows), table)
    assert read_stored_rows(table) == Counter(first_batch + second_batch) - Counter(
        [FIRST_BATCH[2]]
    )


def test_update_and_exclude_columns_are_mutually_exclusive():
    with pytest.raises(ValueError, match="not both"):
        Merge("id", update_columns=["a"], exclude_columns=["b"])


def test_insert_overwrite_keeps_untouched_partitions(frame, table):
    for rows in (FIRST_BATCH, [(7, day(2.5), "x")]):
        IncrementalModel(InsertOverwrite(), layout=BY_DAY).run(
            frame(COLUMNS, rows), table
        )
    assert sorted(values(table.read())) == [1, 3, 7]


@pytest.mark.parametrize("strategy", [Append(), Merge("id")], ids=["append", "merge"])
@pytest.mark.parametrize(
    ("policy", "columns", "rows"),
    [
        ("ignore", ["id", "size", "old"], [(1, 5, "a"), (2, 6, None)]),
        (
            "append_new_columns",
            ["id", "size", "old", "new"],
            [(1, 5, "a", None), (2, 6, None, "b")],
        ),
        ("sync_all_columns", ["id", "size", "new"], [(1, "5", None), (2, "6", "b")]),
    ],
)
def test_schema_change_policies(frame, table, strategy, policy, columns, rows):
    model = IncrementalModel(strategy, on_schema_change=policy)
    model.run(frame("id int, size int, old string", [(1, 5, "a")]), table)
    model.run(frame("id int, size string, new string", [(2, "6", "b")]), table)
    assert (table.read().columns, collect_multiset(table.read())) == (
        columns,
        Counter(rows),
    )


def test_fail_policy_rejects_batch_and_reports_schema_differences(frame, table):
    model = IncrementalModel(Append(), on_schema_change="fail")
    model.run(frame(COLUMNS, FIRST_BATCH), table)
    with pytest.raises(
        SchemaChangeError,
        match="note is missing; size is new; id is bigint instead of int",
    ):
        model.run(
            frame("id bigint, at timestamp_ntz, size int", [(9, day(9), 1)]), table
        )
    assert read_stored_rows(table) == Counter(FIRST_BATCH)


def test_daily_refresh_rebuilds_only_days_with_late_arriving_rows(frame, table):
    model = DailyRefresh(
        lambda df: df.groupBy("day").agg(F.count("*").alias("rows")),
        "day",
        run_column="run",
    )
    rows = [
        (day(1).date(), day(1)),
        (day(2).date(), day(2)),
        (day(1).date(), day(3)),
        (None, day(3)),
    ]
    for source_rows in (rows[:2], rows, rows):
        model.run(frame("day date, loaded_at timestamp_ntz", source_rows), table)
    assert collect_multiset(table.read(), "day", "rows", "run") == Counter(
        [(day(1).date(), 2, 2), (day(2).date(), 1, 1)]
    )


def test_cursor_lookup_does_not_read_old_data_files(frame, table):
    model = IncrementalModel(Append(), cursor="id", layout=BY_DAY)
    old_files = model.run(frame(COLUMNS, FIRST_BATCH), table).read().inputFiles()
    model.run(frame(COLUMNS, FIRST_BATCH), table)
    for file in old_files:
        # Corrupt the file so that any attempt to read it fails.
        Path(file.removeprefix("file://")).write_bytes(b"unreadable")
    for expected_ids in ([4], []):
        assert (
            values(model.new_rows(frame(COLUMNS, MERGED_ROWS), table)) == expected_ids
        )
        model.run(frame(COLUMNS, MERGED_ROWS), table)
