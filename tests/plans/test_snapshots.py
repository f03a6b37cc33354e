from __future__ import annotations

import random
from collections import Counter

import pytest

from martwright.operators.history import CheckColumnsStrategy, TimestampStrategy
from martwright.plans.snapshots import (
    InvalidExtractError,
    ChangeHistory,
    Type0Dimension,
    Type1Dimension,
    Type3Dimension,
    OutOfOrderChangeHistory,
    Snapshot,
)
from tests.support import SimulatedCrash, collect_multiset, day, stopping

EXTRACT_COLUMNS = "id int, city string, updated timestamp_ntz, taken timestamp_ntz"
VERSION_COLUMNS = ("id", "city", "valid_from", "valid_to")


def generate_random_extracts() -> list[tuple]:
    """Generate extracts with deleted and reinserted keys and out-of-order, unchanged or future update timestamps."""
    rng = random.Random(6)
    return [
        (
            key,
            rng.choice(["a", "b", None]),
            day(rng.randrange(0, 70, 5)),
            day(extract_day),
        )
        for extract_day in (10, 20, 30, 40, 50)
        for key in range(150)
        if rng.random() < 0.6
    ]


def simulate_history(
    extracts, use_timestamp_strategy: bool, close_missing: bool
) -> Counter:
    history = {}
    for snapshot_time in sorted({row[3] for row in extracts}):
        current_extract = {
            key: (city, updated_at)
            for key, city, updated_at, extracted_at in extracts
            if extracted_at == snapshot_time
        }
        for key, versions in history.items():
            if (
                close_missing
                and key not in current_extract
                and versions[-1][2] is None
                and snapshot_time > versions[-1][1]
            ):
                versions[-1][2] = snapshot_time
        for key, (city, updated_at) in current_extract.items():
            valid_from = updated_at if use_timestamp_strategy else snapshot_time
            latest = history.setdefault(key, [])[-1:]
            if latest and latest[0][2]:
                valid_from = max(valid_from, latest[0][2])
            elif latest and (
                valid_from > latest[0][1]
                if use_timestamp_strategy
                else city != latest[0][0]
            ):
                latest[0][2] = valid_from
            elif latest:
                continue
            history[key].append([city, valid_from, None])
    return Counter(
        (key, *version) for key, versions in history.items() for version in versions
    )


@pytest.mark.parametrize("close_missing", [False, True])
@pytest.mark.parametrize(
    "test",
    [TimestampStrategy("updated"), CheckColumnsStrategy(("city",))],
    ids=["by_time", "by_columns"],
)
def test_snapshots_match_row_by_row_simulation(frame, table, test, close_missing):
    rows = generate_random_extracts()
    history_df = (
        Snapshot("id", test, close_missing)
        .catch_up(frame(EXTRACT_COLUMNS, rows + rows[::4]), "taken", table)
        .read()
    )
    assert collect_multiset(history_df, *VERSION_COLUMNS) == simulate_history(
        rows, isinstance(test, TimestampStrategy), close_missing
    )
    assert history_df.select("scd_id").distinct().count() == history_df.count()


@pytest.mark.parametrize("close_missing", [False, True])
def test_backfill_matches_sequential_runs_and_can_resume(frame, table, close_missing):
    rows = generate_random_extracts()
    snapshot = Snapshot("id", TimestampStrategy("updated"), close_missing)
    for source_rows in ([row for row in rows if row[3] < day(50)], rows):
        snapshot.backfill(
            frame(EXTRACT_COLUMNS, source_rows + source_rows[::4]), "taken", table
        )
        assert collect_multiset(table.read(), *VERSION_COLUMNS) == simulate_history(
            source_rows, True, close_missing
        )


@pytest.mark.parametrize(
    "dimension",
    [
        Type0Dimension("id"),
        Type1Dimension("id"),
        Type3Dimension("id", "city"),
        Snapshot("id", CheckColumnsStrategy(), close_missing=True),
    ],
    ids=lambda dimension: type(dimension).__name__,
)
def test_retried_catch_up_matches_uninterrupted_run(spark, frame, warehouse, dimension):
    extracts_df = frame(
        EXTRACT_COLUMNS,
        [row for row in generate_random_extracts() if row[3] <= day(20)],
    )
    baseline_table, retried_table = (
        warehouse.table("main", name) for name in ("unbroken", "broken")
    )
    dimension.catch_up(extracts_df, "taken", baseline_table)
    dimension.catch_up(
        extracts_df.where("taken < '2024-01-15'"), "taken", retried_table
    )
    with pytest.raises(SimulatedCrash), stopping(spark, after=1):
        dimension.catch_up(extracts_df, "taken", retried_table)
    dimension.catch_up(extracts_df, "taken", retried_table)
    dimension.run(extracts_df.limit(1).drop("taken"), retried_table, day(10))
    assert collect_multiset(retried_table.read()) == collect_multiset(
        baseline_table.read()
    )


@pytest.mark.parametrize(
    "rows", [[(1, None, "a")], [(1, 1, "a"), (1, 1, "b")]], ids=["null", "conflict"]
)
def test_extract_with_invalid_composite_keys_is_rejected(frame, table, rows):
    snapshot = Snapshot(["id", "line"], CheckColumnsStrategy())
    schema = "id int, line int, city string"
    snapshot.run(frame(schema, [(1, 1, "a"), (1, 2, "b")]), table, day(1))
    with pytest.raises(InvalidExtractError):
        snapshot.run(frame(schema, rows), table, day(2))
    assert collect_multiset(table.read(), "line", "valid_to") == Counter(
        [(1, None), (2, None)]
    )


def test_snapshot_adds_new_columns_without_rewriting_superseded_versions(frame, table):
    snapshot = Snapshot("id", CheckColumnsStrategy())
    for extract_day, city in enumerate("ab", start=1):
        snapshot.run(frame("id int, city string", [(1, city)]), table, day(extract_day))
    superseded_files = {
        file for file in table.read().inputFiles() if "=superseded" in file
    }
    snapshot.run(frame("id int, city string, tier int", [(1, "b", 7)]), table, day(3))
    assert superseded_files and superseded_files < set(table.read().inputFiles())
    assert collect_multiset(table.read(), "city", "tier", "valid_to") == Counter(
        [("a", None, day(2)), ("b", None, day(3)), ("b", 7, None)]
    )


@pytest.mark.parametrize("period", [None, "month"])
def test_change_history_is_idempotent_and_independent_of_batching(
    frame, warehouse, period
):
    rng = random.Random(7)
    model = ChangeHistory("id", "updated", "taken", period)
    changes = [
        (
            offset // 20 + rng.randrange(3),
            "a",
            day(offset + rng.randrange(-9, 2)),
            day(offset),
        )
        for offset in range(120)
    ]
    single_batch_table = model.run(
        frame(EXTRACT_COLUMNS, changes), warehouse.table("main", "whole")
    )
    for batch in (changes[:70], changes[70:90], changes[70:90], changes[60:]):
        multi_batch_table = model.run(
            frame(EXTRACT_COLUMNS, batch), warehouse.table("main", "pieces")
        )
    assert collect_multiset(multi_batch_table.read()) == collect_multiset(
        single_batch_table.read()
    )


@pytest.mark.parametrize("bad", [(None, "a"), (1, "b")], ids=["null", "conflict"])
def test_backfill_rejects_null_or_conflicting_keys(frame, table, bad):
    rows = [
        (1, "a", day(1), day(10)),
        (1, "a", day(1), day(20)),
        (*bad, day(1), day(20)),
    ]
    with pytest.raises(InvalidExtractError):
        Snapshot("id", TimestampStrategy("updated")).backfill(
            frame(EXTRACT_COLUMNS, rows), "taken", table
        )
    assert not table.exists()


def test_late_changes_are_inserted_in_order_without_rewriting_other_partitions(
    frame, table
):
    model = OutOfOrderChangeHistory("id", "updated", "taken")
    model.run(
        frame(
            EXTRACT_COLUMNS,
            [
                (1, "b", day(2), day(9)),
                (1, "e", day(5), day(9)),
                (1, "g", day(7), day(9)),
            ],
        ),
        table,
    )
    folders_before = table.folders()
    late_changes = [
        (1, "a", day(1), day(8)),
        (1, "c", day(3), day(8)),
        (1, None, day(5), day(6)),
        (1, "z", day(7), day(10)),
    ]
    folders_after = model.run(frame(EXTRACT_COLUMNS, late_changes * 2), table).folders()
    cities = ["a", "b", "c", None, "g"]
    start_times = [day(offset) for offset in (1, 2, 3, 5, 7)]
    assert collect_multiset(table.read(), *VERSION_COLUMNS) == Counter(
        zip([1] * 5, cities, start_times, [*start_times[1:], None], strict=True)
    )
    assert [
        partition.value for partition in folders_before.keys() & folders_after.keys()
    ] == ["2024-01-08"]
    assert (
        model.run(frame(EXTRACT_COLUMNS, late_changes), table).folders()
        == folders_after
    )
