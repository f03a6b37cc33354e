from __future__ import annotations

import random
from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martwright.operators.hot_keys import HotKeys
from martwright.operators.ordered import (
    RunningAggregate,
    FrameExtent,
    with_running_aggregates,
    with_sequence_number,
)
from martwright.operators.sampling import with_range_index
from martwright.session import settings
from tests.support import collect_multiset, day, get_query_plan

COLUMNS = "key bigint, at timestamp_ntz, amount bigint"


def generate_skewed_rows(shape: str) -> list[tuple]:
    rng = random.Random(shape)
    timestamps = [None, *(day(i / 7) for i in range(400))]
    rows = [
        (rng.randrange(60), rng.choice(timestamps), rng.choice([None, -3, 5, 40]))
        for _ in range(300)
    ]
    hot_key_rows = {
        "even": [],
        "hot_key": [
            (7, rng.choice(timestamps), rng.choice([None, 1, 2])) for _ in range(200)
        ],
        "hot_null_key": [
            (None, rng.choice(timestamps), None if index < 150 else 1)
            for index in range(200)
        ],
        "copies": [(7, day(20), 2)] * 200,
        "slices_without_values": [
            (99, ts, 1 if index in (0, 300) else None)
            for index, ts in enumerate(timestamps)
        ],
    }
    return rows + hot_key_rows[shape]


def position(ts):
    return ts is not None, ts or day(0)


SKEW_CASES = pytest.mark.parametrize(
    "shape", ["even", "hot_key", "hot_null_key", "copies", "slices_without_values"]
)


@SKEW_CASES
def test_running_totals_match_brute_force(spark, frame, small_slices, shape):
    rows = generate_skewed_rows(shape)

    def sum_amounts(key, upper_bound):
        amounts = [
            amount
            for row_key, ts, amount in rows
            if row_key == key and position(ts) <= upper_bound and amount is not None
        ]
        return sum(amounts) if amounts else None

    aggregates = {
        "so_far": RunningAggregate.sum("amount", FrameExtent.THROUGH),
        "overall": RunningAggregate.sum("amount", FrameExtent.WHOLE),
    }
    expected = [
        (
            key,
            ts,
            amount,
            sum_amounts(key, position(ts)),
            sum_amounts(key, position(day(999))),
        )
        for key, ts, amount in rows
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_multiset(
            with_running_aggregates(frame(COLUMNS, rows), "key", "at", aggregates)
        ) == Counter(expected)


@SKEW_CASES
def test_sequence_numbers_match_brute_force(frame, small_slices, shape):
    rows = generate_skewed_rows(shape)
    key_counts = Counter()
    expected = Counter()
    for key, ts, _ in sorted(rows, key=lambda row: position(row[1])):
        key_counts[key] += 1
        expected[key, ts, key_counts[key]] += 1
    numbered_df = with_sequence_number(frame(COLUMNS, rows), "key", "at", "number")
    assert numbered_df.columns == ["key", "at", "amount", "number"]
    assert collect_multiset(numbered_df.drop("amount")) == expected


def test_hot_key_is_split_into_small_slices(spark, small_slices):
    df = spark.range(30_000).selectExpr(
        "if(id < 10000, 0, id) AS key", "string(hash(id)) AS at"
    )
    hot_keys = HotKeys.find(df, "key", "at")
    slice_sizes_df = (
        with_range_index(df, "slice", ["key", "at"], hot_keys.cuts, hot_keys.is_hot)
        .groupBy("key", "slice")
        .count()
    )
    assert len(hot_keys.cuts_by_hash) == 1
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2_500


@pytest.mark.parametrize("cut_count", [0, 1, 2, 7, 8, 21])
def test_range_index_matches_bisect_right(spark, cut_count):
    boundaries = random.Random(cut_count).choices(range(30), k=cut_count)
    indexed_df = with_range_index(
        spark.range(-1, 31),
        "position",
        "id",
        [f'{{"id": {boundary}}}' for boundary in boundaries],
    )
    assert dict(indexed_df.collect()) == {
        value: bisect_right(sorted(boundaries), value) for value in range(-1, 31)
    }


def test_query_plan_has_no_join_without_hot_keys(frame, small_slices):
    assert "Join" not in get_query_plan(
        with_sequence_number(
            frame(COLUMNS, generate_skewed_rows("even")), "key", "at", "number"
        )
    )
