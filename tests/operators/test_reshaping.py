"""Tests for pivots, JSON flattening, date spines, sessionization and DataFrame diffs."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from martwright.operators.calendars import build_date_spine, fill_missing_days
from martwright.operators.compare import summarize_diff, diff_by_key, diff_rows
from martwright.operators.flatten import flatten_json_column
from martwright.operators.pivot import unpivot_counts, pivot_counts, pivot_values
from martwright.operators.privacy import MaskingPolicy, hash_columns, masked_columns
from martwright.operators.sessions import session_progress, sessionize
from martwright.session import settings
from tests.support import collect_multiset, day, get_query_plan, values


def test_pivot_values_applies_fill_to_non_matching_rows(frame):
    df = frame(
        "id int, kind string, amount int",
        [(1, "Gift Card", 6), (1, "cash", 2), (1, None, 4)],
    )
    for fill, expected_mean in [(0, 2), (None, 6)]:
        assert (
            pivot_values(df, "id", "kind", ["Gift Card"], "amount", F.avg, fill=fill)
            .first()
            .gift_card
            == expected_mean
        )
    with pytest.raises(ValueError, match="same column name"):
        pivot_values(df, "id", "kind", ["a b", "A_B"], "amount")


def test_pivot_columns_with_special_characters_round_trip(frame, table):
    kinds = [
        "a.b",
        "c`d",
        "e,f;(g)",
        "it's\\",
        "${spark.app.name}",
        "two\nlines",
        "",
        "é",
    ]
    df = frame(
        "id int, kind string", [(1, kind) for kind in kinds] + [(2, " A.B "), (3, None)]
    )
    stored_df = table.replace(pivot_counts(df, "id", "kind")).read()
    assert stored_df.columns == ["id", *sorted(f"{kind}_count" for kind in kinds)]
    expected = [
        (key, f"{kind}_count", int(key == 1 or kind == "a.b"))
        for key in (1, 2)
        for kind in kinds
    ]
    assert collect_multiset(unpivot_counts(stored_df, "id", "name", "rows")) == Counter(
        expected
    )


def test_too_many_pivot_values_raise_instead_of_truncating(spark):
    with settings(spark, {"spark.sql.pivotMaxValues": "3"}), pytest.raises(
        ValueError, match="more than 3"
    ):
        pivot_counts(
            spark.range(4).selectExpr("id", "string(id) AS kind"), "id", "kind"
        )


def test_flattening_matches_strict_json_parser(frame):
    rng = random.Random(4)
    scalars = [
        "",
        "x",
        "12",
        "-",
        "true",
        "{}",
        "[1]",
        "null",
        'é"\\\n',
        7,
        -(2**63),
        2**63,
        1.0,
        1e3,
        True,
        False,
        None,
    ]

    def generate_value(depth):
        if depth and rng.random() < 0.6:
            return {
                key: generate_value(depth - 1 if key == "b" else rng.random() < 0.1)
                for key in rng.sample(["a", "b", "n", "A"], 3)
            }
        return [generate_value(depth)] if rng.random() < 0.1 else rng.choice(scalars)

    # Generate synthetic JSON documents, then add deliberately corrupted copies of some.
    payloads = [json.dumps(generate_value(3)) for _ in range(600)]
    payloads += [
        payload[: rng.randrange(len(payload))]
        + rng.choice(["", "}", "}}", '"}', ",", "]"])
        for payload in payloads[:300]
    ]
    payloads += [
        payload[:index] + payload[index + 1 :]
        for payload in payloads[:300]
        for index in [rng.randrange(len(payload))]
    ]
    payloads += [
        '{"a":"x"} y',
        '{"a":"x"}{}',
        '{"a":"x"},{"_seal":"1"}]',
        '{"a":"x"},{}',
        '{"a":"x"},"z":1',
        "{'a':'x'}",
        '{"a":"x","z":NaN}',
    ]
    payloads += [
        ' {"a":"x"}\n',
        '{"a":"x","a":"x"}',
        '{"a":"x","z":01}',
        '{"a":"x"},"document":{"a":"y"}',
        None,
    ]

    def parse_expected_values(payload):
        try:
            document = json.loads(payload, parse_constant=int)
        except (TypeError, ValueError):
            document = None
        for path, expected_type in [("a", str), ("n", int), ("ba", str), ("bbn", int)]:
            value = document
            for key in path:
                value = value.get(key) if isinstance(value, dict) else None
            yield (
                value
                if type(value) is expected_type
                and (expected_type is str or -(2**63) <= value < 2**63)
                else None
            )

    keys = ["a", ("n", "bigint"), ("b", ["a", ("b", [("n", "bigint")])])]
    flattened_df = flatten_json_column(
        frame("text string", [(payload,) for payload in payloads]),
        "text",
        keys,
        prefix="p_",
    )
    assert flattened_df.columns == ["text", "p_a", "p_n", "p_b_a", "p_b_b_n"]
    assert [
        row
        for row in flattened_df.collect()
        if row[1:] != tuple(parse_expected_values(row.text))
    ] == []


def test_date_spine_excludes_end_and_is_empty_for_reversed_range(spark):
    months_df = build_date_spine(spark, date(2024, 1, 31), date(2024, 4, 30), "month")
    assert values(months_df) == [
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 3, 31),
    ]
    assert build_date_spine(spark, day(69), day(70), "hour").count() == 24
    assert build_date_spine(spark, date(2024, 2, 1), date(2024, 1, 1)).isEmpty()


def test_missing_days_are_filled_with_zero(frame):
    days = [date(2024, 1, day_of_month) for day_of_month in range(1, 7)]
    daily_df = frame(
        "sold date, shop string, amount int",
        [(days[1], "a", 5), (days[3], "a", 7), (days[4], None, 1)],
    )
    amounts = {"a": [0, 5, 0, 7, 0], None: [0, 0, 0, 0, 1]}
    expected = [
        (days[index], shop, amount)
        for shop in amounts
        for index, amount in enumerate(amounts[shop])
    ]
    assert collect_multiset(
        fill_missing_days(daily_df, "shop", "sold", days[0], days[5])
    ) == Counter(expected)


def test_sessionize_matches_brute_force_at_timeout_boundary(frame):
    rng = random.Random(5)
    timeout = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    event_time, sessions = day(-19725), []
    for _ in range(400):
        gap = rng.choice(
            [
                timedelta(0),
                timeout / 3,
                timeout - epsilon,
                timeout,
                timeout + epsilon,
                timeout * 5,
            ]
        )
        event_time += gap
        if gap > timeout or not sessions:
            sessions.append([])
        sessions[-1].append(event_time)
    events_df = frame(
        "user int, at timestamp_ntz",
        [(1, ts) for session in sessions for ts in session] + [(1, None)],
    )
    expected = [
        (1, session_number, session[0], session[-1], len(session))
        for session_number, session in enumerate(sessions, start=1)
    ]
    assert collect_multiset(
        sessionize(events_df, "user", "at", timeout, {"events": F.lit(True)})
    ) == Counter(expected)


def test_diffs_count_duplicates_and_are_null_safe(frame):
    left_df = frame("x int", [(None,)] * 3 + [(1,)])
    right_df = frame("x int", [(None,), (1,), (2,)])
    assert collect_multiset(diff_rows(left_df, right_df)) == Counter(
        [(None, "a", 2), (2, "b", 1)]
    )
    assert diff_rows(left_df, left_df).isEmpty()
    assert collect_multiset(summarize_diff(left_df, right_df)) == Counter(
        [(True, True, 2, 40), (True, False, 2, 40), (False, True, 1, 20)]
    )
    assert summarize_diff(left_df.limit(0), right_df.limit(0)).isEmpty()


def test_diff_by_key_lists_changed_columns(frame):
    left_df = frame(
        "id int, x int, y string", [(1, None, "a"), (2, 1, "a"), (3, 1, "a")]
    )
    right_df = frame(
        "id int, x int, y string", [(1, None, "a"), (2, None, "A"), (4, None, None)]
    )
    assert collect_multiset(diff_by_key(left_df, right_df, "id")) == Counter(
        [
            (1, "identical", None),
            (2, "changed", "x,y"),
            (3, "only_in_a", None),
            (4, "only_in_b", None),
        ]
    )


def test_hashing_or_masking_unknown_column_raises(frame):
    with pytest.raises(ValueError, match="emial"):
        hash_columns(frame("email string", []), "emial")
    with pytest.raises(ValueError, match="emial"):
        masked_columns("people", ["email"], [MaskingPolicy("people", "emial", str)])


def test_session_progress_matches_brute_force(frame):
    rng = random.Random(9)
    timeout = timedelta(seconds=2)
    events = [
        (
            rng.randrange(8),
            day(1) + timedelta(seconds=rng.randrange(80) / 4),
            rng.choice([None, 1, 2, 3]),
        )
        for _ in range(300)
    ]
    sessions = []
    for user, ts, step in sorted(events, key=lambda event: (*event[:2], event[2] or 0)):
        if not sessions or sessions[-1][0] != user or ts - sessions[-1][2] > timeout:
            sessions.append([user, ts, ts, 0])
        sessions[-1][2:] = ts, sessions[-1][3] + (step == sessions[-1][3] + 1)
    progress_df = session_progress(
        frame("user int, at timestamp_ntz, step int", events),
        "user",
        "at",
        timeout,
        "step",
        3,
    )
    assert collect_multiset(
        progress_df, "user", "started_at", "ended_at", "reached"
    ) == Counter(map(tuple, sessions))


def test_session_progress_shuffles_events_and_blocks_once_each(frame):
    events_df = frame(
        "user int, at timestamp_ntz, step int", [(1, day(1), 1), (2, day(1), 2)]
    )
    assert (
        get_query_plan(
            session_progress(events_df, "user", "at", timedelta(minutes=30), "step", 4)
        ).count(") Exchange")
        == 2
    )


def test_session_progress_handles_nulls_duplicates_ties_and_steps_across_blocks(frame):
    minutes_and_steps = {
        None: [(0, 1), (None, 2)],
        "tied_copies": [(5, 4), (5, 3), (5, None), (5, 2), (5, 1)] * 2,
        "no_steps": [(0, None), (0, None)],
        "across_blocks": [(29, 1), (31, 2), (32, 3), (33, 1), (63, 4)],
        "out_of_order": [(29, 1), (31, 3), (32, 4), (33, 2), (61, 4)],
        "paused": [(0, 1), (31, 2)],
        "timeless": [(None, 1)],
    }
    events = [
        (user, None if minute is None else day(1) + timedelta(minutes=minute), step)
        for user, user_events in minutes_and_steps.items()
        for minute, step in user_events
    ]

    def collect_progress(rows: list[tuple], num_steps: int) -> Counter:
        events_df = frame("user string, at timestamp_ntz, step int", rows)
        return collect_multiset(
            session_progress(
                events_df, "user", "at", timedelta(minutes=30), "step", num_steps
            ),
            "user",
            "reached",
        )

    expected = [
        (None, 1),
        ("tied_copies", 4),
        ("no_steps", 0),
        ("across_blocks", 4),
        ("out_of_order", 2),
    ]
    expected += [("paused", 1), ("paused", 0)]
    for num_steps in (0, 1, 4):
        assert collect_progress(events, num_steps) == Counter(
            (user, min(step_reached, num_steps)) for user, step_reached in expected
        )
    assert not collect_progress([], 4)


@pytest.mark.parametrize("copies", [1, 300])
def test_splitting_skewed_block_preserves_session_progress(frame, small_slices, copies):
    step_by_index = {10: 2, 50: 1, 100: 3, 150: 2, 200: 4, 250: 3}
    timestamps = [day(1) + timedelta(microseconds=offset) for offset in range(300)]
    events = [
        (None, ts, step_by_index.get(index)) for index, ts in enumerate(timestamps)
    ] + [(1, day(1), 1)]
    events_df = frame(
        "user int, at timestamp_ntz, step int",
        events + [(None, timestamps[150], 2)] * copies,
    )
    progress_df = session_progress(
        events_df, "user", "at", timedelta(minutes=30), "step", 4
    )
    assert "_slice" in get_query_plan(progress_df)
    assert collect_multiset(progress_df) == Counter(
        [(None, 1, timestamps[0], timestamps[-1], 3), (1, 1, day(1), day(1), 1)]
    )
