from __future__ import annotations

import random
from collections import Counter
from datetime import datetime
from itertools import pairwise

from martwright.operators.history import (
    HistoryLookup,
    get_current_versions,
    point_in_time_join,
    find_gaps_and_overlaps,
    get_versions_as_of,
    build_history_from_changes,
    get_versions_for_keys,
)
from tests.support import collect_multiset, day, values

HISTORY_COLUMNS = (
    "id int, city string, valid_from timestamp_ntz, valid_to timestamp_ntz"
)
CITY_HISTORY_ROWS = [
    (1, "a", day(1), day(5)),
    (1, None, day(5), day(7)),
    (1, "c", day(9), None),
    (2, "d", day(3), day(4)),
]


def test_history_from_change_feed_matches_sequential_snapshots(frame, small_slices):
    rng = random.Random(1)
    changes = [
        (
            rng.choice([1, 1, rng.randrange(20)]),
            day(step + rng.randrange(-9, 3)),
            day(step),
        )
        for step in range(400)
    ]
    versions_by_key = {}
    for key, changed_at, arrived_at in changes:
        if key not in versions_by_key or changed_at > versions_by_key[key][-1][0]:
            versions_by_key.setdefault(key, []).append((changed_at, arrived_at))
    expected = [
        (key, *version, version[0], next_version[0])
        for key, versions in versions_by_key.items()
        for version, next_version in pairwise([*versions, (None,)])
    ]
    changes_df = frame(
        "id int, changed timestamp_ntz, arrived timestamp_ntz",
        changes + changes[::3] + changes[50:51] * 150,
    )
    assert collect_multiset(
        build_history_from_changes(changes_df, "id", "changed", "arrived")
    ) == Counter(expected)


def test_point_in_time_join_matches_range_join(frame, small_slices):
    rng = random.Random(2)
    hot_key_versions = [
        (7, f"v{step}", day(step), day(step + rng.choice([0.5, 1])))
        for step in range(100)
    ]
    history = [*CITY_HISTORY_ROWS, *hot_key_versions, (None, "keyless", day(0), None)]
    timestamps = [None, *(day(step / 4) for step in range(-4, 420))]
    facts = [(7, rng.choice(timestamps)) for _ in range(300)] + [
        (key, ts) for key in (1, 2, 3, None) for ts in timestamps[:50]
    ]

    def get_city_as_of(key, ts):
        valid_versions = (
            row
            for row in history
            if key and ts and row[0] == key and row[2] <= ts < (row[3] or datetime.max)
        )
        return next(valid_versions, (None, None))[1]

    lookup = HistoryLookup(frame(HISTORY_COLUMNS, history), "id", {"then": "city"})
    joined_df = point_in_time_join(
        frame("id int, at timestamp_ntz", facts), "at", lookup
    )
    assert collect_multiset(joined_df) == Counter(
        (*fact, get_city_as_of(*fact)) for fact in facts
    )


def test_inclusive_end_matches_valid_to_without_duplicating_facts(frame):
    facts_df = frame("id int, at timestamp_ntz", [(2, day(4)), (1, day(5))])
    lookup = HistoryLookup(
        frame(HISTORY_COLUMNS, CITY_HISTORY_ROWS),
        "id",
        {"then": "city"},
        inclusive_end=True,
    )
    assert collect_multiset(
        point_in_time_join(facts_df, "at", lookup), "id", "then"
    ) == Counter([(2, "d"), (1, None)])


def test_boundary_timestamp_resolves_to_newer_version(frame):
    history_df = frame(HISTORY_COLUMNS, CITY_HISTORY_ROWS)
    assert collect_multiset(get_versions_as_of(history_df, day(5))) == Counter(
        [CITY_HISTORY_ROWS[1]]
    )
    assert get_versions_as_of(history_df, day(8)).isEmpty()
    assert collect_multiset(get_current_versions(history_df)) == Counter(
        [CITY_HISTORY_ROWS[2]]
    )


def test_versions_for_keys_are_numbered_chronologically(frame):
    versions_df = get_versions_for_keys(
        frame(HISTORY_COLUMNS, CITY_HISTORY_ROWS),
        frame("id int", [(1,), (1,), (9,)]),
        "id",
    )
    assert values(versions_df.orderBy("version_number").select("city")) == [
        "a",
        None,
        "c",
    ]


def test_detects_gaps_and_overlaps(frame):
    overlapping_rows = [
        (3, "x", day(1), None),
        (3, "y", day(2), None),
        (4, "x", day(1), day(9)),
        (4, "y", day(2), day(3)),
        (4, "z", day(3), None),
    ]
    assert collect_multiset(
        find_gaps_and_overlaps(
            frame(HISTORY_COLUMNS, CITY_HISTORY_ROWS + overlapping_rows), "id"
        )
    ) == Counter(
        [
            (1, "gap", day(7), day(9)),
            (3, "overlap", None, day(2)),
            (4, "overlap", day(9), day(2)),
            (4, "overlap", day(9), day(3)),
        ]
    )
