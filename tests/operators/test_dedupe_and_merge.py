from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.operators.dedupe import (
    get_first_per_key,
    get_latest_per_key,
    deduplicate_strict,
)
from martwright.operators.merge import delete_insert, merge_columns, update_rows, upsert
from martwright.operators.schema_change import SchemaDifference, reshape
from tests.support import collect_multiset

COLUMNS = "id int, rank int, note string"


def test_latest_per_key_keeps_entire_row_including_nulls(frame):
    df = frame(
        COLUMNS,
        [
            (1, 1, "old"),
            (1, 2, None),
            (1, None, "undated"),
            (2, None, "only"),
            (None, 1, "a"),
            (None, 2, "b"),
        ],
    )
    assert collect_multiset(get_latest_per_key(df, "id", "rank")) == Counter(
        [(1, 2, None), (2, None, "only"), (None, 2, "b")]
    )


def test_first_per_key_sorts_nulls_last_and_counts_duplicates(frame):
    df = frame(COLUMNS, [(1, None, "a"), (1, 5, None), (1, 5, "z"), (1, 5, "z")])
    assert collect_multiset(
        get_first_per_key(df, "id", ["rank", "note"], count_as="rows")
    ) == Counter([(1, 5, "z", 4)])


def test_deduplicate_strict_removes_exact_duplicates(frame):
    assert collect_multiset(
        deduplicate_strict(frame(COLUMNS, [(1, None, "a")] * 3), "id")
    ) == Counter([(1, None, "a")])


@pytest.mark.parametrize("rows", [[(1, 1, "a"), (1, 1, None)], [(None, 1, "a")]])
def test_deduplicate_strict_rejects_conflicting_or_null_keys(frame, rows):
    with pytest.raises(PySparkException, match="Null or conflicting key"):
        deduplicate_strict(frame(COLUMNS, rows), "id").count()


def test_deduplicate_strict_treats_nulls_in_different_columns_as_conflict(frame):
    with pytest.raises(PySparkException, match="Null or conflicting key"):
        deduplicate_strict(
            frame("id int, a int, b int", [(1, 5, None), (1, None, 5)]), "id"
        ).count()


def test_upsert_does_not_match_null_keys(frame):
    target_df = frame(COLUMNS, [(1, 1, "a"), (2, 1, "b"), (None, 1, "c")])
    source_df = frame(COLUMNS, [(1, 2, None), (None, 2, "d")])
    assert collect_multiset(upsert(target_df, source_df, "id")) == Counter(
        [(1, 2, None), (2, 1, "b"), (None, 1, "c"), (None, 2, "d")]
    )


def test_delete_insert_replaces_all_rows_for_matching_key(frame):
    target_df = frame(COLUMNS, [(1, 1, "a"), (1, 2, "b"), (2, 1, "c")])
    source_df = frame(COLUMNS, [(1, 3, "d")] * 2)
    assert collect_multiset(delete_insert(target_df, source_df, "id")) == Counter(
        [(1, 3, "d"), (1, 3, "d"), (2, 1, "c")]
    )


def test_merge_columns_updates_only_selected_columns_and_allows_nulls(frame):
    target_df = frame(COLUMNS, [(1, None, "a"), (2, 1, "b")])
    source_df = frame(COLUMNS, [(1, 9, None), (3, 9, "c")])
    assert collect_multiset(
        merge_columns(target_df, source_df, "id", ["note"])
    ) == Counter([(1, None, None), (2, 1, "b"), (3, 9, "c")])


def test_update_rows_evaluates_assignments_against_original_values(frame):
    swapped_df = update_rows(
        frame("a int, b int", [(1, 2), (5, 4), (None, 3)]),
        "a < b",
        {"a": F.col("b"), "b": F.col("a")},
    )
    assert collect_multiset(swapped_df) == Counter([(2, 1), (5, 4), (None, 3)])


def test_schema_differences_ignore_order_and_nullability():
    old_schema = StructType.fromDDL("a int NOT NULL, b int, c int")
    assert not SchemaDifference.between(
        old_schema, StructType.fromDDL("c int, b int, a int")
    )
    difference = SchemaDifference.between(
        old_schema, StructType.fromDDL("a int, b string, d int")
    )
    assert str(difference) == "c is missing; d is new; b is string instead of int"


def test_reshape_casts_invalid_values_to_null_only_when_lenient(frame):
    df = frame("a string, extra int", [("x", 1)])
    target_schema = StructType.fromDDL("b int, a int")
    assert collect_multiset(reshape(df, target_schema, lenient=True)) == Counter(
        [(None, None)]
    )
    with pytest.raises(PySparkException):
        reshape(df, target_schema).collect()
