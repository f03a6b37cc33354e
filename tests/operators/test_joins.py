from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from martwright.operators.joins import (
    salted_join,
    left_join_children,
    null_aware_anti_join,
    null_safe_join,
    semi_join,
    anti_join,
    prepare_for_skew_join,
)
from martwright.session import settings
from tests.support import collect_multiset, get_query_plan, values

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_semi_and_anti_joins_ignore_null_and_duplicate_right_keys(frame):
    left_df = frame("id int", [(1,), (1,), (2,), (None,)])
    right_df = frame("id int", [(1,), (1,), (None,)])
    assert values(semi_join(left_df, right_df, "id")) == [1, 1]
    assert Counter(values(anti_join(left_df, right_df, "id"))) == Counter([2, None])


@pytest.mark.parametrize("listed", [[], [1], [1, None], [None]])
def test_null_aware_anti_join_matches_sql_not_in(spark, frame, listed):
    left_df = frame("id int", [(1,), (2,), (2,), (None,)])
    right_df = frame("id int", [(value,) for value in listed])
    expected_df = spark.sql(
        "SELECT * FROM {rows} WHERE id NOT IN (SELECT id FROM {other})",
        rows=left_df,
        other=right_df,
    )
    assert collect_multiset(
        null_aware_anti_join(left_df, right_df, "id")
    ) == collect_multiset(expected_df)


def test_null_safe_join_matches_null_keys(frame):
    joined_df = null_safe_join(
        frame("id int", [(None,), (1,)]),
        frame("id int, name string", [(None, "none")]),
        "id",
        "left",
    )
    assert collect_multiset(joined_df) == Counter([(None, "none"), (1, None)])


def test_aqe_splits_skewed_partition_when_joining_distinct_keys(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "if(id < 50000, 0, id) AS key", "md5(string(id)) AS note"
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST | low_skew_thresholds):
        distinct_keys_df = spark.range(59_990).selectExpr("abs(id) AS key").distinct()
        unmatched_df = skewed_df.join(
            prepare_for_skew_join(distinct_keys_df, "key"), "key", "left_anti"
        )
        assert len(unmatched_df.collect()) == 10
        assert "skew=true" in get_query_plan(unmatched_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_with_int_and_bigint_keys(
    spark, frame, small_slices, how
):
    keys = [1] * 150 + [None] * 100 + [7] * 100 + list(range(2, 6))
    left_df = frame("id int, line int", zip(keys, range(len(keys)), strict=True))
    right_df = frame(
        "id bigint, name string",
        [(1, "hot"), (1, "hot again"), (2, "cold"), (2**40, "far"), (None, "none")],
    )
    with settings(spark, NO_BROADCAST):
        joined_df = salted_join(left_df, right_df, "id", how, spread_by="line")
        assert "_salt" in get_query_plan(joined_df)
        assert collect_multiset(joined_df) == collect_multiset(
            left_df.join(right_df, "id", how)
        )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, small_slices):
    duplicates_df = spark.range(0, 3_000, numPartitions=30).selectExpr(
        "id DIV 3000 AS id"
    )
    with settings(spark, NO_BROADCAST):
        partition_counts_df = (
            salted_join(duplicates_df, spark.range(5), "id")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert max(values(partition_counts_df.select("count"))) < 2_000


def test_salted_join_skips_salting_for_broadcast_join(spark, small_slices):
    assert "_salt" not in get_query_plan(
        salted_join(
            spark.range(900).selectExpr("id DIV 900 AS id"), spark.range(5), "id"
        )
    )


def test_left_join_children_distributes_hot_key_across_partitions(
    spark, frame, small_slices
):
    parents_df = frame(
        "id int, name string",
        [(1, "hot"), (1, "hot again"), (2, "cold"), (3, "childless"), (None, "none")],
    )
    children_df = frame(
        "id int, line int",
        [(1, line) for line in range(300)] + [(2, 0)] + [(None, 0)] * 100,
    )
    with settings(spark, NO_BROADCAST):
        joined_df = left_join_children(parents_df, children_df, "id", spread_by="line")
        assert collect_multiset(joined_df) == collect_multiset(
            parents_df.join(children_df, "id", "left")
        )
        assert (
            joined_df.withColumn("task", F.spark_partition_id())
            .where("id = 1")
            .select("task")
            .distinct()
            .count()
            > 1
        )


@pytest.mark.parametrize("copied_parent", [1, 2, 3])
def test_left_join_children_handles_hot_keys_on_both_sides(
    spark, frame, small_slices, copied_parent
):
    parents_df = frame("id int", [(1,), (2,), (3,)] + [(copied_parent,)] * 60)
    children_df = frame(
        "id int, line int", [(1, line) for line in range(60)] + [(2, 0)]
    )
    with settings(spark, NO_BROADCAST):
        assert collect_multiset(
            left_join_children(parents_df, children_df, "id")
        ) == collect_multiset(parents_df.join(children_df, "id", "left"))


def test_left_join_children_keeps_parent_when_estimated_hot_key_has_no_children(
    spark, frame, small_slices
):
    parents_df = frame("id int", [(1,), (2,)])
    children_df = frame("id int, line int", [(2, 0)])
    with settings(spark, NO_BROADCAST):
        joined_df = left_join_children(
            parents_df, children_df, "id", children_like=frame("id int", [(1,)] * 200)
        )
        assert collect_multiset(joined_df) == Counter([(1, None), (2, 0)])
