from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martwright.session import settings
from martwright.sources.layout import Layout
from martwright.sources.maintenance import read_lookup
from tests.support import get_query_plan, values

SIXTEEN_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def grid(spark):
    return spark.range(10_000).selectExpr(
        "DATE '2024-01-01' + int(id DIV 100) AS day",
        "concat('c', 100 + id % 100) AS who",
    )


def count_candidate_files(table, column, value) -> int:
    file_ranges = (
        table.read()
        .groupBy(F.input_file_name())
        .agg(F.min(column).alias("low"), F.max(column).alias("high"))
    )
    return file_ranges.where(F.lit(value).between(F.col("low"), F.col("high"))).count()


def test_compound_clustering_enables_file_skipping_on_first_key_only(
    spark, table, grid
):
    with settings(spark, SIXTEEN_PARTITION_SETTINGS):
        table.replace(grid, Layout(cluster_by=("day", "who")))
    assert count_candidate_files(table, "day", "2024-02-10") <= 2
    assert count_candidate_files(table, "who", "c140") == 16


def test_interleaved_clustering_enables_file_skipping_on_either_key(spark, table, grid):
    with settings(spark, SIXTEEN_PARTITION_SETTINGS):
        table.replace(grid, Layout(cluster_by=("day", "who"), interleaved=True))
    assert count_candidate_files(table, "day", "2024-01-10") <= 8
    assert count_candidate_files(table, "who", "c110") <= 9
    assert table.read().exceptAll(grid).isEmpty() and table.read().count() == 10_000


def test_skewed_clustering_key_is_split_across_files(spark, table):
    with settings(spark, SIXTEEN_PARTITION_SETTINGS):
        table.replace(
            spark.range(8_000).selectExpr("if(id < 6000, 0, id) AS key", "id"),
            Layout(cluster_by=("key",)),
        )
    assert (
        max(values(table.read().groupBy(F.input_file_name()).count().select("count")))
        < 1_500
    )


def test_identically_bucketed_tables_join_without_shuffle(spark, warehouse):
    layout = Layout(distribution="key", bucket_by=("id",), buckets=4)
    left_df, right_df = (
        warehouse.table("main", name).replace(spark.range(100), layout).read()
        for name in "ab"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in get_query_plan(left_df.join(right_df, "id"))
        assert left_df.join(right_df, "id").count() == 100
    assert warehouse.schema("main").names() == ["a", "b"]


def test_lookup_is_broadcast_only_within_size_limit(spark, table):
    table.replace(spark.range(100), Layout(distribution="all"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastExchange" in get_query_plan(
            spark.range(9).join(read_lookup(table), "id")
        )
        assert "BroadcastExchange" not in get_query_plan(
            spark.range(9).join(read_lookup(table, limit_bytes=10), "id")
        )


def test_even_distribution_writes_equal_row_counts_per_file(spark, table):
    with settings(spark, SIXTEEN_PARTITION_SETTINGS):
        table.replace(
            spark.range(0, 1_600, numPartitions=1), Layout(distribution="even")
        )
    assert (
        values(table.read().groupBy(F.input_file_name()).count().select("count"))
        == [100] * 16
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"granularity": "decade"},
        {"distribution": "key"},
        {"date_field": "at"},
        {"interleaved": True},
    ],
)
def test_rejects_invalid_layout_options(wrong):
    with pytest.raises(ValueError):
        Layout(**wrong)
