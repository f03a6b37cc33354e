from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections import Counter

import pyarrow.parquet as pq
import pytest

from martwright.llm import queries
from martwright.llm.sharding import (
    Placement,
    assign_shards,
    compute_placements,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import get_query_plan


def assert_contiguous_shards(rows) -> Counter:
    shard_sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    return shard_sizes


def test_query_balances_shards_without_python_udfs(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.document_shards(spark, sample_dir)
    rows = result_df.collect()
    shard_sizes = assert_contiguous_shards(rows)
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert sorted(row[:4] for row in rows) == sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    )
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian", get_query_plan(result_df))


def test_key_maps_to_next_ring_node_when_no_shard_is_full(spark):
    ring = sorted(
        spark.range(32).selectExpr("xxhash64(id div 8, id % 8)", "id div 8").collect()
    )
    keys_df = spark.range(300).selectExpr("id", "xxhash64(id) AS hashed")
    for row in assign_shards(keys_df, "id", 4, virtual_nodes=8, slack=3).collect():
        assert (
            row.shard
            == ring[bisect_right(ring, row.hashed, key=lambda node: node[0]) % 32][1]
        )


def test_overflow_goes_clockwise_past_full_shards():
    assert list(
        compute_placements(loads=[0, 5, 2], owners=[0, 1, 2], capacity=[3, 2, 2])
    ) == [
        Placement(arc=1, first_rank=1, keys=2, shard=1, first_slot=0),
        Placement(arc=2, first_rank=1, keys=2, shard=2, first_slot=0),
        Placement(arc=1, first_rank=3, keys=3, shard=0, first_slot=0),
    ]


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.17), (0.2, 0.13)])
def test_adding_shard_reassigns_few_keys(spark, slack, most_moved):
    before, after = (
        assign_shards(spark.range(9000), "id", num_shards, slack=slack).collect()
        for num_shards in (8, 9)
    )
    assert max(assert_contiguous_shards(after).values()) <= 1000 * (1 + slack)
    assert (
        len({row[:2] for row in before} - {row[:2] for row in after})
        < most_moved * 9000
    )


def test_handles_edge_case_rows(odd_documents):
    rows = assign_shards(odd_documents, "doc_id", 32, virtual_nodes=4).collect()
    assert set(assert_contiguous_shards(rows).values()) == {1}
    assert Counter((row.doc_id, row.text, row.arc) for row in rows) == Counter(
        (*row, "extra") for row in EDGE_CASE_ROWS
    )


def test_hot_key_overflows_to_other_shards(spark, as_if_large, tmp_path):
    sharded_df = assign_shards(
        spark.range(300).selectExpr("if(id % 2 = 0, NULL, id) AS id"),
        "id",
        5,
        virtual_nodes=4,
    )
    write_shards(sharded_df, str(tmp_path / "out"))
    for shard in range(5):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(60))


def test_handles_empty_input(documents):
    assert assign_shards(documents([]), "doc_id", 3).collect() == []
