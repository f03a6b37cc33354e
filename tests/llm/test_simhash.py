from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from martwright.llm import queries
from martwright.llm.bit_slices import find_pairs_within_radius
from martwright.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    cluster_fingerprints,
)
from martwright.session import settings
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, brute_force_components, generate_text
from tests.support import collect_multiset, values


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_clusters(fingerprints: dict[int, int]) -> dict[int, int]:
    return brute_force_components(
        list(fingerprints),
        lambda left, right: (fingerprints[left] ^ fingerprints[right]).bit_count() <= 4,
    )


def generate_clustered_fingerprints(
    rng: random.Random, num_clusters: int, cluster_size: int, max_bit_flips: int
) -> list[int]:
    return [
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips)))
        for centre in [rng.getrandbits(64) for _ in range(num_clusters)]
        for _ in range(cluster_size)
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 30])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    rng = random.Random(radius)
    fingerprints = generate_clustered_fingerprints(rng, 3, 70, 5)
    starts, stops = np.sort(
        [[rng.randint(0, 210), rng.randint(0, 210)] for _ in fingerprints]
    ).T
    pairs = [
        pair
        for batch in find_pairs_within_radius(
            np.array(fingerprints, np.uint64), starts, stops, radius
        )
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == [
        (left, right)
        for left in range(210)
        for right in range(starts[left], stops[left])
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= radius
    ]


def test_clustering_matches_brute_force_with_oversized_buckets(
    spark, frame, as_if_large
):
    rng = random.Random(0)
    fingerprints = [
        *generate_clustered_fingerprints(rng, 60, 3, 4),
        *generate_clustered_fingerprints(rng, 1, 250, 9),
        *[7] * 200,
    ]
    fingerprints = dict(enumerate(rng.sample(fingerprints, len(fingerprints))))
    fingerprints_df = frame(
        "doc_id long, fingerprint long",
        [
            (doc_id, value - (value >> 63 << 64))
            for doc_id, value in fingerprints.items()
        ],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        components = (
            cluster_fingerprints(fingerprints_df, part_rows=20)
            .select("doc_id", "component_id")
            .collect()
        )
    assert sorted(map(tuple, components)) == sorted(
        brute_force_clusters(fingerprints).items()
    )


def test_query_handles_edge_case_rows(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in EDGE_CASE_DOCUMENTS
    }
    assert collect_multiset(queries.near_duplicates(spark, str(tmp_path))) == Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", min_id, doc_id == min_id)
        for doc_id, min_id in brute_force_clusters(fingerprints).items()
    )


def test_drops_near_duplicate_document(documents):
    text = generate_text(1, 300)
    rows = [(5, text), (3, "Well " + text), (4, generate_text(2, 300))]
    assert sorted(values(drop_near_duplicates(documents(rows)))) == [3, 4]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_text(documents, rows):
    assert set(collect_multiset(find_near_duplicates(documents(rows)))) == {
        (doc_id, 0, 1) for doc_id, _ in rows
    }
