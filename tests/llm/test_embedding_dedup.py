from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from martwright.llm.embedding_dedup import find_similar_vectors, estimate_num_passes
from martwright.llm.vectors import decode, encode
from tests.llm.corpus import brute_force_components
from tests.support import collect_multiset

COLUMNS = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows) -> Counter:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = brute_force_components(
        ids.tolist(), lambda left, right: adjacency[left, right]
    )
    return Counter(
        (node, adjacency[node].sum(), roots[node], roots[node] == node)
        for node in ids.tolist()
    )


def test_finds_pairs_chains_and_clusters_larger_than_window(frame, as_if_large):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((300, 24))
    near_duplicates = base[:100] + 0.19 * rng.standard_normal((100, 24))
    cluster = base[-1] + 0.13 * rng.standard_normal((150, 24))
    chain = [
        np.cos(angle) * np.eye(24)[0] + np.sin(angle) * np.eye(24)[1]
        for angle in np.arange(12) * 0.15
    ]
    dense = base[-2] + rng.choice(
        [0.001, 0.001, 0.08, 0.2], (150, 1)
    ) * rng.standard_normal((150, 24))
    vectors = rng.permutation(
        [
            *base,
            *near_duplicates,
            *cluster,
            *chain,
            *dense,
            *dense[:9],
            *[cluster[0]] * 200,
        ]
    )
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in enumerate(vectors)
    ]
    assert collect_multiset(
        find_similar_vectors(frame(COLUMNS, rows), window=8, block_rows=64)
    ) == brute_force_dedup(rows)


def test_finds_large_diffuse_cluster_with_default_window(frame, as_if_large):
    rng = np.random.default_rng(2)
    center = rng.standard_normal(64)
    cluster = center / np.linalg.norm(center) + 0.023 * rng.standard_normal((5000, 64))
    vectors = rng.permutation([center, *cluster, *rng.standard_normal((500, 64))])
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    actual = collect_multiset(find_similar_vectors(frame(COLUMNS, rows)))
    expected = brute_force_dedup(rows)
    assert ((actual - expected).total(), (expected - actual).total()) == (0, 0)


def test_classifies_pairs_within_quantization_error_of_threshold(frame):
    rng, rows = np.random.default_rng(1), []
    for pair_id, offset in enumerate([-1e-3, -1e-5, 1e-5, 1e-3] * 10):
        first, orthogonal = np.linalg.qr(rng.standard_normal((24, 2)))[0].T
        angle = np.arccos(0.98) + offset
        second = np.cos(angle) * first + np.sin(angle) * orthogonal
        rows += [
            (2 * pair_id + i, np.float32(vector).tolist(), "a")
            for i, vector in enumerate([first, second])
        ]
    actual = collect_multiset(
        find_similar_vectors(
            frame("vec_id long, embedding array<float>, label string", rows)
        )
    )
    assert (
        actual == brute_force_dedup(rows)
        and sum(n_links for _, n_links, _, _ in actual) == 40
    )


@pytest.mark.parametrize("dimensions", [1, 2, 64, 1000])
def test_quantization_errors_bound_pairwise_angle_error(dimensions):
    vectors = np.random.default_rng(dimensions).standard_cauchy((200, dimensions))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    codes, errors = encode(vectors)
    exact, quantized = (
        np.arccos((matrix @ matrix.T).clip(-1, 1))
        for matrix in (vectors, decode(codes))
    )
    assert (np.abs(exact - quantized) <= errors[:, None] + errors + 1e-6).all()


def test_handles_edge_case_rows(frame):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [infinity, 1.0],
        [-infinity, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
        (23, [-1.0, -1.0], 1),
    ]
    singletons = Counter((row[0], 0, row[0], True) for row in rows)
    rows += [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        (32, [2.0, 2.0], 1),
        (32, [2.0, 2.0], 1),
    ]
    df = frame(COLUMNS, [*rows, (None, [1.0, 1.0], 1)]).selectExpr(
        "*", "1 AS vector", "2 AS node", "3 AS kept"
    )
    assert collect_multiset(find_similar_vectors(df)) == singletons + Counter(
        (node, 2, 30, node == 30) for node in (30, 31, 32)
    )


def test_num_passes_grows_with_vector_count():
    assert [
        estimate_num_passes(count, 0.98, 128, 1e-4) for count in (100, 10**4, 10**9)
    ] == [1, 10, 40]


def test_empty_input_returns_no_rows(frame):
    assert find_similar_vectors(frame(COLUMNS, [])).collect() == []


def test_rejects_window_larger_than_block(frame):
    with pytest.raises(ValueError):
        find_similar_vectors(frame(COLUMNS, []), window=10, block_rows=5)
