"""Near-duplicate embedding detection using random-hyperplane LSH and sorted-neighbourhood search.

Each pass computes a locality-sensitive hash (LSH) key for every vector and sorts by it, so similar vectors tend to
sort close together. Each vector is compared with a bounded window of its successors, and the verified pairs from all
passes are merged into connected components. A component can be larger than any window, so its edges are then counted
exactly in a tiled pairwise comparison.

Vectors that share a key prefix form a bucket. The window can miss pairs in an oversized bucket, so members that are
still in different components are compared exactly, in tiles, before the edges are counted. Two similar vectors
therefore end up in the same component if they share a bucket in any pass, regardless of its size.

The passes shuffle quantized codes (one byte per dimension) instead of full vectors. Quantization error bounds confirm
or reject most pairs, and each task emits a spanning forest of the confirmed ones. A pair is emitted for verification
against the full vectors only if it is too close to the threshold to decide and would connect two trees of that forest.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.frames import materialized
from martwright.llm.batches import (
    Columns,
    to_list_array,
    map_groups,
    map_partitions,
    slices,
)
from martwright.llm.links import (
    EDGE_SCHEMA,
    build_spanning_edges,
    with_component_id,
    with_tiles,
)
from martwright.llm.vectors import group_by_dimension, decode, encode, to_unit_vectors
from martwright.operators.graphs import connected_components
from martwright.operators.joins import salted_join
from martwright.operators.ordered import with_sequence_number

KEY_BITS = 64
MATMUL_BATCH_ROWS = 256
ROUNDING_MARGIN = 1e-9
# Near a cosine of 1, a rounding error of eps changes the angle by about sqrt(eps).
ANGLE_MARGIN = 1e-6

_BUCKET_KEYS = ["pass", "label", "dimensions", "prefix"]
_VALID_VECTOR_CONDITION = """label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    window: int = 128,
    miss_rate: float = 1e-4,
    block_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``, ``label``) with the same label and cosine similarity >= ``threshold``.

    Returns one row per ``vec_id`` with its number of direct neighbours (``n_links``), the minimum id in its connected
    component (``component_id``), and whether it has that id (``kept``). There are no false positives. Null, zero and
    non-finite vectors are never linked, nor are vectors with a null label or pairs with different dimensions.
    Rows with a null id are dropped, and duplicate ids resolve to the row with the smallest (label, vector).

    Args:
        window: Number of successors in sort order to compare each vector with.
        miss_rate: Acceptable probability that all passes miss a pair at the threshold. Sets the number of passes.
        block_rows: Number of vectors a task compares at once. Affects memory usage but not the result.
    """
    if not 0 < threshold <= 1 or not 0 < window <= block_rows:
        raise ValueError(
            "The threshold must be in (0, 1], and the window in (0, block_rows]."
        )
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector_col = (
        F.col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector")
    )
    vectors_df = embeddings.select(
        F.col("vec_id").cast("long"), "label", vector_col
    ).where("vec_id IS NOT NULL")
    valid_df = (
        vectors_df.where(_VALID_VECTOR_CONDITION)
        .groupBy("vec_id")
        .agg(F.expr("min(struct(label, vector)) AS point"))
    )
    valid_df = materialized(valid_df.select("vec_id", "point.*"))
    nodes_df = valid_df.groupBy("label", "vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    nodes_df = materialized(nodes_df.withColumn("dimensions", F.size("vector")))

    max_group_size = (
        nodes_df.groupBy("label", "dimensions").count().agg(F.max("count")).first()[0]
        or 0
    )
    passes = estimate_num_passes(max_group_size, threshold, window, miss_rate)
    label_type = nodes_df.schema["label"].dataType.simpleString()
    schema = f"node long, label {label_type}, dimensions int, keys array<long>, code binary, error double"
    encoded_df = materialized(
        _map_vectors(nodes_df, partial(_compute_keys_and_codes, passes, seed), schema)
    )
    edges_df = _find_window_edges(nodes_df, encoded_df, threshold, window, block_rows)
    components_df = materialized(
        with_component_id(nodes_df.select("node"), "node", edges_df)
    )
    if max_group_size > window + 1:
        buckets_df = _find_oversized_buckets(
            encoded_df,
            components_df,
            math.floor(_prefix_bits(max_group_size, window)),
            window,
            block_rows,
        )
        components_df = _merge_bucket_components(
            nodes_df, components_df, buckets_df, threshold
        )
    neighbour_counts_df = _count_neighbours(
        nodes_df, components_df, threshold, block_rows
    )

    node_stats_df = nodes_df.join(components_df, "node").join(
        neighbour_counts_df, "node", "left"
    )
    node_stats_df = node_stats_df.selectExpr(
        "label",
        "vector",
        "component_id",
        "copies - 1 + zeroifnull(partners) AS n_links",
    )
    linked_df = salted_join(
        valid_df,
        materialized(node_stats_df.where("n_links > 0")),
        ["label", "vector"],
        "inner",
        "vec_id",
    )
    result_df = vectors_df.select("vec_id").distinct().join(linked_df, "vec_id", "left")
    return result_df.selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id = vec_id, true) AS kept",
    )


def estimate_num_passes(
    num_vectors: int, threshold: float, window: int, miss_rate: float
) -> int:
    """Estimate the passes needed to meet ``miss_rate``, assuming a pass finds the pairs that share an LSH bucket."""
    if num_vectors <= window + 1:
        return 1
    collision_prob = (1 - math.acos(threshold) / math.pi) ** _prefix_bits(
        num_vectors, window
    )
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )


def _prefix_bits(num_vectors: int, window: int) -> float:
    return math.log2(num_vectors / window) + 1


def _find_window_edges(
    nodes_df: DataFrame,
    encoded_df: DataFrame,
    threshold: float,
    window: int,
    block_rows: int,
) -> DataFrame:
    """Find edges within the sliding window. Sorts only the keys, then splits them into blocks overlapping by a window."""
    partition_cols = ["pass", "label", "dimensions"]
    keys_df = encoded_df.select(
        "node", "label", "dimensions", F.posexplode("keys").alias("pass", "key")
    )
    ranked_df = with_sequence_number(keys_df, partition_cols, ["key", "node"], "rank")
    last_block = F.expr(f"(rank - 1) div {block_rows}")
    first_block = F.expr(f"greatest(rank - 1 - {window}, 0) div {block_rows}")
    assignments_df = ranked_df.select(
        "node",
        "pass",
        "rank",
        F.explode(F.sequence(first_block, last_block)).alias("block"),
    )
    blocks_df = assignments_df.join(encoded_df.drop("keys"), "node")
    find_edges = partial(_find_block_edges, threshold, window)
    edges_df = materialized(
        map_groups(
            blocks_df,
            [*partition_cols, "block"],
            find_edges,
            f"{EDGE_SCHEMA}, proven boolean",
        )
    )
    edges_df = edges_df.groupBy("high", "low").agg(F.bool_or("proven").alias("proven"))
    return (
        edges_df.where("proven")
        .drop("proven")
        .union(
            _verify_candidate_pairs(edges_df.where("NOT proven"), nodes_df, threshold)
        )
    )


def _verify_candidate_pairs(
    pairs: DataFrame, nodes_df: DataFrame, threshold: float
) -> DataFrame:
    """Filter pairs by exact similarity. There are no hot keys: a node has at most ``2 * window`` candidates per pass."""
    pairs = materialized(pairs.select("high", "low"))
    pairs = pairs.join(nodes_df.selectExpr("node AS high", "vector"), "high")
    pairs = pairs.join(nodes_df.selectExpr("node AS low", "vector AS other"), "low")
    return _map_vectors(pairs, partial(_filter_similar_pairs, threshold), EDGE_SCHEMA)


def _find_oversized_buckets(
    encoded_df: DataFrame,
    components_df: DataFrame,
    prefix_bits: int,
    window: int,
    block_rows: int,
) -> DataFrame:
    """Return the nodes of each bucket that has more than ``window`` nodes and more than one component.

    A bucket's largest component is marked as its core. Core nodes are already connected by the window passes, so
    they only need to be compared with the non-core nodes.
    """
    keys_df = encoded_df.join(components_df, "node").select(
        "*", F.posexplode("keys").alias("pass", "key")
    )
    keys_df = keys_df.withColumn(
        "prefix", F.shiftrightunsigned("key", KEY_BITS - prefix_bits)
    )
    keys_df = keys_df.select(*_BUCKET_KEYS, "node", "component_id")
    sizes_df = (
        keys_df.groupBy(*_BUCKET_KEYS, "component_id")
        .count()
        .groupBy(*_BUCKET_KEYS)
        .agg(
            F.expr("sum(count) AS members"),
            F.expr("max(struct(count, component_id)) AS core"),
        )
    )
    oversized_df = sizes_df.where(
        f"members > {window} AND members > core.count"
    ).selectExpr(
        *_BUCKET_KEYS,
        "core.component_id AS core_id",
        f"ceil(core.count / {block_rows}) AS core_parts",
        f"ceil((members - core.count) / {block_rows}) AS outer_parts",
    )
    members_df = salted_join(
        keys_df, materialized(oversized_df), _BUCKET_KEYS, spread_by="node"
    )
    return members_df.withColumn("in_core", F.expr("component_id = core_id"))


def _merge_bucket_components(
    nodes_df: DataFrame,
    components_df: DataFrame,
    buckets_df: DataFrame,
    threshold: float,
) -> DataFrame:
    """Merge components that have similar vectors in the same bucket, and return the updated assignments."""
    tile_keys = [*_BUCKET_KEYS, "part_a", "part_b"]
    tiles_df = _build_tiles_excluding_core_pairs(
        buckets_df.join(nodes_df.select("node", "vector"), "node")
    )
    tiles_df = tiles_df.select(*tile_keys, "part", "component_id", "vector")
    edges_df = map_groups(
        tiles_df, tile_keys, partial(_find_tile_edges, threshold), EDGE_SCHEMA
    )
    id_mapping_df = connected_components(edges_df.distinct()).toDF(
        "component_id", "united_id"
    )
    remapped_df = salted_join(
        components_df, id_mapping_df, "component_id", "left", spread_by="node"
    )
    return materialized(
        remapped_df.selectExpr(
            "node", "coalesce(united_id, component_id) AS component_id"
        )
    )


def _build_tiles_excluding_core_pairs(members_df: DataFrame) -> DataFrame:
    """Build tiles that cover each pair in a group exactly once, skipping pairs where both members are in the core."""
    part_expr = "if(in_core, outer_parts + pmod(xxhash64(node), core_parts), pmod(xxhash64(node), outer_parts))"
    return with_tiles(
        members_df,
        F.expr(part_expr),
        F.expr("outer_parts + if(in_core, 0, core_parts)"),
    )


def _count_neighbours(
    nodes_df: DataFrame, components_df: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """For each distinct vector, count the similar rows in its component, excluding its exact duplicates.

    Vectors within half the threshold angle of the component's root vector form its core. They are all similar to
    each other, so they are counted without pairwise comparison, which keeps the cost of a tight cluster linear.
    """
    roots_df = (
        components_df.where("node != component_id")
        .select(F.col("component_id").alias("node"))
        .distinct()
    )
    centres_df = nodes_df.join(roots_df, "node").selectExpr(
        "node AS component_id", "vector AS centre"
    )
    members_df = salted_join(
        components_df, materialized(centres_df), "component_id", spread_by="node"
    ).join(nodes_df, "node")
    vector_type = nodes_df.schema["vector"].dataType.simpleString()
    schema = f"node long, component_id long, copies long, vector {vector_type}, in_core boolean"
    members_df = members_df.select("node", "component_id", "copies", "vector", "centre")
    members_df = materialized(
        _map_vectors(members_df, partial(_mark_core, threshold), schema)
    )
    sizes_df = members_df.groupBy("component_id").agg(
        F.expr("sum(if(in_core, copies, 0)) AS core_copies"),
        F.expr(f"ceil(count_if(in_core) / {block_rows}) AS core_parts"),
        F.expr(f"ceil(count_if(NOT in_core) / {block_rows}) AS outer_parts"),
    )
    members_df = salted_join(members_df, sizes_df, "component_id", spread_by="node")

    tiles_df = _build_tiles_excluding_core_pairs(members_df)
    tile_counts_df = map_groups(
        tiles_df,
        ["component_id", "part_a", "part_b"],
        partial(_count_tile_neighbours, threshold),
        "node long, partners long",
    )
    core_counts_df = members_df.where("in_core").selectExpr(
        "node", "core_copies - copies"
    )
    return (
        tile_counts_df.union(core_counts_df)
        .groupBy("node")
        .agg(F.sum("partners").alias("partners"))
    )


def _map_vectors(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of rows with the same ``vector`` dimension, producing the columns of ``schema``."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(group)
            for batch in slices(batches, "vector")
            for group in group_by_dimension(batch, "vector")
        )

    return map_partitions(rows, process_partition, schema)


def _compute_keys_and_codes(passes: int, seed: int, rows: pa.RecordBatch) -> Columns:
    vectors = to_unit_vectors(rows["vector"])
    keys = np.empty((len(rows), passes), np.int64)
    for pass_idx in range(passes):
        hyperplanes = np.random.default_rng([seed, pass_idx]).standard_normal(
            (vectors.shape[1], KEY_BITS)
        )
        keys[:, pass_idx] = np.packbits(vectors @ hyperplanes > 0, axis=1).view(">i8")[
            :, 0
        ]
    keys = to_list_array(keys.ravel(), np.arange(len(rows) + 1) * passes)
    return rows["node"], rows["label"], rows["dimensions"], keys, *encode(vectors)


def _mark_core(threshold: float, rows: pa.RecordBatch) -> Columns:
    cosines = np.vecdot(
        to_unit_vectors(rows["vector"]), to_unit_vectors(rows["centre"])
    )
    return (
        *rows.columns[:4],
        cosines >= math.cos(math.acos(threshold) / 2) + ROUNDING_MARGIN,
    )


def _filter_similar_pairs(threshold: float, pairs: pa.RecordBatch) -> Columns:
    is_similar = (
        np.vecdot(to_unit_vectors(pairs["vector"]), to_unit_vectors(pairs["other"]))
        >= threshold
    )
    return pairs["high"].filter(is_similar), pairs["low"].filter(is_similar)


def _find_block_edges(threshold: float, window: int, block: pa.RecordBatch) -> Columns:
    """Return a spanning forest of the pairs confirmed by quantized codes, plus borderline pairs between its trees."""
    block = block.sort_by("rank")
    max_angle = math.acos(threshold)
    nodes = block["node"].to_numpy()
    errors = block["error"].to_numpy() + ANGLE_MARGIN
    min_cosine = math.cos(min(max_angle + 2 * errors.max(), math.pi))
    left, right, angles = map(
        np.concatenate,
        zip(*_find_window_pairs(decode(block["code"]), min_cosine, window)),
    )
    error_bounds = errors[left] + errors[right]
    is_confirmed = angles + error_bounds <= max_angle
    high, low = build_spanning_edges(nodes, [(left[is_confirmed], right[is_confirmed])])

    roots = nodes.copy()
    sort_order = np.argsort(nodes)
    roots[sort_order[np.searchsorted(nodes, high, sorter=sort_order)]] = low
    is_candidate = (angles - error_bounds <= max_angle) & (roots[left] != roots[right])
    candidate_low, candidate_high = np.sort(
        [nodes[left[is_candidate]], nodes[right[is_candidate]]], axis=0
    )
    return (
        np.append(high, candidate_high),
        np.append(low, candidate_low),
        np.repeat([True, False], [len(low), len(candidate_low)]),
    )


def _find_window_pairs(
    vectors: np.ndarray, min_cosine: float, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the indices and angles of pairs within a window whose cosine similarity is at least ``min_cosine``."""
    for start in range(0, len(vectors), MATMUL_BATCH_ROWS):
        stop = start + MATMUL_BATCH_ROWS
        cosines = vectors[start:stop] @ vectors[start : stop + window].T
        left, right = np.nonzero(cosines >= min_cosine)
        in_window = (left < right) & (right <= left + window)
        left, right = left[in_window], right[in_window]
        yield left + start, right + start, np.arccos(cosines[left, right].clip(-1, 1))


def _iter_tile_matches(
    threshold: float, tile: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each batch of ``part_a`` indices with all ``part_b`` indices and their pairwise similarity mask."""
    vectors = to_unit_vectors(tile["vector"])
    part_ids = tile["part"].to_numpy()
    part_a = tile["part_a"][0].as_py()
    part_b = tile["part_b"][0].as_py()
    indices_a = np.flatnonzero(part_ids == part_a)
    indices_b = np.flatnonzero(part_ids == part_b)
    transposed_b = vectors[indices_b].T
    for start in range(0, len(indices_a), MATMUL_BATCH_ROWS):
        batch_indices = indices_a[start : start + MATMUL_BATCH_ROWS]
        is_similar = vectors[batch_indices] @ transposed_b >= threshold
        if part_a == part_b:
            is_similar &= batch_indices[:, None] < indices_b
        yield batch_indices, indices_b, is_similar


def _find_tile_edges(threshold: float, tile: pa.RecordBatch) -> Columns:
    """Return a spanning forest over the components connected by the tile's similar pairs."""
    component_ids = tile["component_id"].to_numpy()

    def iter_cross_component_pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for indices_a, indices_b, is_similar in _iter_tile_matches(threshold, tile):
            left, right = np.nonzero(
                is_similar
                & (component_ids[indices_a, None] != component_ids[indices_b])
            )
            yield indices_a[left], indices_b[right]

    return build_spanning_edges(component_ids, iter_cross_component_pairs())


def _count_tile_neighbours(threshold: float, tile: pa.RecordBatch) -> Columns:
    copies = tile["copies"].to_numpy()
    neighbour_counts = np.zeros(len(tile), np.int64)
    for indices_a, indices_b, is_similar in _iter_tile_matches(threshold, tile):
        neighbour_counts[indices_a] += is_similar @ copies[indices_b]
        neighbour_counts[indices_b] += copies[indices_a] @ is_similar
    return tile["node"], neighbour_counts
