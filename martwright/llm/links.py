"""Shared helpers for near-duplicate detection: tiled pairwise comparison and connected components."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.graphs import connected_components

EDGE_SCHEMA = "high long, low long"


def with_tiles(df: DataFrame, part: Column, num_paired_parts: Column) -> DataFrame:
    """Replicate the rows of a partitioned group into comparison tiles of at most two parts each.

    Each row is copied to the tiles (``part_a``, ``part_b``) that pair its ``part`` with each of the first
    ``num_paired_parts`` parts. A diagonal tile compares a part with itself and any other tile compares across its two
    parts, so no pair of rows is compared twice.
    """
    paired_parts = F.posexplode(
        F.array_repeat(F.lit(0), num_paired_parts.cast("int"))
    ).alias("_other", "_unused")
    replicated_df = df.select("*", part.cast("int").alias("part"), paired_parts).drop(
        "_unused"
    )
    tile_cols = {
        "part_a": F.least("part", "_other"),
        "part_b": F.greatest("part", "_other"),
    }
    return replicated_df.withColumns(tile_cols).drop("_other")


def build_spanning_edges(
    ids: np.ndarray, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on batches of index pairs into ``ids``, linking each non-root id to its component's minimum id."""
    unique_ids, node_indices = np.unique(ids, return_inverse=True)
    parents = np.arange(len(unique_ids))
    for left, right in pairs:
        left = parents[node_indices[left]]
        right = parents[node_indices[right]]
        while (needs_merge := left != right).any():
            left = left[needs_merge]
            right = right[needs_merge]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := parents[parents]) != parents).any():
                parents = grandparents
            left, right = parents[left], parents[right]
    is_non_root = parents != np.arange(len(unique_ids))
    return unique_ids[is_non_root], unique_ids[parents[is_non_root]]


def with_component_id(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame
) -> DataFrame:
    """Add ``component_id``, the minimum id in each node's connected component. Isolated nodes get their own id."""
    components_df = connected_components(edges_df.distinct()).toDF(
        node_col, "component_id"
    )
    return nodes_df.join(components_df, node_col, "left").withColumn(
        "component_id", F.coalesce("component_id", node_col)
    )
