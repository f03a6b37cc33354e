"""Resolve hierarchies and connected components of any depth in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates the query plan and tolerates executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.frames import IterativeMaterializer, materialized
from martwright.operators.joins import salted_join


def find_ancestors(nodes: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Build a closure table pairing each ``node`` with itself and every ``ancestor``, with the minimum ``steps``.

    ``is_root`` is true if the ancestor has no parent. Traversal stops at an unknown parent, and
    each member of a cycle is listed once. The search depth doubles with every iteration.
    """
    known_nodes = nodes.selectExpr(
        f"{key} AS ancestor", f"{parent_key} IS NULL AS is_root"
    )
    self_paths = known_nodes.selectExpr(
        "ancestor AS node", "ancestor", "is_root", "0L AS steps"
    )
    parent_edges = nodes.selectExpr(
        f"{key} AS node", f"{parent_key} AS ancestor", "1L AS steps"
    ).where("node != ancestor")
    materializer = IterativeMaterializer(nodes.sparkSession)
    paths = materializer.next(
        self_paths.unionByName(parent_edges.join(known_nodes, "ancestor"))
    )
    depth = 1
    while (
        not (frontier := paths.where(F.col("steps") == depth))
        .where("NOT is_root")
        .isEmpty()
    ):
        next_paths = frontier.selectExpr("node", "ancestor AS via").join(
            paths.withColumnRenamed("node", "via"), "via"
        )
        extended = paths.unionByName(
            next_paths.selectExpr(
                "node", "ancestor", "is_root", f"steps + {depth} AS steps"
            )
        )
        paths = materializer.next(
            extended.groupBy("node", "ancestor", "is_root").agg(
                F.min("steps").alias("steps")
            )
        )
        depth *= 2
    return paths


def find_connected_groups(
    memberships: DataFrame, member_key: str, link_key: str
) -> DataFrame:
    """Group members that share a link key, directly or transitively. Null link keys create no edges.

    Returns one row per member, with the group's smallest member as ``group_id`` and the ``group_size``.
    Members that share a link key are connected to the smallest of them rather than pairwise, so the
    edge count is linear rather than quadratic, even when millions of members share a key.
    """
    memberships = materialized(memberships.select(member_key, link_key).distinct())
    linked = memberships.where(F.isnotnull(link_key))
    min_members = linked.groupBy(link_key).agg(F.min(member_key).alias("low"))
    edges = (
        salted_join(linked, min_members, link_key)
        .selectExpr(f"{member_key} AS high", "low")
        .where("high != low")
        .distinct()
    )
    non_roots = connected_components(edges).selectExpr(
        f"high AS {member_key}", "low AS group_id"
    )

    group_sizes = non_roots.groupBy("group_id").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    roots = group_sizes.withColumn(member_key, F.col("group_id"))
    grouped = salted_join(
        non_roots, group_sizes, "group_id", spread_by=member_key
    ).unionByName(roots)
    all_members = (
        memberships.select(member_key).distinct().join(grouped, member_key, "left")
    )
    return all_members.selectExpr(
        member_key,
        f"coalesce(group_id, {member_key}) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges ``(high, low)``, with ``high > low``, to one edge from each node to its component's minimum.

    Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), using aggregates and joins instead of adjacency lists.
    """
    materializer = IterativeMaterializer(edges.sparkSession)
    edges = materializer.next(edges)
    while not _is_star_forest(edges):
        edges = materializer.next(_small_star(_large_star(edges), like=edges))
    return edges


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbour, if it has one."""
    joined = salted_join(
        edges,
        _min_neighbour(edges).toDF("low", "least"),
        "low",
        "left",
        spread_by="high",
    )
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame, like: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest neighbour."""
    joined = salted_join(
        edges, _min_neighbour(edges), "high", spread_by="low", like=like
    )
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``high`` node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    violations = (
        endpoints.groupBy("node")
        .agg(F.expr("any(points_down) AND count(*) > 1 AS tangled"))
        .where("tangled")
    )
    return violations.isEmpty()
