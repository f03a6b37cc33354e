"""Sharding by consistent hashing with virtual nodes and bounded loads.

A key maps to the first virtual node clockwise from its hash. If that node's shard is full, the key overflows to
the next shard clockwise with spare capacity. All keys in an arc of the ring share a probe sequence, so overflow is
computed from per-arc key counts, regardless of table size. The rows themselves are processed entirely in Spark SQL.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.frames import materialized
from martwright.functions.names import quoted
from martwright.llm.documents import unpack_row, pack_row
from martwright.operators.ordered import with_sequence_number
from martwright.operators.sampling import with_range_index

# Limits the data collected and broadcast: one count and at most three placements per virtual node.
MAX_RING_NODES = 1 << 17


class Placement(NamedTuple):
    """Assignment of an arc's keys, starting at ``first_rank``, to ``keys`` shard slots, starting at ``first_slot``."""

    arc: int
    first_rank: int
    keys: int
    shard: int
    first_slot: int


def assign_shards(
    df: DataFrame,
    key: str,
    num_shards: int,
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both zero-based and contiguous.

    Every row is assigned, including rows with a null key. Rows with duplicate keys overflow like any others, and
    their relative slot order is undefined; otherwise the result depends only on the set of keys.

    Args:
        virtual_nodes: Virtual nodes per shard. Higher values reduce the number of keys that overflow.
        slack: Fraction by which a shard may exceed the mean row count. At 0, counts differ by at most one. Higher
            values move fewer keys when shards or rows are added.
    """
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"The ring takes from 1 to {MAX_RING_NODES} virtual nodes, and the slack cannot be negative."
        )
    positions, owners = _build_hash_ring(df.sparkSession, num_shards, virtual_nodes)
    hashed = df.select(pack_row(df), F.xxhash64(quoted(key)).alias("position"))
    with_arc = with_range_index(
        hashed, "arc", "position", [json.dumps({"position": pos}) for pos in positions]
    )
    with_arc = materialized(with_arc.withColumn("arc", F.col("arc") % len(owners)))

    counts_by_arc = dict(with_arc.groupBy("arc").count().collect())
    loads = [counts_by_arc.get(arc, 0) for arc in range(len(owners))]
    placements = _placements_to_df(
        df.sparkSession,
        list(
            compute_placements(
                loads, owners, compute_shard_capacities(sum(loads), num_shards, slack)
            )
        ),
    )

    ranked = with_sequence_number(with_arc, "arc", "position", "rank")
    with_shard = ranked.join(F.broadcast(placements), "arc").where(
        "rank - first_rank BETWEEN 0 AND keys - 1"
    )
    with_slot = with_shard.withColumn("slot", F.expr("first_slot + rank - first_rank"))
    return with_slot.select(*unpack_row(df, "shard", "slot"))


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write one directory per shard. Multiple tasks write each shard, and its file names sort in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def compute_shard_capacities(keys: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * keys / num_shards)] * num_shards
    return [
        keys // num_shards + (shard < keys % num_shards) for shard in range(num_shards)
    ]


def compute_placements(
    loads: Sequence[int], owners: Sequence[int], capacity: Sequence[int]
) -> Iterator[Placement]:
    """Assign each arc's keys to its own shard first, then move any overflow clockwise one node at a time."""
    shard_sizes = [0] * len(capacity)
    pending = {arc: load for arc, load in enumerate(loads) if load}
    for hop in range(len(owners)):
        for arc, remaining in pending.items():
            shard = owners[(arc + hop) % len(owners)]
            if num_assigned := min(remaining, capacity[shard] - shard_sizes[shard]):
                yield Placement(
                    arc,
                    loads[arc] - remaining + 1,
                    num_assigned,
                    shard,
                    shard_sizes[shard],
                )
                shard_sizes[shard] += num_assigned
                pending[arc] -= num_assigned
        pending = {arc: remaining for arc, remaining in pending.items() if remaining}


def _build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """Return the sorted virtual node positions and their shards. Adding a shard does not move existing nodes."""
    nodes = spark.range(0, num_shards * virtual_nodes, numPartitions=1).selectExpr(
        f"xxhash64(id div {virtual_nodes}, id % {virtual_nodes})",
        f"id div {virtual_nodes}",
    )
    positions, owners = zip(*sorted(nodes.collect()))
    return positions, owners


def _placements_to_df(spark: SparkSession, placements: list[Placement]) -> DataFrame:
    placements_json = json.dumps([placement._asdict() for placement in placements])
    schema = "array<struct<arc: int, first_rank: long, keys: long, shard: int, first_slot: long>>"
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(placements_json), schema))
    )
