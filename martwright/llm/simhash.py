"""Near-duplicate text detection with SimHash.

Fingerprints within Hamming distance ``radius`` match in at least two of ``radius + 2`` bands, so distinct
fingerprints are bucketed once per pair of bands and compared within buckets using bit slicing. No match is missed.
Oversized buckets are compared in tiles of bounded size, and each task emits a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.frames import materialized
from martwright.llm.batches import (
    Columns,
    map_partitions,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)
from martwright.llm.bit_slices import BITS, find_pairs_within_radius
from martwright.llm.documents import select_id_and_text, filter_by_doc_ids
from martwright.llm.links import (
    EDGE_SCHEMA,
    build_spanning_edges,
    with_component_id,
    with_tiles,
)
from martwright.llm.words import Words
from martwright.operators.joins import salted_join

SHINGLE_SEED = 42
MATCHING_BANDS = 2

_TILE_KEYS = ["bucket", "part_a", "part_b"]
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_MAX_BYTE_VALUE = 255


def fingerprint_texts(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's ``doc_id`` and 64-bit ``fingerprint``: the bits set in over half of its XXH64 shingle hashes.

    ASCII letters are lowercased, and repeated shingles count once per occurrence. A text shorter than
    ``shingle_words`` is treated as a single shingle. A text with no words has fingerprint zero.
    """
    return map_slices(
        select_id_and_text(docs),
        partial(_compute_fingerprints, shingle_words),
        "doc_id long, fingerprint long",
    )


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int = 4, part_rows: int = 16_384
) -> DataFrame:
    """Add ``component_id``: the minimum ``doc_id`` connected through fingerprints within Hamming distance ``radius``.

    ``part_rows`` limits how many rows of a bucket a task compares at once. It does not affect the result.
    """
    if not 0 <= radius <= BITS - MATCHING_BANDS:
        raise ValueError(f"The radius must be from 0 to {BITS - MATCHING_BANDS}.")
    fingerprints = materialized(fingerprints.select("doc_id", "fingerprint").distinct())
    nodes = materialized(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )

    keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for mask in _band_masks(radius)
    ]
    bucketed = nodes.withColumn("bucket", F.explode(F.array(*keys)))
    oversized_buckets = materialized(
        bucketed.groupBy("bucket").count().where(F.col("count") > part_rows)
    )
    with_bucket_size = salted_join(
        bucketed, oversized_buckets, "bucket", "left", spread_by="node"
    )
    num_parts = F.ifnull(F.ceil(F.col("count") / part_rows), F.lit(1))
    tiles = with_tiles(
        with_bucket_size, F.pmod(F.xxhash64("node"), num_parts), num_parts
    ).drop("count")
    sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "part"
    )
    edges = map_partitions(
        sorted_tiles,
        lambda batches: map(
            partial(_find_edges, radius), _align_batches_to_tiles(batches)
        ),
        EDGE_SCHEMA,
    )

    components = with_component_id(nodes, "node", edges).drop("node")
    clustered = salted_join(fingerprints, components, "fingerprint", spread_by="doc_id")
    return clustered.select("doc_id", "fingerprint", "component_id")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    Texts with no words are matched like any others, so they form one component. Duplicate rows are returned once.
    """
    return cluster_fingerprints(fingerprint_texts(docs, shingle_words), radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each connected component."""
    return filter_by_doc_ids(
        docs,
        find_near_duplicates(docs, shingle_words, radius).where(
            "doc_id = component_id"
        ),
    )


def _compute_fingerprints(shingle_words: int, texts: pa.RecordBatch) -> Columns:
    words = Words(pc.ascii_lower(texts["text"]))
    word_counts = np.diff(words.first)
    width = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - width + 1, 0)
    shingle_starts = concat_ranges(words.first[:-1], shingle_counts)

    content, offsets = words.spaced
    content, digest = content.tobytes(), xxhash.xxh64_intdigest
    spans = zip(
        offsets[shingle_starts].data,
        (offsets[shingle_starts + np.repeat(width, shingle_counts)] - 1).data,
    )
    hashes = np.fromiter(
        (digest(content[start:stop], SHINGLE_SEED) for start, stop in spans), "<u8"
    )
    majority = 2 * _bit_counts(hashes, shingle_counts) > shingle_counts[:, None]
    return (
        texts["doc_id"],
        np.packbits(majority, axis=1, bitorder="little").view("<i8")[:, 0],
    )


def _bit_counts(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count set bits by position for each segment of hashes. Sums eight positions at once, one per byte (SWAR)."""
    offsets = lengths_to_offsets(lengths)
    starts = np.sort(np.union1d(offsets, np.arange(0, len(hashes), _MAX_BYTE_VALUE)))
    partial_counts = np.zeros((len(starts), 8, 8), np.int64)
    for bit in range(8):
        sums = np.add.reduceat(
            hashes >> np.uint64(bit) & _LOW_BIT_OF_EACH_BYTE, starts[:-1]
        )
        partial_counts[1:, :, bit] = sums.view(np.uint8).reshape(-1, 8)
    return np.diff(
        partial_counts.cumsum(axis=0)[np.searchsorted(starts, offsets)], axis=0
    ).reshape(-1, BITS)


def _band_masks(radius: int) -> list[int]:
    """Return band-pair masks as signed longs. Bands are interleaved so that any few bit planes vary within a bucket."""
    num_bands = radius + MATCHING_BANDS
    bands = [
        sum(1 << bit for bit in range(band, BITS, num_bands))
        for band in range(num_bands)
    ]
    return (
        np.array([sum(pair) for pair in combinations(bands, MATCHING_BANDS)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _tile_indices(rows: pa.RecordBatch) -> np.ndarray:
    key_changes = [np.diff(rows[name].to_numpy()) != 0 for name in _TILE_KEYS]
    return np.concatenate([[0], np.cumsum(np.logical_or.reduce(key_changes))])


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches of complete tiles, buffering each batch's last tile because it may continue in the next batch."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        last_tile_start = run_bounds(_tile_indices(rows))[-2]
        if last_tile_start:
            yield rows.slice(0, last_tile_start)
        buffered = [rows.slice(last_tile_start)]
    yield from buffered


def _find_edges(radius: int, rows: pa.RecordBatch) -> Columns:
    """Find edges by comparing each row with later rows in its tile. Two-part tiles are only compared across parts."""
    tile = _tile_indices(rows)
    part_a = rows["part_a"].to_numpy()
    part_b = rows["part_b"].to_numpy()
    side = 2 * tile + (rows["part"].to_numpy() != part_a)
    starts = np.where(
        part_a == part_b,
        np.arange(1, len(rows) + 1),
        np.searchsorted(side, side, "right"),
    )
    stops = np.searchsorted(tile, tile, "right")
    pairs = find_pairs_within_radius(
        rows["fingerprint"].to_numpy().view(np.uint64), starts, stops, radius
    )
    return build_spanning_edges(rows["node"].to_numpy(), pairs)
