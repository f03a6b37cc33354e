"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries and each distinct chunk gets an id. A document's ordered list of chunk
ids is its manifest (the ``recipe`` column). Ids are verified against the chunk bytes, so equal manifests imply equal
texts even when hashes collide. Chunk bytes are shuffled once, after map-side deduplication; later stages shuffle only
the manifests, which are about 1% of the size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.frames import materialized
from martwright.llm.batches import (
    HASH_MULTIPLIER,
    Columns,
    to_binary_array,
    unpack_binary_array,
    map_slices,
    sliding_byte_windows,
)
from martwright.llm.documents import select_id_and_text, filter_by_doc_ids
from martwright.operators.joins import salted_join

# Matches any run of whitespace except a single space, which is already normalised.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
WINDOW_BYTES = 8


def find_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = 1024,
    digest: Callable[[str], Column] = F.xxhash64,
) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of whitespace to a single space.

    Returns each document's ``doc_id``, the minimum id in its group as ``keep_id``, the ``group_size``, whether it is
    ``kept``, the ``text_sha256`` of its normalised text, and ``n_chunks``. Null and empty texts form one group.
    Duplicate rows count as one document.

    Args:
        chunk_bytes: Target chunk size. Affects performance but not which documents are grouped.
        digest: Hashes a chunk to a long. A weak hash only increases the number of collisions to resolve.
    """
    normalised_df = select_id_and_text(docs).withColumn(
        "text", F.regexp_replace("text", WHITESPACE_PATTERN, " ")
    )
    chunks_df = map_slices(
        normalised_df,
        partial(_chunk_texts, chunk_bytes),
        "doc_id long, sha256 binary, position int, chunk binary",
    ).withColumn("digest", digest("chunk"))
    manifests_df = materialized(
        _build_chunk_manifests(
            chunks_df, materialized(_find_hash_collisions(chunks_df))
        )
    )
    groups_df = manifests_df.groupBy("recipe").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    result_df = salted_join(
        manifests_df,
        materialized(groups_df.where("group_size > 1")),
        "recipe",
        "left",
        "doc_id",
    )
    return result_df.selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
        "lower(hex(sha256)) AS text_sha256",
        "size(recipe) AS n_chunks",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, keeping the one with the minimum id in each group."""
    return filter_by_doc_ids(docs, find_exact_duplicates(docs).where("kept"))


def find_chunk_starts(
    content: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> list[list[int]]:
    """Return the start offsets in ``content`` of each text's chunks. An empty text has one empty chunk.

    A chunk ends where the hash of the preceding bytes falls below a threshold, so an edit moves only nearby boundaries.
    Chunks are at most four times the target size and, except for a text's last chunk, at least a quarter of it.
    """
    min_size = max(chunk_bytes // 4, WINDOW_BYTES)
    max_size = max(4 * chunk_bytes, WINDOW_BYTES)
    candidates = iter(
        np.flatnonzero(
            sliding_byte_windows(content) * HASH_MULTIPLIER
            <= np.uint64((2**64 - 1) // chunk_bytes)
        ).tolist()
    )
    starts_by_text, candidate = [], 0
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        chunk_starts = [start]
        while end - chunk_starts[-1] > min_size:
            while candidate < chunk_starts[-1] + min_size:
                candidate = next(candidates, len(content))
            if (boundary := min(candidate, chunk_starts[-1] + max_size)) >= end:
                break
            chunk_starts.append(boundary)
        starts_by_text.append(chunk_starts)
    return starts_by_text


def _chunk_texts(chunk_bytes: int, texts: pa.RecordBatch) -> Columns:
    content, offsets = unpack_binary_array(texts["text"])
    starts_by_text = find_chunk_starts(content, offsets, chunk_bytes)
    text_indices = np.repeat(
        np.arange(len(starts_by_text)),
        [len(chunk_starts) for chunk_starts in starts_by_text],
    )
    bounds = np.array(
        [
            *(start for chunk_starts in starts_by_text for start in chunk_starts),
            len(content),
        ]
    )
    sha256 = pa.array(
        [
            hashlib.sha256(content[start:end]).digest()
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    return (
        texts["doc_id"].take(text_indices),
        sha256.take(text_indices),
        bounds[:-1] - offsets[text_indices],
        to_binary_array(content, bounds),
    )


def _find_hash_collisions(chunks_df: DataFrame) -> DataFrame:
    """Assign a ``variant`` index to distinct chunks that share a digest. These are very rare with a good hash."""
    collisions_df = (
        chunks_df.groupBy("digest")
        .agg(F.collect_set("chunk").alias("contents"))
        .where("size(contents) > 1")
    )
    return collisions_df.select(
        "digest", F.posexplode(F.sort_array("contents")).alias("variant", "chunk")
    )


def _build_chunk_manifests(chunks_df: DataFrame, collisions_df: DataFrame) -> DataFrame:
    """Build each document's ordered list of chunk ids, where an id is a (``digest``, ``variant``) pair."""
    resolved_df = chunks_df.join(collisions_df, ["digest", "chunk"], "left")
    entry = F.struct("position", "digest", F.zeroifnull("variant").alias("variant"))
    return resolved_df.groupBy("doc_id", "sha256").agg(
        F.sort_array(F.collect_set(entry)).alias("recipe")
    )
