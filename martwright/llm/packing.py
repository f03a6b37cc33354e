"""Pack documents into training sequences in order, choosing cut points by dynamic programming.

Documents are range-partitioned by id and the ranges are packed in parallel. Within a range the tokens are concatenated
into one stream, and the cut points minimise total padding plus a penalty for each cut inside a document.
"""

from __future__ import annotations

import json
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import (
    Columns,
    to_binary_array,
    map_partitions,
    lengths_to_offsets,
    concat_ranges,
    runs,
    slices,
)
from martwright.llm.documents import select_id_and_text
from martwright.llm.sentences import sentence_bounds
from martwright.llm.subwords import (
    ID_TYPE,
    WordTokenizer,
    broadcast_file,
    word_tokenizer,
)
from martwright.llm.words import Words
from martwright.operators.sampling import with_range_index

MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 16
SEQUENCES_PER_RANGE = 1 << 40


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Penalties are measured in padding tokens.

    Attributes:
        length: Maximum number of tokens in a sequence.
        end_id: EOS token id appended to each document.
        sentence_penalty: Cost of a cut between two sentences of a document.
        forced_penalty: Cost of a cut inside a sentence. Only sentences longer than this, or ``length``, can be cut.
        range_bytes: Target bytes of text per range. The number of ranges is capped at ``MAX_RANGES``.
        run_tokens: Approximate number of tokens a task packs in one run. Each run's last sequence is left underfilled.
    """

    length: int = 2048
    end_id: int = 1
    sentence_penalty: int = 16
    forced_penalty: int = 64
    range_bytes: int = 8 << 20
    run_tokens: int = 4 << 20

    def __post_init__(self):
        if self.length < 1 or not 0 <= self.sentence_penalty <= self.forced_penalty:
            raise ValueError(
                "The length must be positive, and the penalties must rise from zero."
            )


class _TokenizedDocs(NamedTuple):
    """Consecutive tokenized documents. ``steps`` holds the distances between candidate cut points."""

    doc_ids: np.ndarray
    doc_lengths: np.ndarray
    ids: np.ndarray
    steps: np.ndarray
    penalties: np.ndarray


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per piece of a document in a sequence.

    A piece has ``doc_id``, its ``start`` in the document, its ``length``, its ``ids`` as little-endian unsigned
    32-bit integers, ``doc_tokens``, ``sequence_id`` and its ``offset`` in the sequence. Sequence ids increase with
    document ids but are not consecutive. The result does not depend on input partitioning. A null or empty text
    produces only the EOS token, and duplicate rows are packed once.
    """
    texts_df = select_id_and_text(docs)
    partitioned_df = with_range_index(
        texts_df, "range", "doc_id", _sample_range_bounds(texts_df, packing.range_bytes)
    ).repartition("range")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    return map_partitions(
        sorted_df,
        partial(
            _pack_partition, broadcast_file(docs.sparkSession, tokenizer_path), packing
        ),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def build_padded_sequences(
    pieces: DataFrame, length: int = PackingConfig.length, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per sequence: padded ``ids``, ``n_tokens``, and each piece's doc id and offset."""
    pad_bytes = F.lit(np.array([pad_id], ID_TYPE).tobytes())
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padded_ids = F.rpad(
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)),
        length * 4,
        pad_bytes,
    )
    return sequences_df.withColumn("ids", padded_ids).selectExpr(
        "sequence_id",
        "ids",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], length: int
) -> list[int]:
    """Return the cut points that minimise padding plus penalties, including the first and last positions.

    A sequence from ``i`` to ``j`` needs ``length - positions[j] + positions[i]`` padding tokens, so the best feasible
    ``i`` minimises ``cost + position``. A monotonic queue tracks this sliding-window minimum in linear total time.
    Ties go to the latest position. Adjacent positions must be at most ``length`` apart.
    """
    queue = deque([(positions[0], positions[0], 0)])
    predecessors = [0] * len(positions)
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - length:
            queue.popleft()
        min_value, _, predecessors[index] = queue[0]
        value = min_value + length + penalties[index]
        while queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _sample_range_bounds(texts_df: DataFrame, range_bytes: int) -> list[str]:
    """Compute range boundaries as quantiles of a bounded, deterministic sample: the ids with the smallest hashes."""
    total_bytes = texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    num_ranges = min(MAX_RANGES, math.ceil(total_bytes / range_bytes))
    if num_ranges < 2:
        return []
    sample_df = (
        texts_df.select("doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(SAMPLES_PER_RANGE * num_ranges)
    )
    doc_ids = np.sort(sample_df.toArrow()["doc_id"].to_numpy())
    return [
        json.dumps({"doc_id": start})
        for start in np.unique(
            doc_ids[np.arange(1, num_ranges) * len(doc_ids) // num_ranges]
        ).tolist()
    ]


def _pack_partition(
    definition: Broadcast[bytes],
    packing: PackingConfig,
    batches: Iterator[pa.RecordBatch],
):
    tokenizer = word_tokenizer(definition.value)
    for range_id, range_slices in groupby(_slices_by_range(batches), key=itemgetter(0)):
        next_sequence_id = range_id * SEQUENCES_PER_RANGE
        for run in _group_into_runs(
            (_tokenize(texts, tokenizer, packing) for _, texts in range_slices),
            packing.run_tokens,
        ):
            cuts = np.array(
                find_optimal_cuts(
                    lengths_to_offsets(run.steps).tolist(),
                    [0, *run.penalties.tolist()],
                    packing.length,
                )
            )
            yield _split_into_pieces(run, cuts, next_sequence_id)
            next_sequence_id += len(cuts) - 1


def _slices_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield deduplicated slices with their range id. The input must be sorted so that duplicate rows are adjacent."""
    last_row = None
    for batch in slices(batches, "text"):
        doc_ids = batch["doc_id"].to_numpy()
        texts = batch["text"]
        keep_mask = np.diff(doc_ids, prepend=doc_ids[0]) != 0
        for index in np.flatnonzero(~keep_mask).tolist():
            keep_mask[index] = (doc_ids[index], texts[index]) != (
                (doc_ids[index - 1], texts[index - 1]) if index else last_row
            )
        last_row = (doc_ids[-1], texts[-1])
        batch = batch.filter(keep_mask)
        range_ids = batch["range"].to_numpy()
        for start, stop in runs(range_ids):
            yield int(range_ids[start]), batch.slice(start, stop - start)


def _tokenize(
    texts: pa.RecordBatch, tokenizer: WordTokenizer, packing: PackingConfig
) -> _TokenizedDocs:
    words = Words(texts["text"])
    token_ids, word_offsets = tokenizer.ids(words.distinct)
    doc_lengths = np.diff(word_offsets[words.first]) + 1
    doc_bounds = lengths_to_offsets(doc_lengths)

    sentence_starts = sentence_bounds(words)[:-1]
    preceding_eos_counts = np.searchsorted(words.first, sentence_starts, "right") - 1
    boundary_cuts = np.sort(
        np.union1d(doc_bounds, word_offsets[sentence_starts] + preceding_eos_counts)
    )
    spacing = max(1, min(packing.forced_penalty, packing.length))
    forced_counts = (np.diff(boundary_cuts) - 1) // spacing
    forced_cuts = (
        np.repeat(boundary_cuts[:-1], forced_counts)
        + concat_ranges(np.ones_like(forced_counts), forced_counts) * spacing
    )

    positions = np.sort(np.concatenate([boundary_cuts, forced_cuts]))
    penalties = np.full(len(positions), packing.sentence_penalty)
    penalties[np.searchsorted(positions, forced_cuts)] = packing.forced_penalty
    penalties[np.searchsorted(positions, doc_bounds)] = 0
    token_ids = np.insert(token_ids, word_offsets[words.first[1:]], packing.end_id)
    return _TokenizedDocs(
        texts["doc_id"].to_numpy(),
        doc_lengths,
        token_ids,
        np.diff(positions),
        penalties[1:],
    )


def _group_into_runs(
    tokenized_batches: Iterator[_TokenizedDocs], run_tokens: int
) -> Iterator[_TokenizedDocs]:
    """Rebatch documents into runs, ending each at the first document that brings its total to at least ``run_tokens``."""
    buffer = []
    for batch in tokenized_batches:
        buffer.append(batch)
        while sum(len(buffered.ids) for buffered in buffer) >= run_tokens:
            combined = _concat_tokens(buffer)
            num_docs = np.searchsorted(np.cumsum(combined.doc_lengths), run_tokens) + 1
            num_tokens = combined.doc_lengths[:num_docs].sum()
            num_steps = np.searchsorted(np.cumsum(combined.steps), num_tokens) + 1
            head, tail = zip(
                *map(
                    np.split,
                    combined,
                    ([num_docs], [num_docs], [num_tokens], [num_steps], [num_steps]),
                )
            )
            yield _TokenizedDocs(*head)
            buffer = [_TokenizedDocs(*tail)]
    if any(len(buffered.ids) for buffered in buffer):
        yield _concat_tokens(buffer)


def _concat_tokens(tokenized_batches: list[_TokenizedDocs]) -> _TokenizedDocs:
    return _TokenizedDocs(*map(np.concatenate, zip(*tokenized_batches)))


def _split_into_pieces(
    run: _TokenizedDocs, cuts: np.ndarray, first_sequence_id: int
) -> Columns:
    doc_bounds = lengths_to_offsets(run.doc_lengths)
    piece_bounds = np.sort(np.union1d(cuts, doc_bounds))
    starts = piece_bounds[:-1]
    doc_indices, sequence_indices = (
        np.searchsorted(bounds, starts, "right") - 1 for bounds in (doc_bounds, cuts)
    )
    return (
        run.doc_ids[doc_indices],
        starts - doc_bounds[doc_indices],
        np.diff(piece_bounds),
        to_binary_array(run.ids, piece_bounds),
        run.doc_lengths[doc_indices],
        first_sequence_id + sequence_indices,
        starts - cuts[sequence_indices],
    )
