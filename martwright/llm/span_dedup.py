"""Deduplicate passages using sliding windows of sentences and words.

Every span of consecutive sentences is hashed, and the hashes are joined across the corpus to find the first
document containing each span. A word is removed if any span covering it has occurred before.

A long passage may start and end anywhere, so every fixed-size word window is also a span. Consecutive windows are
joined in groups (stretches), and individually only where different stretches share an anchor, such as at the ends of
a duplicate passage. The result is equivalent to joining every window. These joins use only hashes; each text is
shuffled twice, first to join its candidate anchors and then its duplicate hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.frames import materialized, union_all
from martwright.functions.names import quoted
from martwright.llm.batches import (
    Columns,
    to_binary_array,
    to_list_array,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from martwright.llm.documents import select_id_and_text, unpack_row
from martwright.llm.passages import WordWindows
from martwright.llm.sentences import sentence_bounds
from martwright.llm.words import LINE_FEED, Words
from martwright.operators.joins import salted_join

# With a trillion spans, the probability of any hash collision is below 1e-5.
DIGEST_BYTES = 12

_DIGEST_SCHEMA = "doc_id long, digest binary"
_CLEANED_SCHEMA = "text string, n_sentences long, n_removed_sentences long, removed_spans array<struct<start long, end long>>"


@dataclass(frozen=True)
class SpanRule:
    """Minimum lengths for a repeated span to count as a duplicate rather than a chance match.

    A span qualifies with ``sentences`` sentences totalling ``min_words`` words, fewer sentences totalling
    ``long_words`` words, or ``passage_words`` words regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30
    passage_words: int = 51

    def __post_init__(self):
        if min(self.sentences, self.min_words, self.long_words, self.passage_words) < 1:
            raise ValueError("A span needs at least one sentence and one word.")


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove every span of sentences or words that satisfies ``rule`` and occurred earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Spans are compared word by
    word, ignoring whitespace differences. Returns every row with its ``text`` cleaned, ``n_sentences``,
    ``n_removed_sentences`` (fully removed only), and ``removed_spans`` as character ranges in the original text.

    A text without duplicates is unchanged, even if null; a fully duplicated text becomes empty. Duplicate rows get
    the same result and are not deduplicated against each other. A row with a null id is only deduplicated internally.
    """
    return _deduplicate_spans(docs, rule).select(
        *unpack_row(docs, "n_sentences", "n_removed_sentences", "removed_spans")
    )


def drop_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Like ``remove_repeated_spans``, but keep the input columns and drop fully duplicated documents.

    If an ``n_chars`` column exists, it is recomputed for rows whose text changed.
    """
    cleaned = _deduplicate_spans(docs, rule).where(
        "n_removed_sentences = 0 OR n_removed_sentences < n_sentences"
    )
    if "n_chars" in docs.columns:
        length = F.length("row.text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.size("removed_spans") > 0, length).otherwise(
            F.col("row.n_chars")
        )
        cleaned = cleaned.withColumn("row", F.col("row").withField("n_chars", n_chars))
    return cleaned.select(*unpack_row(docs))


def _find_duplicate_digests(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return each document's span digests that also occur under a smaller id, plus its candidate window anchors.

    Later occurrences of a stretch are removed entirely, so only first occurrences need their windows compared, and
    only if another document has the first occurrence of a different stretch with the same anchor.
    """
    texts = select_id_and_text(docs)
    digests = materialized(
        map_slices(
            texts, partial(_distinct_digests, rule), f"{_DIGEST_SCHEMA}, anchor long"
        )
    )
    stretches = materialized(
        _filter_shared_keys(digests.where("anchor IS NOT NULL"), "anchor").drop(
            "first_id"
        )
    )
    first_occurrences = materialized(
        stretches.groupBy("anchor", "digest").agg(F.min("doc_id").alias("doc_id"))
    )
    candidate_anchors = materialized(
        _filter_shared_keys(first_occurrences, "anchor")
        .groupBy("doc_id")
        .agg(F.collect_set("anchor").alias("disputed"))
    )
    windows = materialized(
        map_slices(
            texts.join(candidate_anchors, "doc_id"),
            partial(_hash_candidate_windows, rule),
            _DIGEST_SCHEMA,
        )
    )

    spans = union_all(
        df.select("doc_id", "digest")
        for df in (digests.where("anchor IS NULL"), stretches, windows)
    )
    duplicates = _filter_shared_keys(spans, "digest").where("doc_id > first_id")
    duplicate_digests = duplicates.groupBy("doc_id").agg(
        F.collect_set("digest").alias("lost")
    )
    return materialized(duplicate_digests.join(candidate_anchors, "doc_id", "left"))


def _filter_shared_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs in multiple documents, adding the smallest document id as ``first_id``."""
    id_ranges = rows.groupBy(key).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    shared_keys = materialized(id_ranges.where("first_id < last_id").drop("last_id"))
    return salted_join(rows, shared_keys, key, spread_by="doc_id")


def _deduplicate_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return each document as a ``row`` struct with deduplicated text, plus sentence counts and removed spans."""
    other_columns = F.struct(
        *(quoted(name) for name in docs.columns if name.lower() != "text")
    )
    rows = docs.select(
        "doc_id", F.col("text").cast("string").alias("text"), other_columns.alias("row")
    )
    rows = rows.join(_find_duplicate_digests(docs, rule), "doc_id", "left").drop(
        "doc_id"
    )
    cleaned = map_slices(
        rows,
        partial(_deduplicate_batch, rule),
        StructType([rows.schema["row"], *StructType.fromDDL(_CLEANED_SCHEMA)]),
    )
    return cleaned.withColumn(
        "row", F.col("row").withField("text", F.col("text"))
    ).drop("text")


class _SentenceSpans:
    """Sentence spans for a batch of texts, in reading order, as half-open word ranges from ``starts`` to ``stops``.

    Only the shortest qualifying spans starting or ending at each sentence are included. This is sufficient because
    any longer span is covered by the minimal spans it contains.
    """

    def __init__(self, texts: pa.Array, rule: SpanRule):
        self.words = Words(texts)
        self.bounds = bounds = sentence_bounds(self.words)
        self.first = np.searchsorted(bounds, self.words.first)
        text_idx = np.repeat(np.arange(len(texts)), np.diff(self.first))
        sentence_idx = np.arange(len(text_idx))
        thresholds = np.array([[rule.min_words], [rule.long_words]])

        min_words_bound, long_words_bound = np.searchsorted(
            bounds, bounds[:-1] + thresholds
        )
        stop = np.minimum(
            np.maximum(sentence_idx + rule.sentences, min_words_bound), long_words_bound
        )
        min_words_bound, long_words_bound = (
            np.searchsorted(bounds, bounds[1:] - thresholds, "right") - 1
        )
        start = np.maximum(
            np.minimum(sentence_idx + 1 - rule.sentences, min_words_bound),
            long_words_bound,
        )
        forward = (sentence_idx * len(bounds) + stop)[stop <= self.first[text_idx + 1]]
        backward = (start * len(bounds) + sentence_idx + 1)[
            start >= self.first[text_idx]
        ]
        starts, stops = np.divmod(np.sort(np.union1d(forward, backward)), len(bounds))
        self.starts = bounds[starts]
        self.stops = bounds[stops]


def _hash_spans(
    words: Words, starts: np.ndarray, stops: np.ndarray
) -> list[list[bytes]]:
    """Return the span digests for each text. Spans must be word ranges in reading order."""
    content, offsets = words.spaced
    content, byte_ranges = content.tobytes(), zip(
        offsets[starts].tolist(), offsets[stops].tolist()
    )
    digests = [
        xxhash.xxh3_128_digest(content[start:stop])[:DIGEST_BYTES]
        for start, stop in byte_ranges
    ]
    span_offsets = np.searchsorted(starts, words.first).tolist()
    return [digests[start:stop] for start, stop in zip(span_offsets, span_offsets[1:])]


def _deduplicate_digests_per_text(
    texts: pa.RecordBatch, digests: list[list[bytes]]
) -> tuple[np.ndarray, list[bytes]]:
    distinct = [dict.fromkeys(text_digests) for text_digests in digests]
    return np.repeat(
        texts["doc_id"].to_numpy(), [len(text_digests) for text_digests in distinct]
    ), list(chain.from_iterable(distinct))


def _distinct_digests(rule: SpanRule, texts: pa.RecordBatch) -> Columns:
    """Return each text's distinct digests: sentence spans (with a null anchor), followed by window stretches."""
    spans = _SentenceSpans(texts["text"], rule)
    span_doc_ids, span_digests = _deduplicate_digests_per_text(
        texts, _hash_spans(spans.words, spans.starts, spans.stops)
    )
    starts, stops, anchors = WordWindows(spans.words, rule.passage_words).stretches()
    stretch_digests = _hash_spans(spans.words, starts, stops)
    anchor_by_digest = dict(zip(chain.from_iterable(stretch_digests), anchors.tolist()))
    doc_ids, digests = _deduplicate_digests_per_text(texts, stretch_digests)
    return (
        np.append(span_doc_ids, doc_ids),
        span_digests + digests,
        [None] * len(span_doc_ids) + list(map(anchor_by_digest.get, digests)),
    )


def _hash_candidate_windows(rule: SpanRule, texts: pa.RecordBatch) -> Columns:
    words = Words(texts["text"])
    windows = WordWindows(words, rule.passage_words)
    return _deduplicate_digests_per_text(
        texts,
        _hash_spans(words, *windows.chosen(windows.anchored_at(texts["disputed"]))),
    )


def _deduplicate_batch(rule: SpanRule, rows: pa.RecordBatch) -> Columns:
    spans = _SentenceSpans(rows["text"].fill_null(""), rule)
    duplicate_digests = rows["lost"].to_pylist()
    words = spans.words
    windows = WordWindows(spans.words, rule.passage_words)
    candidates = windows.chosen(
        windows.anchored_at(rows["disputed"]) | windows.recurring()
    )
    word_ranges = (spans.starts, spans.stops), windows.stretches()[:2], candidates
    is_removed = np.logical_or.reduce(
        [
            _mark_repeated_words(words, starts, stops, duplicate_digests)
            for starts, stops in word_ranges
        ]
    )

    text, removed_spans = _remove_byte_ranges(
        words, *_removed_byte_ranges(words, is_removed)
    )
    text = pc.if_else(rows["text"].is_valid(), text, None)
    is_sentence_removed = segment_sums(is_removed, spans.bounds) == np.diff(
        spans.bounds
    )
    return (
        rows["row"],
        text,
        np.diff(spans.first),
        segment_sums(is_sentence_removed, spans.first),
        removed_spans,
    )


def _mark_repeated_words(
    words: Words,
    starts: np.ndarray,
    stops: np.ndarray,
    duplicate_digests: list[list[bytes] | None],
) -> np.ndarray:
    """Return a mask of the words in spans that are in ``duplicate_digests`` or occur earlier in the same text."""
    is_repeated = []
    for text_digests, known_duplicates in zip(
        _hash_spans(words, starts, stops), duplicate_digests
    ):
        seen = set(known_duplicates or ())
        for digest in text_digests:
            is_repeated.append(digest in seen)
            seen.add(digest)
    is_repeated = np.array(is_repeated, bool)
    start_counts, stop_counts = (
        np.bincount(bounds[is_repeated], minlength=len(words.starts) + 1)
        for bounds in (starts, stops)
    )
    return np.cumsum(start_counts - stop_counts)[:-1] > 0


def _removed_byte_ranges(
    words: Words, is_removed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte range of each run of removed words, including the whitespace on one side.

    Trailing whitespace is removed, unless it ends the text or holds the only line break between the adjacent words.
    """
    is_text_start = np.isin(np.arange(len(is_removed) + 1), words.first)
    is_boundary = np.diff(is_removed, prepend=False, append=False) | is_text_start
    starts, ends = [], []
    for first, last in zip(
        np.flatnonzero(is_removed & is_boundary[:-1]),
        np.flatnonzero(is_removed & is_boundary[1:]),
    ):
        start, end = words.starts[first], words.ends[last]
        next_text_idx = np.searchsorted(words.text_starts, start, "right")
        prev_end = (
            words.text_starts[next_text_idx - 1]
            if is_text_start[first]
            else words.ends[first - 1]
        )
        next_start = (
            words.text_starts[next_text_idx] - 1
            if is_text_start[last + 1]
            else words.starts[last + 1]
        )
        if is_text_start[first]:
            start, end = prev_end, next_start
        elif (
            is_text_start[last + 1]
            or LINE_FEED in words.raw[end:next_start]
            and LINE_FEED not in words.raw[prev_end:start]
        ):
            start = prev_end
        else:
            end = next_start
        starts.append(start)
        ends.append(end)
    return np.array(starts, np.int64), np.array(ends, np.int64)


def _remove_byte_ranges(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return the texts with the byte ranges removed, and each text's removed ranges as character offsets."""
    range_offsets = np.searchsorted(starts, words.text_starts)
    keep_mask = np.ones(len(words.raw), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    keep_mask[words.text_starts[1:] - 1] = False
    lengths = (
        np.diff(words.text_starts) - 1 - segment_sums(ends - starts, range_offsets)
    )
    texts = to_binary_array(words.raw[keep_mask], lengths_to_offsets(lengths)).view(
        pa.large_string()
    )

    continuation_offsets = np.flatnonzero(words.raw & 0xC0 == 0x80)
    text_starts = np.repeat(words.text_starts[:-1], np.diff(range_offsets))
    text_starts, starts, ends = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in (text_starts, starts, ends)
    )
    return texts, to_list_array(
        pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        ),
        range_offsets,
    )
