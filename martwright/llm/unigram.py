"""A word-level unigram model with add-one smoothing, used as the baseline for language model scores.

Counts are exact and cover every training text. To avoid join skew, the most frequent words are looked up in a
size-bounded broadcast table. All other words are resolved with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.frames import materialized
from martwright.llm.batches import (
    Columns,
    to_list_array,
    map_partitions,
    slices,
    segment_sums,
)
from martwright.llm.documents import select_id_and_text
from martwright.llm.words import WordIndex, Words
from martwright.operators.joins import salted_join

LOOKUP_SCHEMA = (
    "n_words long, n_known long, log_counts double, other_words array<binary>"
)
MAX_BROADCAST_WORD_LENGTH = 32
SLICES_PER_MERGE = 16


class FrequentWords(NamedTuple):
    """Lookup table of frequent word counts. ``counts`` ends with a zero sentinel for words that are not found."""

    index: WordIndex
    counts: np.ndarray


@dataclass(frozen=True)
class UnigramModel:
    """Token counts from the training corpus. A text's tokens are its ASCII-lowercased words plus one end token.

    Scoring has two steps, so that the first can share a pass over the texts with other work:
    call ``look_up_words`` within a task, and then ``scores``.
    """

    frequent: Broadcast[FrequentWords]
    counts: DataFrame
    ends: int
    tokens: int
    distinct: int

    @classmethod
    def count(cls, docs: DataFrame, max_broadcast_words: int = 500_000) -> UnigramModel:
        """Fit the model. ``max_broadcast_words`` caps the broadcast table and affects performance, not scores."""
        texts = select_id_and_text(docs)
        counts = map_partitions(
            texts.select("text"), _partial_counts, "word binary, count long"
        )
        counts = materialized(counts.groupBy("word").agg(F.sum("count").alias("count")))
        n_texts = texts.count()
        n_words, n_distinct = counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        is_frequent = (F.length("word") <= MAX_BROADCAST_WORD_LENGTH) & (
            F.col("count") > _find_count_threshold(counts, max_broadcast_words)
        )
        table = counts.where(is_frequent).toArrow()
        index = WordIndex(table["word"].cast(pa.large_binary()).combine_chunks())
        frequent = FrequentWords(index, np.append(table["count"].to_numpy(), 0))
        frequent_broadcast = docs.sparkSession.sparkContext.broadcast(frequent)
        return cls(
            frequent_broadcast,
            counts,
            n_texts,
            n_words + n_texts,
            n_distinct + (n_texts > 0),
        )

    def scores(self, lookup_results: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` (seen in training), ``train_tokens`` and ``base_score`` per distinct key.

        The score is the sum over all tokens of log10((count + 1) / (training tokens + vocabulary size + 1)).
        """
        words = lookup_results.select(*keys, F.explode("other_words").alias("word"))
        joined = salted_join(words, self.counts, "word", spread_by=keys)
        partial_scores = lookup_results.selectExpr(
            *keys, "1 AS copies", "n_words + 1 AS n_tokens", "n_known", "log_counts"
        )
        partial_scores = partial_scores.union(
            joined.selectExpr(*keys, "0", "0", "1", "log10(count + 1)")
        )
        n_tokens, n_known = (
            F.expr(f"sum({name}) div sum(copies)") for name in ("n_tokens", "n_known")
        )
        log_counts = F.expr("sum(log_counts) / sum(copies)") + math.log10(self.ends + 1)
        return partial_scores.groupBy(*keys).agg(
            n_tokens.alias("n_tokens"),
            (n_known + int(self.ends > 0)).alias("n_known"),
            F.lit(self.tokens).cast("long").alias("train_tokens"),
            (log_counts - n_tokens * math.log10(self.tokens + self.distinct + 1)).alias(
                "base_score"
            ),
        )


def look_up_words(words: Words, frequent: FrequentWords) -> Columns:
    """Return the ``LOOKUP_SCHEMA`` columns for lowercased texts: frequent-word totals and the unmatched words."""
    distinct = words.distinct.dictionary
    indices = words.distinct.indices.to_numpy()
    counts = frequent.counts.take(frequent.index.find(distinct))
    unmatched = np.flatnonzero((counts == 0).take(indices))
    unmatched_offsets = np.searchsorted(unmatched, words.first)
    return (
        np.diff(words.first),
        np.diff(words.first - unmatched_offsets),
        segment_sums(np.log10(counts + 1).take(indices), words.first),
        to_list_array(distinct.take(indices[unmatched]), unmatched_offsets),
    )


def _find_count_threshold(counts: DataFrame, max_words: int) -> int:
    """Return the smallest count exceeded by at most ``max_words`` words.

    The histogram is safe to collect because N tokens have fewer than sqrt(2 N) distinct counts.
    """
    cumulative_words = 0
    for count, n_words in sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        if (cumulative_words := cumulative_words + n_words) > max_words:
            return count
    return 0


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def count_words(texts: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        words = Words(pc.ascii_lower(texts["text"])).distinct
        return words.dictionary, np.bincount(words.indices.to_numpy())

    for slice_counts in batched(
        map(count_words, slices(batches, "text")), SLICES_PER_MERGE
    ):
        words, counts = zip(*slice_counts)
        merged = pa.concat_arrays(words).dictionary_encode()
        yield merged.dictionary, np.bincount(
            merged.indices.to_numpy(), np.concatenate(counts)
        ).astype(np.int64)
