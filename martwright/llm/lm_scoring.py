"""Train the attention model on a full corpus and score documents with it.

The texts are tokenized once. Training is one epoch of local SGD: documents are hash-partitioned into shards of bounded
size, a task trains on each shard starting from the current weights, and Spark averages the weight deltas. Each round
uses several times as many shards as all previous rounds combined, so the number of rounds is logarithmic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.frames import materialized
from martwright.llm.attention import AttentionModel
from martwright.llm.batches import (
    Columns,
    to_binary_array,
    unpack_binary_array,
    to_list_array,
    map_groups,
    map_partitions,
    map_slices,
    slices,
)
from martwright.llm.documents import with_text_hash
from martwright.llm.subwords import WordTokenizer, broadcast_file, word_tokenizer
from martwright.llm.unigram import (
    LOOKUP_SCHEMA,
    FrequentWords,
    UnigramModel,
    look_up_words,
)
from martwright.llm.words import Words

DOCUMENT_KEYS = ["doc_id", "text_hash"]
SHARD_GROWTH = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters. The defaults suit filtering a full corpus on CPUs.

    Attributes:
        width, context: Embedding dimension, and context window length in subwords.
        stride: Number of tokens scored per window. The remaining tokens overlap the previous window.
        shard_tokens: Approximate number of tokens a task trains on before its weight deltas are averaged.
        first_batch, first_rate: Batch size in tokens and learning rate for the first shard, which trains from scratch.
        batch, rate: Batch size in tokens and learning rate for all later shards.
    """

    width: int = 16
    context: int = 16
    stride: int = 12
    shard_tokens: int = 1 << 21
    first_batch: int = 1024
    first_rate: float = 0.2
    batch: int = 8192
    rate: float = 0.1
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.context:
            raise ValueError("The stride must be from 1 to the length of the context.")


@dataclass(frozen=True)
class TokenizedCorpus:
    """Documents with ``doc_id``, ``text_hash``, ``n_subwords`` and binary ``ids``. The highest token id is EOS."""

    rows: DataFrame
    vocabulary: int

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(self.vocabulary - 1)

    def where(self, condition: Column) -> TokenizedCorpus:
        return replace(self, rows=self.rows.where(condition))


def score_documents(
    docs: DataFrame,
    held_out: Column,
    tokenizer_path: str,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the documents that are not ``held_out`` (a predicate on ``doc_id``), then score all documents.

    Returns ``doc_id``, ``held_out``, the columns of ``UnigramModel.scores``, the model's log10 probability of the text
    as ``score``, and ``n_subwords``. A null or empty text is scored as a single EOS token. Duplicate rows are all used
    for training but appear once in the output. With no training data, all subwords are equally likely.
    """
    held_out = F.ifnull(held_out, F.lit(False))
    unigram_model = UnigramModel.count(docs.where(~held_out))
    corpus = tokenize(docs, tokenizer_path, unigram_model)
    scores_df = score_corpus(
        corpus, train(corpus.where(~held_out), training), training.stride
    )
    combined_df = unigram_model.scores(corpus.rows, DOCUMENT_KEYS).join(
        scores_df, DOCUMENT_KEYS
    )
    return combined_df.select(
        "doc_id", held_out.alias("held_out"), *combined_df.columns[len(DOCUMENT_KEYS) :]
    )


def tokenize(
    docs: DataFrame, tokenizer_path: str, unigram_model: UnigramModel
) -> TokenizedCorpus:
    """Tokenize the ASCII-lowercased texts and materialize them to shared storage. Looks up unigrams in the same pass."""
    definition = broadcast_file(docs.sparkSession, tokenizer_path)
    schema = (
        f"doc_id long, text_hash long, n_subwords long, ids binary, {LOOKUP_SCHEMA}"
    )
    tokenized_df = map_slices(
        with_text_hash(docs),
        partial(_tokenize, definition, unigram_model.frequent),
        schema,
    )
    return TokenizedCorpus(
        materialized(tokenized_df), WordTokenizer(definition.value).size + 1
    )


def train(
    corpus: TokenizedCorpus, training: TrainingConfig = TrainingConfig()
) -> AttentionModel:
    """Train for one epoch. Shards are assigned by hashing ``doc_id``, so input partitioning does not matter."""
    token_counts = _collect_token_counts(corpus)
    model = AttentionModel.untrained(
        token_counts, training.width, training.context, training.seed
    )
    num_shards = math.ceil(token_counts.sum() / training.shard_tokens)
    sharded_df = corpus.rows.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", F.lit(training.seed)), F.lit(num_shards))
    )
    start = 0
    while start < num_shards:
        stop = max(1, SHARD_GROWTH * start)
        model = _train_and_average_shards(
            model,
            replace(
                corpus, rows=sharded_df.where(F.col("shard").between(start, stop - 1))
            ),
            training,
        )
        start = stop
    return model


def score_corpus(
    corpus: TokenizedCorpus, model: AttentionModel, stride: int
) -> DataFrame:
    """Return the ``score`` and ``n_subwords`` for each distinct (``doc_id``, ``text_hash``)."""
    score_batch = partial(
        _score,
        corpus.rows.sparkSession.sparkContext.broadcast(model),
        corpus.id_type,
        stride,
    )
    tokenized_df = corpus.rows.select(*DOCUMENT_KEYS, "n_subwords", "ids")
    scores_df = map_slices(
        tokenized_df,
        score_batch,
        "doc_id long, text_hash long, score double, n_subwords long",
        sized_by="ids",
    )
    return scores_df.dropDuplicates(DOCUMENT_KEYS)


def _tokenize(
    definition: Broadcast[bytes],
    frequent: Broadcast[FrequentWords],
    texts: pa.RecordBatch,
) -> Columns:
    tokenizer = word_tokenizer(definition.value)
    words = Words(pc.ascii_lower(texts["text"]))
    token_ids, word_offsets = tokenizer.ids(words.distinct)
    offsets = word_offsets[words.first]
    token_ids = np.insert(
        token_ids.astype(np.min_scalar_type(tokenizer.size)),
        offsets[1:],
        tokenizer.size,
    )
    offsets += np.arange(len(offsets))
    lookup_cols = look_up_words(words, frequent.value)
    return (
        texts["doc_id"],
        texts["text_hash"],
        np.diff(offsets),
        to_binary_array(token_ids, offsets),
        *lookup_cols,
    )


def _collect_token_counts(corpus: TokenizedCorpus) -> np.ndarray:
    count_tokens = partial(_count_tokens, corpus.vocabulary, corpus.id_type)
    totals = (
        map_partitions(corpus.rows.select("ids"), count_tokens, "id int, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(corpus.vocabulary, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _count_tokens(
    vocabulary: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros(vocabulary, np.int64)
    for batch in slices(batches, "ids"):
        counts += np.bincount(
            unpack_binary_array(batch["ids"], id_type)[0], minlength=vocabulary
        )
    yield np.flatnonzero(counts), counts[counts > 0]


def _train_and_average_shards(
    model: AttentionModel, corpus: TokenizedCorpus, training: TrainingConfig
) -> AttentionModel:
    """Train on each shard and apply the token-weighted mean delta. Collects at most one row per parameter row."""
    broadcast_model = corpus.rows.sparkSession.sparkContext.broadcast(model)
    train_shard = partial(_train_shard, broadcast_model, corpus.id_type, training)
    sharded_df = corpus.rows.select("shard", *DOCUMENT_KEYS, "ids")
    deltas_df = map_groups(
        sharded_df, ["shard"], train_shard, "row int, change array<double>"
    )
    delta_sums = (
        deltas_df.groupBy("row")
        .agg(*(F.sum(F.col("change")[index]) for index in range(training.width)))
        .toArrow()
    )
    broadcast_model.unpersist()
    parameters = model.parameters.copy()
    if len(delta_sums):
        updated_rows, *delta_cols = (column.to_numpy() for column in delta_sums.columns)
        parameters[updated_rows] += (
            np.column_stack(delta_cols)
            / corpus.rows.agg(F.sum("n_subwords")).first()[0]
        )
    return replace(model, parameters=parameters)


def _train_shard(
    model: Broadcast[AttentionModel],
    id_type: np.dtype,
    training: TrainingConfig,
    shard: pa.RecordBatch,
) -> Columns:
    shard_id = shard["shard"][0].as_py()
    token_ids, offsets = unpack_binary_array(
        shard.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])["ids"],
        id_type,
    )
    batch_size, learning_rate = (
        (training.batch, training.rate)
        if shard_id
        else (training.first_batch, training.first_rate)
    )
    delta = (
        model.value.trained(
            token_ids, offsets, batch_size, learning_rate, training.seed + shard_id
        ).parameters
        - model.value.parameters
    )
    updated_rows = np.flatnonzero(delta.any(axis=1))
    return updated_rows, to_list_array(
        delta[updated_rows].astype(np.float64).ravel() * len(token_ids),
        np.arange(len(updated_rows) + 1) * training.width,
    )


def _score(
    model: Broadcast[AttentionModel],
    id_type: np.dtype,
    stride: int,
    rows: pa.RecordBatch,
) -> Columns:
    scores = model.value.text_scores(*unpack_binary_array(rows["ids"], id_type), stride)
    return rows["doc_id"], rows["text_hash"], scores, rows["n_subwords"]
