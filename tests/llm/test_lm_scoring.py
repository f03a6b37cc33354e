from __future__ import annotations

import math
import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm import queries, statements
from martwright.llm.attention import AttentionModel, ForwardPass, ContextWindows
from martwright.llm.kernels import BLOCK_ROWS, product, transposed_product
from martwright.llm.lm_scoring import (
    DOCUMENT_KEYS,
    TrainingConfig,
    score_documents,
    tokenize,
)
from martwright.llm.unigram import UnigramModel
from tests.expected import connect_duckdb
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, word_tokenizer_file

VOCABULARY, END = 300, 299


@pytest.fixture(scope="module")
def model():
    """Return an attention model with random double-precision weights."""
    rng = np.random.default_rng(0)
    untrained = AttentionModel.untrained(rng.zipf(1.5, VOCABULARY), width=6, context=5)
    return replace(
        untrained,
        parameters=untrained.parameters
        + 0.5 * rng.standard_normal(untrained.parameters.shape),
    )


def flatten_with_offsets(sequences) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])


def reference_log_probability(
    model: AttentionModel, context: list[int], token: int
) -> float:
    layers, tree = model.layers, model.tree
    embedded = layers.embeddings[context] + layers.positions[: len(context)]
    attention = np.exp(embedded @ (embedded[-1] @ layers.query) / math.sqrt(6))
    hidden = np.maximum(
        embedded[-1] @ layers.from_own
        + attention / attention.sum() @ embedded @ layers.from_attended,
        0,
    )
    exp_logits = np.exp(layers.branches @ [*hidden[:-1], 1]).reshape(
        tree.log_priors.shape
    )
    on_path = (tree.bounds[:, :-1] <= tree.leaves[token]) & (
        tree.leaves[token] < tree.bounds[:, 1:]
    )
    return np.log((exp_logits / exp_logits.sum(axis=1, keepdims=True))[on_path]).sum()


@pytest.mark.parametrize("stride", [1, 3, 5])
def test_windows_score_each_token_once_from_preceding_tokens_in_same_sequence(
    model, stride
):
    sequences = [
        [*np.random.default_rng(length).integers(0, END, length).tolist(), END]
        for length in (0, 2, 5, 17)
    ]
    expected = [
        reference_log_probability(
            model,
            ([END] * (6 - stride) + sequence[:index])[index // stride * stride :],
            token,
        )
        for sequence in sequences
        for index, token in enumerate(sequence)
    ]
    assert model.log_probabilities(
        *flatten_with_offsets(sequences), stride
    ) == pytest.approx(expected)


@pytest.mark.parametrize("rows", [1, BLOCK_ROWS, 2 * BLOCK_ROWS + 3])
def test_blocked_matrix_products_match_numpy(rows):
    left, right = np.random.default_rng(rows).standard_normal((2, rows, 6))
    assert transposed_product(left, right) == pytest.approx(weights := left.T @ right)
    assert product(left, weights.T) == pytest.approx(left @ weights.T)


def test_probabilities_sum_to_one(model):
    log_probs = model.log_probabilities(
        *flatten_with_offsets([[4, 9, token] for token in range(VOCABULARY)]), stride=2
    )
    assert np.exp(log_probs[2::3]).sum() == pytest.approx(1)


@pytest.mark.parametrize("stride", [3, 5])
def test_gradient_matches_finite_differences(model, stride):
    rng = np.random.default_rng(1)
    batch = ContextWindows(
        *flatten_with_offsets([rng.integers(0, VOCABULARY, 23), [3, 3, END]]),
        5,
        stride,
        END,
    ).batch(slice(None))
    rows, gradient = ForwardPass(model, batch).gradient()
    for _ in range(5):
        delta = 1e-7 * rng.standard_normal(model.parameters.shape)
        plus, minus = (
            ForwardPass(replace(model, parameters=model.parameters + step), batch)
            for step in (delta, -delta)
        )
        loss_change = (
            minus.choices.log_probabilities() - plus.choices.log_probabilities()
        ).sum() / 2
        assert (gradient * delta[rows]).sum() == pytest.approx(loss_change, rel=1e-4)


def test_attention_learns_long_range_dependency():
    """The first token repeats after a run of filler tokens, so a bigram model cannot predict it."""
    sequences = [
        [first, 8, 8, 8, first, 9]
        for first in np.random.default_rng(2).integers(0, 8, 12_000)
    ]
    untrained = AttentionModel.untrained(
        np.bincount(np.concatenate(sequences)), width=16, context=6
    )
    trained = untrained.trained(
        *flatten_with_offsets(sequences[100:]), batch_tokens=96, rate=0.3, seed=0
    )
    assert (
        np.exp(
            trained.log_probabilities(*flatten_with_offsets(sequences[:100]), stride=6)[
                4::6
            ]
        ).mean()
        > 0.8
    )


def test_query_matches_baseline_sql_on_edge_case_rows(spark, odd_documents, tmp_path):
    odd_documents.distinct().dropna(subset="doc_id").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = sorted(queries.language_scores(spark, str(tmp_path)).collect())
    with connect_duckdb(tmp_path) as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        expected = sorted(connection.sql(statements.UNIGRAM_SCORES_SQL).fetchall())
    assert [row[:5] for row in actual] == [row[:5] for row in expected] and len(
        actual
    ) == len(EDGE_CASE_DOCUMENTS)
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_baseline_scores_are_independent_of_broadcast_limit(documents, as_if_large):
    df = documents(
        [(i % 29, generate_text(i % 29) + " " + "long" * 10) for i in range(30)]
    )
    low_limit, high_limit = (
        sorted(
            unigrams.scores(
                tokenize(df, word_tokenizer_file(), unigrams).rows, DOCUMENT_KEYS
            ).collect()
        )
        for unigrams in (
            UnigramModel.count(df.where("doc_id < 20"), limit) for limit in (5, 10**6)
        )
    )
    assert (
        low_limit[0].n_tokens
        == low_limit[0].n_known
        == len(generate_text(0).split()) + 2
    )
    assert len(low_limit) == 29 and [row[:-1] for row in low_limit] == [
        row[:-1] for row in high_limit
    ]
    assert [row[-1] for row in low_limit] == pytest.approx(
        [row[-1] for row in high_limit]
    )


def test_held_out_text_outscores_corrupted_text_and_does_not_affect_training(documents):
    train_rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(200)]
    config = TrainingConfig(shard_tokens=7000, batch=512)
    # Reverse the text to simulate corrupted input.
    test_rows = [(200, generate_text(200)), (201, generate_text(200)[::-1])]
    held_out = F.col("doc_id") >= 200
    scores, train_only = (
        {
            row.doc_id: row
            for row in score_documents(
                df, held_out, word_tokenizer_file(), config
            ).collect()
        }
        for df in (
            documents(train_rows + test_rows),
            documents(train_rows).repartition(3),
        )
    )
    assert (
        scores[200].score / scores[200].n_subwords
        > 0.5 * scores[201].score / scores[201].n_subwords
    )
    assert [scores[doc_id].score for doc_id in train_only] == pytest.approx(
        [row.score for row in train_only.values()], rel=1e-4
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (1, None), (None, "a")]])
def test_handles_empty_training_set(documents, rows):
    actual = score_documents(
        documents(rows), F.lit(True), word_tokenizer_file()
    ).collect()
    assert [tuple(row) for row in actual] == [
        (1, True, 1, 0, 0, 0.0, pytest.approx(-math.log10(49_409)), 1)
    ][: len(rows)]
