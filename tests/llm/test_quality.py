from __future__ import annotations

import re
import zlib

import numpy as np
import pytest

from martwright.llm import queries
from martwright.llm.quality import (
    drop_low_quality,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from martwright.llm.rule_ensemble import Condition, Rule, RuleEnsemble, RuleLearner
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import get_query_plan, values

LABEL_COLUMNS = "doc_id long, quality int"


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    scores_df = queries.quality_scores(spark, dataset_dir)
    labels = dict(
        spark.read.parquet(f"{dataset_dir}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    rows = scores_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and labels.get(row.doc_id) == label
                ]
            )
            > 0.9
        )
    assert not re.search("Python|Arrow|Exchange", get_query_plan(scores_df))


def test_sparse_rule_ensemble_learns_conjunction(frame):
    feature_names = list("abcd")
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 0] > 0.4) & (features[:, 2] <= 0.6)).astype(int)
    sparse, dense = (
        RuleLearner(penalty=penalty).fit(feature_names, features[:2000], labels[:2000])
        for penalty in (0.02, 1e-5)
    )
    test_df = frame("a double, b double, c double, d double", features[2000:].tolist())
    assert (
        np.mean(
            (np.array(values(test_df.select(sparse.probability()))) >= 0.5)
            == labels[2000:]
        )
        > 0.97
    )
    assert len(sparse.rules) < len(dense.rules) / 3
    assert {"a", "c"} <= {
        condition.statistic for condition in sparse.rules[0].conditions
    }


def test_text_features_match_hand_computed_values(documents):
    row = extract_text_features(documents([(1, "Go go go!\n\n#1 Éa.\n#1 Éa.")])).first()
    assert (row.distinct_word_share, row.distinct_line_share, row.words_per_line) == (
        5 / 7,
        2 / 3,
        7 / 3,
    )
    assert (
        row.capital_share,
        row.digit_share,
        row.symbol_share,
        row.exclamation_share,
    ) == (3 / 24, 2 / 24, 2 / 24, 1 / 24)


def test_distinct_word_share_is_not_biased_by_text_length(documents):
    docs_df = documents(
        [(1, generate_text(1, 30)), (2, generate_text(2, 3000)), (3, "again " * 300)]
    )
    short, long, repetitive = values(
        extract_text_features(docs_df).select("distinct_word_share")
    )
    assert long == pytest.approx(short, abs=0.1) and repetitive == 0.01


def test_training_sample_is_bounded_and_independent_of_partitioning(documents, frame):
    # Uppercase text simulates low-quality documents.
    docs_df = documents(
        (doc_id, generate_text(doc_id).upper() if doc_id % 3 else generate_text(doc_id))
        for doc_id in range(90)
    )
    labels_df = frame(
        LABEL_COLUMNS, [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(200)]
    )
    model, repartitioned_model = (
        train_quality_model(df, labels_df, max_examples=40)
        for df in (docs_df, docs_df.repartition(4))
    )
    assert model == repartitioned_model and model.rules
    assert sorted(values(drop_low_quality(docs_df, model))) == list(range(0, 90, 3))
    assert train_quality_model(
        docs_df, labels_df.where("quality = 1"), max_examples=9
    ) == RuleEnsemble(np.log(10))


def test_handles_edge_case_rows(odd_documents, frame):
    labels_df = frame(
        LABEL_COLUMNS,
        [
            (0, 0),
            (1, 0),
            (2, 0),
            (2, 1),
            (3, None),
            (None, 1),
            (4, 7),
            (6, 1),
            (9, 1),
            (11, 1),
        ],
    )
    rows = score_quality(
        odd_documents, train_quality_model(odd_documents, labels_df)
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 and row.words == "extra" for row in rows
    )
    assert [row.predicted for row in rows if row.doc_id in (0, 1, 2, 6, 9, 11)] == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]


def test_quality_filter_computes_each_feature_once(spark, sample_dir):
    rules = tuple(
        Rule((Condition("distinct_word_share", True, threshold),), 1.0)
        for threshold in (0.1, 0.2, 0.3)
    )
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert (
        get_query_plan(drop_low_quality(docs_df, RuleEnsemble(-2.0, rules))).count(
            r"\s+"
        )
        == 1
    )


@pytest.mark.parametrize("rows", [[], [(1, "Unlabelled.")]])
def test_score_defaults_to_half_without_labels(documents, frame, rows):
    model = train_quality_model(documents(rows), frame(LABEL_COLUMNS, []))
    assert [row[2:] for row in score_quality(documents(rows), model).collect()] == [
        (0.5, 1)
    ] * len(rows)
