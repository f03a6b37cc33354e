"""A quality classifier: readable rules over statistics of the whole text, applied as built-in expressions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.documents import (
    select_id_and_text,
    text_or_empty,
    unpack_row,
    pack_row,
)
from martwright.llm.rule_ensemble import RuleEnsemble, RuleLearner

QUALITY_THRESHOLD = 0.5
# The kinds of character that are counted.
CHARACTER_CLASSES = {
    "capital": r"\p{Lu}",
    "digit": r"[0-9]",
    "punctuation": r"[.,;:]",
    "exclamation": r"[!?]",
    "symbol": r"[#$%&*+/<=>@\[\\\]^_`{|}~�]",
}
# Distinct words are counted in each stretch of a hundred. Over a whole text their share would fall with its length.
_WORD_HASHES_BY_SEGMENT = "transform(words, (word, place) -> hash(word, place div 100))"
# None of these needs to know the language.
TEXT_FEATURES = {
    "log_words": "ln(1 + size(words))",
    "mean_word_length": "characters / greatest(size(words), 1)",
    "distinct_word_share": f"size(array_distinct({_WORD_HASHES_BY_SEGMENT})) / greatest(size(words), 1)",
    "distinct_line_share": "size(array_distinct(lines)) / greatest(size(lines), 1)",
    "words_per_line": "size(words) / greatest(size(lines), 1)",
    **{
        f"{kind}_share": f"{kind} / greatest(characters, 1)"
        for kind in CHARACTER_CLASSES
    },
}


def extract_text_features(rows: DataFrame, *kept: str) -> DataFrame:
    """The ``kept`` columns and the ``STATISTICS`` of each ``text``, which are all zero for an empty one."""
    text = text_or_empty()
    parts = rows.select(
        *kept,
        F.length(text).alias("characters"),
        F.array_remove(F.split(text, r"\s+"), "").alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
        *(
            F.regexp_count(text, F.lit(pattern)).alias(kind)
            for kind, pattern in CHARACTER_CLASSES.items()
        ),
    )
    # A generator's output is never inlined, so a later filter does not repeat a statistic for each rule that uses it.
    together = F.struct(
        *(F.expr(formula).alias(name) for name, formula in TEXT_FEATURES.items())
    )
    return parts.select(*kept, F.inline(F.array(together)))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    learner: RuleLearner = RuleLearner(),
) -> RuleEnsemble:
    """Learn from ``labels`` (``doc_id``, and ``quality`` 0 or 1). The text is the only input of the model.

    Other labels are ignored, and a document that is labelled both ways counts as 0. Without any labels,
    every text scores 0.5.

    Args:
        max_examples: The model is fitted on at most this many labelled documents, chosen by the hash of their id.
    """
    known = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id")).limit(max_examples))
    examples = extract_text_features(
        select_id_and_text(docs).join(sample, "doc_id"), "doc_id", "quality"
    )
    one_each = examples.groupBy("doc_id").agg(
        F.min(F.struct("quality", *TEXT_FEATURES)).alias("example")
    )
    table = one_each.select("doc_id", "example.*").toArrow().sort_by("doc_id")
    values = np.column_stack([table[name].to_numpy() for name in TEXT_FEATURES])
    return learner.fit(list(TEXT_FEATURES), values, table["quality"].to_numpy())


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add to every row the ``score``, its chance of being good, and ``predicted``: 1 from a score of 0.5, else 0."""
    return _with_predictions(docs, model).select(
        *unpack_row(docs, "score", "predicted")
    )


def drop_low_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """The rows that the model accepts, with the columns that they had."""
    return (
        _with_predictions(docs, model).where("predicted = 1").select(*unpack_row(docs))
    )


def _with_predictions(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    scored = extract_text_features(
        docs.select(pack_row(docs), "text"), "row"
    ).withColumn("score", model.probability())
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )
