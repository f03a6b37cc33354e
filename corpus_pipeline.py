"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Every stage except packing
preserves its input schema. Null text is treated as empty, long text is not truncated, and empty input produces
empty output. Rows with a null id and duplicate rows are dropped during exact deduplication.

To run the full pipeline: ``spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from martwright.frames import materialized
from martwright.llm import queries
from martwright.llm.exact_dedup import drop_exact_duplicates
from martwright.llm.packing import pack_documents
from martwright.llm.quality import drop_low_quality
from martwright.llm.simhash import drop_near_duplicates
from martwright.llm.span_dedup import drop_repeated_spans
from martwright.llm.subwords import resolve_tokenizer_path
from martwright.session import build_session
from martwright.sources.raw import Source


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_low_quality(docs, queries.quality_model(spark, sf_dir))


def keep_first_exact_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the lowest id."""
    return drop_exact_duplicates(docs)


def keep_first_near_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates using SimHash, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long sentence or word spans, keeping the first occurrence, and drop documents left empty."""
    return drop_repeated_spans(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per document segment with its token ids."""
    return queries.with_checksum(
        pack_documents(docs, resolve_tokenizer_path(queries.WORD_TOKENIZER))
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_first_exact_copy),
    ("simhash_near_dedup", keep_first_near_copy),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = Source(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("corpus_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    folders = parser.parse_args()
    run(build_session(), folders.corpus_dir).write.parquet(folders.output_dir)
