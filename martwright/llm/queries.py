"""Queries that run each operator on a full table in a corpus directory, using production settings.

The results are reports, so long token id arrays and texts are reduced to checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.documents import select_id_and_text, in_fold
from martwright.llm.embedding_dedup import find_similar_vectors
from martwright.llm.exact_dedup import find_exact_duplicates
from martwright.llm.lm_scoring import score_documents
from martwright.llm.packing import pack_documents
from martwright.llm.pieces import round_trip
from martwright.llm.quality import score_quality, train_quality_model
from martwright.llm.rule_ensemble import RuleEnsemble
from martwright.llm.sharding import assign_shards
from martwright.llm.simhash import find_near_duplicates
from martwright.llm.span_dedup import remove_repeated_spans
from martwright.llm.subwords import resolve_tokenizer_path
from martwright.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from martwright.sources.raw import Source

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 16
# (held-out fold, number of folds) for each model.
QUALITY_TEST_FOLD = (1, 3)
LANGUAGE_TEST_FOLD = (2, 7)
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(_read_documents(spark, sf_dir)).drop("n_chunks")


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's count of near duplicates with the same label, and its connected component."""
    return find_similar_vectors(Source(spark, sf_dir).read("embeddings"))


def span_deduplicated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with previously seen spans removed, and the positions of those spans."""
    return remove_repeated_spans(
        _read_documents(spark, sf_dir).select("doc_id", "text")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. Pages that match a rule serve as the labelled examples."""
    return classify_urls(
        Source(spark, sf_dir).read("pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = pack_documents(
        _read_documents(spark, sf_dir),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return with_checksum(pieces).drop("ids")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shard row counts differ by at most one, as recorded in ``law``.

    With bounded loads, a document's shard depends on the other documents, so ``grown_shard`` is always null.
    """
    doc_stats = select_id_and_text(_read_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "'rows' AS law",
    )
    return assign_shards(doc_stats, "doc_id", SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def piece_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each text to SentencePiece ids and decode it again, returning token counts and checksums."""
    return round_trip(
        _read_documents(spark, sf_dir),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its connected component of near duplicates."""
    return find_near_duplicates(_read_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
        "doc_id = component_id AS kept",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scored = score_quality(
        select_id_and_text(_read_documents(spark, sf_dir)), quality_model(spark, sf_dir)
    )
    return scored.select(
        "doc_id", in_fold(*QUALITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def language_scores(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log probability under the attention model and under a unigram baseline."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return score_documents(
        _read_documents(spark, sf_dir), in_fold(*LANGUAGE_TEST_FOLD), tokenizer_path
    )


def quality_model(spark: SparkSession, sf_dir: str) -> RuleEnsemble:
    """Train the quality model on the labelled documents outside the test fold."""
    labels = Source(spark, sf_dir).read("labels").where(~in_fold(*QUALITY_TEST_FOLD))
    return train_quality_model(_read_documents(spark, sf_dir), labels)


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add the CRC-32 checksum of each packed piece's token ids."""
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Source(spark, sf_dir).read("documents")
