"""Document DataFrame helpers shared by the LLM operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.names import packed, quoted


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null ID and replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).where(F.isnotnull("doc_id"))


def with_text_hash(docs: DataFrame) -> DataFrame:
    """Add ``text_hash`` to ``select_id_and_text`` to distinguish duplicate rows from different texts sharing an ID."""
    return select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))


def filter_by_doc_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return all columns of the documents whose ID is in ``ids_df``, deduplicated on ``doc_id`` and ``text``."""
    matched_df = docs.join(ids_df.select("doc_id"), "doc_id", "left_semi")
    return matched_df.dropDuplicates(["doc_id", "text"]).select(
        *map(quoted, docs.columns)
    )


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return packed(df.columns).alias("row")


def unpack_row(df: DataFrame, *extra_cols: str) -> list[Column | str]:
    """Unpack the columns of ``df`` from the ``row`` struct and append ``extra_cols``, replacing same-named columns."""
    return [
        *(
            F.col("row")[name].alias(name)
            for name in df.columns
            if name.lower() not in extra_cols
        ),
        *extra_cols,
    ]


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document belongs to ``fold``. Assignment depends only on ``doc_id``, so the split is stable."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold
