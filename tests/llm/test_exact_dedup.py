from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import pairwise

import numpy as np
from pyspark.sql import functions as F

from martwright.llm import queries, statements
from martwright.llm.exact_dedup import (
    find_chunk_starts,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.expected import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text
from tests.support import collect_multiset

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def reference_exact_dedup(rows) -> Counter:
    texts = {
        doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for doc_id, text in rows
    }
    groups = {
        doc_id: [other_id for other_id in texts if texts[other_id] == text]
        for doc_id, text in texts.items()
    }
    return Counter(
        (
            doc_id,
            min(group),
            len(group),
            doc_id == min(group),
            hashlib.sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, group in groups.items()
    )


def split_into_chunks(text: str, chunk_bytes: int) -> list[bytes]:
    content = text.encode()
    (starts,) = find_chunk_starts(
        np.frombuffer(content, np.uint8), np.array([0, len(content)]), chunk_bytes
    )
    return [content[start:stop] for start, stop in pairwise([*starts, len(content)])]


def test_query_matches_reference_sql(spark, sample_dir):
    assert assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir),
        statements.EXACT_DUPLICATES_SQL,
        sample_dir,
    )


def test_handles_edge_case_rows(odd_documents):
    assert collect_multiset(
        find_exact_duplicates(odd_documents), *COLUMNS
    ) == reference_exact_dedup(EDGE_CASE_DOCUMENTS)


def test_handles_hash_collisions_and_skewed_groups(documents, as_if_large):
    rows = [
        (doc_id, generate_text(doc_id % 25 if doc_id % 3 else 99, 3))
        for doc_id in range(150)
    ]
    rows += [(200, "abc"), (201, "abd")]
    result_df = find_exact_duplicates(
        documents(rows),
        chunk_bytes=16,
        digest=lambda chunk: F.length(chunk).cast("long"),
    )
    assert collect_multiset(result_df, *COLUMNS) == reference_exact_dedup(rows)


def test_edit_changes_only_nearby_chunk_boundaries():
    text = generate_text(5, 400)
    before = split_into_chunks(text, 128)
    after = split_into_chunks("A new opening. " + text, 128)
    assert len(before) > 100 and len(set(after) - set(before)) <= 3
    assert all(32 <= len(chunk) <= 512 for chunk in before[:-1])


def test_keeps_one_row_per_duplicate_group(odd_documents):
    deduped_df = drop_exact_duplicates(odd_documents)
    assert deduped_df.columns == odd_documents.columns
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        row[:1] for row in reference_exact_dedup(EDGE_CASE_DOCUMENTS) if row[3]
    )


def test_empty_input_returns_no_rows(documents):
    assert find_exact_duplicates(documents([])).collect() == []
