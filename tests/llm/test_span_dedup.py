from __future__ import annotations

import random
import re
from itertools import compress

import pytest
from pyspark.sql import functions as F

from martwright.llm.span_dedup import (
    SpanRule,
    drop_repeated_spans,
    remove_repeated_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    generate_text,
    generate_sentence,
    words_of,
)
from tests.support import collect_multiset


def brute_force_span_dedup(rows, rule: SpanRule) -> dict[int, list[str]]:
    """Return each document's words after removing repeated spans (up to 40 sentences) and repeated word windows."""
    seen_span_hashes = set()
    seen_windows = set()
    words_by_doc = {}
    for doc_id, text in sorted(rows):
        parts = re.split(r"(?<=[.!?])\s|\n", text or "", flags=re.ASCII)
        sentences, removed_indices = [
            tuple(words) for words in map(words_of, parts) if words
        ], set()
        for start in range(len(sentences)):
            for stop in range(start + 1, min(start + 40, len(sentences)) + 1):
                span = sum(sentences[start:stop], ())
                if (
                    len(span) >= rule.long_words
                    or len(span) >= rule.min_words
                    and stop - start >= rule.sentences
                ):
                    removed_indices.update(
                        range(start, stop) if hash(span) in seen_span_hashes else ()
                    )
                    seen_span_hashes.add(hash(span))
        words, keep_mask = words_of(text), [
            index not in removed_indices
            for index, sentence in enumerate(sentences)
            for _ in sentence
        ]
        for start in range(len(words) - rule.passage_words + 1):
            window = tuple(words[start : start + rule.passage_words])
            if window in seen_windows:
                keep_mask[start : start + len(window)] = [False] * len(window)
            seen_windows.add(window)
        words_by_doc[doc_id] = list(compress(words, keep_mask))
    return words_by_doc


def test_removes_repeated_sentence_spans_and_reports_offsets(documents, as_if_large):
    rng = random.Random(3)
    rule = SpanRule(sentences=3, min_words=6, long_words=10)
    sentence_pool = [
        generate_sentence(rng, num_words) for num_words in (1, 1, 2, 2, 3, 4, 5, 7, 11)
    ]
    separators = [" ", "\n", "  "]
    rows = [
        (
            doc_id,
            "".join(
                rng.choice([*sentence_pool, generate_sentence(rng, 3)])
                + rng.choice(separators)
                for _ in range(doc_id % 14)
            ),
        )
        for doc_id in range(120)
    ]
    cleaned = remove_repeated_spans(documents(rows), rule).collect()
    assert {
        row.doc_id: words_of(row.text) for row in cleaned
    } == brute_force_span_dedup(rows, rule)
    for row in cleaned:
        removed_offsets = {
            index for span in row.removed_spans for index in range(span.start, span.end)
        }
        assert row.text == "".join(
            char
            for index, char in enumerate(rows[row.doc_id][1])
            if index not in removed_offsets
        )


@pytest.mark.parametrize(
    "rule", [SpanRule(), SpanRule(passage_words=7)], ids=["default", "short"]
)
def test_removes_repeated_word_windows_at_any_offset(documents, as_if_large, rule):
    # Build synthetic documents from overlapping excerpts of a single source text.
    rng, rows = random.Random(5), []
    source = words_of(
        " ".join(
            generate_sentence(rng, rng.choice([2, 5, 25, 45, 120])) for _ in range(150)
        )
    )
    for doc_id in range(150):
        words = []
        for start in rng.choices(range(len(source)), k=doc_id % 4):
            excerpt = source[start : start + rng.choice([20, 50, 51, 52, 92, 200])]
            for _ in range(rng.choice([1, 1, 1, 2])):
                words += [
                    *excerpt,
                    *words_of(generate_sentence(rng, 9))[: rng.randrange(9)],
                ]
        rows.append(
            (doc_id, "".join(word + rng.choice([" ", " ", "\t"]) for word in words))
        )
    rows += [(doc_id + 150, text) for doc_id, text in rows[:20]]
    cleaned = remove_repeated_spans(documents(rows), rule).collect()
    assert {
        row.doc_id: words_of(row.text) for row in cleaned
    } == brute_force_span_dedup(rows, rule)


def test_mid_sentence_repeat_is_removed_at_51_words_but_not_50(documents):
    fifty_words = " ".join(f"wörd{number}" for number in range(50))
    rows = [
        (1, f"First {fifty_words} more here."),
        (2, f"Second {fifty_words} more there."),
        (3, f"Third {fifty_words} only."),
    ]
    docs_df = documents(
        [*rows, (None, f"A {fifty_words} more b {fifty_words} more c.")]
    ).withColumn("n_chars", F.lit(-1))
    expected_null_id_text = f"A {fifty_words} more b c."
    assert set(collect_multiset(drop_repeated_spans(docs_df))) == {
        (*rows[0], -1),
        (2, "Second there.", 13),
        (*rows[2], -1),
        (None, expected_null_id_text, len(expected_null_id_text)),
    }


def test_keeps_shared_passage_only_in_first_document(documents):
    passage = generate_text(7, 8).replace("\n", " ")
    footer = "Thank you. Come again. Bye."
    rows = [
        (3, f"Mine. {passage}\nMore of mine. {footer}"),
        (2, f"{passage} Yours. {footer}"),
        (4, passage),
        (5, None),
    ]
    docs_df = documents(rows).withColumn("n_chars", F.lit(-1))
    assert set(collect_multiset(drop_repeated_spans(docs_df))) == {
        (2, rows[1][1], -1),
        (3, f"Mine.\nMore of mine. {footer}", 47),
        (5, None, -1),
    }


def test_handles_edge_case_rows(odd_documents):
    cleaned_df = remove_repeated_spans(odd_documents)
    # Document 8 repeats one word 3,000 times, so each window duplicates the one starting a word earlier.
    changed_texts = {8: "again ", 9: "", 10: "", EDGE_CASE_DOCUMENTS[-1][0]: ""}
    assert sorted(
        collect_multiset(cleaned_df, "doc_id", "text", "row").elements(), key=repr
    ) == sorted(
        (
            (doc_id, changed_texts.get(doc_id, text), "extra")
            for doc_id, text in EDGE_CASE_ROWS
        ),
        key=repr,
    )
    assert dict(cleaned_df.dtypes)["n_sentences"] == "bigint"


def test_handles_empty_input(documents):
    assert remove_repeated_spans(documents([])).collect() == []
