from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martwright.llm.batches import slices, segment_sums
from martwright.llm.links import build_spanning_edges, with_tiles
from martwright.llm.sentences import sentence_bounds
from martwright.llm.subwords import EncodingCache, WordTokenizer, resolve_tokenizer_path
from martwright.llm.words import WordIndex, Words
from tests.llm.corpus import brute_force_components, word_tokenizer_file

TEXTS = st.lists(
    st.text(
        st.sampled_from(" \t\n\r\x0b\x1c\xa0aB.'sΣ\u0301é7🙂")
        | st.characters(codec="utf-8")
    ),
    max_size=5,
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    actual = words.distinct.to_pylist()
    assert [actual[start:stop] for start, stop in pairwise(words.first)] == [
        [word + b" " for word in text.encode().split()] for text in texts
    ]


def test_sentences_end_at_punctuation_newlines_and_end_of_text():
    words = Words(pa.array(['It is 3.5 m. "Really?" Yes (so) it \n is', "", "and on"]))
    assert sentence_bounds(words).tolist() == [0, 4, 5, 8, 9, 11]


@pytest.fixture(scope="module")
def tokenizers():
    return WordTokenizer(Path(word_tokenizer_file()).read_bytes()), Tokenizer.from_file(
        word_tokenizer_file()
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(tokenizers, texts):
    word_tokenizer, reference_tokenizer = tokenizers
    words = Words(pa.array(texts, pa.string()))
    ids, offsets = word_tokenizer.ids(words.distinct)
    assert [
        ids[start:stop].tolist() for start, stop in pairwise(offsets[words.first])
    ] == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_bytes())


def test_encoding_cache_returns_correct_ids_when_full():
    cache = EncodingCache(
        lambda words: pa.array(
            [word + b"\0\0\0" for word in words.to_pylist()], words.type
        ),
        100,
    )
    for start in range(0, 40, 3):
        expected = [1, *range(start, start + 6)]
        words = pa.array(
            [bytes([token_id]) for token_id in expected], pa.large_binary()
        )
        assert cache.ids(words.dictionary_encode())[0].tolist() == expected


def test_word_index_has_no_false_matches_on_hash_collisions():
    words = pa.array(
        [b"", b"a", b"a\0", *(b"same head %03d same tail" % i for i in range(20))],
        pa.large_binary(),
    )
    positions = WordIndex(words[:-1]).find(words)
    assert positions[:3].tolist() == [0, 1, 2] and positions[-1] == -1
    assert all(position in (index, -1) for index, position in enumerate(positions))


def test_slices_do_not_split_rows():
    texts = ["abc", None, "", "defghijklm", "n", "op"]
    batches = [
        batch["text"].to_pylist()
        for batch in slices([pa.record_batch({"text": texts})], "text", size=4)
    ]
    assert batches == [texts[:4], texts[4:]]


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_spanning_edges_point_to_min_id_in_component(pairs):
    ids = np.arange(20) * 7 % 20
    batches = [
        tuple(np.array(part, int).reshape(-1, 2).T)
        for part in (pairs[::2], pairs[1::2])
    ]
    edges = {frozenset(ids[list(pair)]) for pair in pairs}
    roots = brute_force_components(
        list(range(20)), lambda left, right: frozenset((left, right)) in edges
    )
    assert dict(zip(*build_spanning_edges(ids, batches))) == {
        node: root for node, root in roots.items() if node != root
    }


def test_each_pair_is_assigned_to_exactly_one_tile(spark):
    rows = with_tiles(spark.range(30), F.col("id") % 4, F.lit(4)).collect()
    pair_counts = Counter(
        frozenset((left.id, right.id))
        for left, right in combinations(rows, 2)
        if (left.part_a, left.part_b)
        == (right.part_a, right.part_b)
        == tuple(sorted((left.part, right.part)))
    )
    assert len(pair_counts) == 30 * 29 // 2 and set(pair_counts.values()) == {1}
