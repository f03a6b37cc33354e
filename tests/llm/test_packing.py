from __future__ import annotations

import random
import zlib
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from martwright.llm import queries
from martwright.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    pack_documents,
    build_padded_sequences,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, word_tokenizer_file
from tests.support import collect_multiset


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(word_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def assert_packed_in_order(
    pieces, ids_by_doc: dict[int, list[int]], seq_len: int
) -> None:
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for _, group in groupby(pieces, lambda piece: piece.sequence_id):
        group = list(group)
        *offsets, total = accumulate((piece.length for piece in group), initial=0)
        assert [piece.offset for piece in group] == offsets and total <= seq_len
    pieces_by_doc = [
        (doc_id, list(group))
        for doc_id, group in groupby(pieces, lambda piece: piece.doc_id)
    ]
    assert [doc_id for doc_id, _ in pieces_by_doc] == sorted(ids_by_doc)
    for doc_id, group in pieces_by_doc:
        ids = np.array(ids_by_doc[doc_id], "<u4")
        assert [*(piece.start for piece in group), len(ids)] == list(
            accumulate((piece.length for piece in group), initial=0)
        )
        for piece in group:
            assert (piece.ids_crc32, piece.doc_tokens) == (
                zlib.crc32(ids[piece.start :][: piece.length]),
                len(ids),
            )


@pytest.mark.parametrize("seed", range(20))
def test_optimal_cuts_minimize_total_cost(seed):
    rng, seq_len = random.Random(seed), 20
    positions = list(
        accumulate((rng.randint(1, rng.choice([4, 20])) for _ in range(60)), initial=0)
    )
    penalty = {position: rng.choice([0, 3, 15]) for position in positions}
    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = penalty[end] + min(
            min_cost[start] + seq_len - (end - start)
            for start in min_cost
            if end - start <= seq_len
        )
    cuts = find_optimal_cuts(positions, list(penalty.values()), seq_len)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= seq_len
    assert (
        sum(penalty[end] + seq_len - (end - start) for start, end in pairwise(cuts))
        == min_cost[positions[-1]]
    )


def test_query_packs_all_tokens_with_low_padding_overhead(spark, sample_dir, ids_of):
    ids = {
        row.doc_id: ids_of(row.text)
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert_packed_in_order(pieces, ids, 2048)
    assert (
        len({piece.sequence_id for piece in pieces})
        <= 1.02 * sum(map(len, ids.values())) / 2048 + 1
    )


def test_packs_edge_case_rows_across_multiple_ranges_and_runs(odd_documents, ids_of):
    pieces_df = pack_documents(
        odd_documents,
        word_tokenizer_file(),
        PackingConfig(length=50, range_bytes=60_000, run_tokens=300),
    )
    assert_packed_in_order(
        queries.with_checksum(pieces_df).collect(),
        {doc_id: ids_of(text) for doc_id, text in EDGE_CASE_DOCUMENTS},
        50,
    )


def test_packing_is_independent_of_input_partitioning(documents):
    input_df = documents((i * 3, generate_text(i, 4)) for i in range(80))
    config = PackingConfig(64, 1, 16, 64, 4000, 500)
    original, repartitioned = (
        collect_multiset(pack_documents(df, word_tokenizer_file(), config))
        for df in (input_df, input_df.repartition(5))
    )
    assert original == repartitioned


def test_cuts_prefer_document_then_sentence_boundaries(documents, ids_of):
    texts = ["a b. c d.", "e f. g h.", "i j k l m. n o p q r."]
    pieces_df = pack_documents(
        documents(enumerate(texts)), word_tokenizer_file(), PackingConfig(length=10)
    )
    sequences = build_padded_sequences(pieces_df, 10).orderBy("sequence_id").collect()
    expected = [
        ids_of(texts[0]),
        ids_of(texts[1]),
        ids_of(texts[2])[:6],
        ids_of(texts[2])[6:],
    ]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        (ids + [0] * 10)[:10] for ids in expected
    ]


def test_empty_input_returns_no_rows(documents):
    assert pack_documents(documents([]), word_tokenizer_file()).collect() == []
