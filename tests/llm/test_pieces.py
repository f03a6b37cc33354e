from __future__ import annotations

import hashlib
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from martwright.llm import queries
from martwright.llm.pieces import PieceDecoder, PieceEncoder, decode_ids, encode_texts
from tests.llm.corpus import EDGE_CASE_ROWS, piece_model_file
from tests.support import collect_multiset


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(piece_model_file()).read_bytes()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


def test_encoding_matches_sentencepiece(model, library):
    rng = random.Random(1)
    fragments = [
        " ",
        "  ",
        "▁",
        "\n",
        "\t",
        "a",
        "aa",
        "in",
        "the",
        "=",
        "-",
        ".",
        "\x00",
        "é",
        "梦",
        "𐀀",
        "<s>",
        "<0x41>",
        "1",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    texts += [
        "".join(library.id_to_piece(rng.sample(range(259, 32_000), 8)))
        for _ in range(2000)
    ]
    texts += [char * count for char in " =-a*." for count in range(70)]
    assert PieceEncoder(model).encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_decoding_random_ids_matches_sentencepiece(model, library):
    rng = random.Random(2)
    id_ranges = [
        range(3),
        range(3, 259),
        range(130, 240),
        range(259, 262),
        [28705],
        range(32_000),
    ]
    rows = [
        [rng.choice(rng.choice(id_ranges)) for _ in range(rng.randrange(7))]
        for _ in range(10_000)
    ]
    assert PieceDecoder(model).decode(pa.array(rows, pa.list_(pa.int32()))) == list(
        map(library.decode, rows)
    )


def test_rejects_model_without_byte_fallback(model):
    model_proto = ModelProto.FromString(model)
    model_proto.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="lossless"):
        PieceEncoder(model_proto.SerializeToString())


def test_round_trip_query_handles_edge_case_rows(
    spark, odd_documents, library, tmp_path
):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    odd_documents.write.parquet(str(tmp_path / "documents.parquet"))
    encoded = [
        (doc_id, library.encode(text or ""))
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id is not None
    ]
    assert collect_multiset(queries.piece_round_trip(spark, str(tmp_path))) == Counter(
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in encoded
    )


def test_decoding_skips_null_ids(frame):
    decoded_df = decode_ids(
        frame("doc_id long, ids array<int>", [(1, None), (2, [272, None, 272])]),
        piece_model_file(),
    )
    assert set(collect_multiset(decoded_df, "doc_id", "text")) == {
        (1, ""),
        (2, "the the"),
    }


def test_empty_input_returns_no_rows(documents):
    assert (
        decode_ids(
            encode_texts(documents([]), piece_model_file()), piece_model_file()
        ).collect()
        == []
    )
