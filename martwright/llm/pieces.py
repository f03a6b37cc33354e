"""SentencePiece encoding and decoding for BPE models, using dynamic programming over text prefixes.

A piece sequence is the model's encoding if and only if every adjacent pair re-encodes to the same two pieces.
Each prefix therefore has a unique last piece: the Aho-Corasick match ending at that position that is compatible
with the last piece of the preceding prefix. Token ids are recovered by backtracking through that table.
"""

from __future__ import annotations

import codecs
import math
from array import array
from functools import lru_cache, partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from martwright.llm.batches import (
    Columns,
    to_binary_array,
    unpack_binary_array,
    unpack_list_array,
    to_list_array,
    map_slices,
)
from martwright.llm.documents import select_id_and_text
from martwright.llm.subwords import EncodingCache, broadcast_file

SPACE_MARK = "▁"
PAIR_CACHE_SIZE = 1 << 18

_DECODED_SCHEMA = "doc_id long, ids array<int>, text string"
_Piece = ModelProto.SentencePiece
_DECODE_ERROR_HANDLER = "martwright.replace_each_byte"
codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("�", error.start + 1))


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``, without BOS or EOS tokens. Null or empty text yields no ids."""
    model = broadcast_file(docs.sparkSession, model_path)
    return map_slices(
        select_id_and_text(docs), partial(_encode, model), "doc_id long, ids array<int>"
    )


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``. Null ids are skipped; out-of-vocabulary ids raise."""
    model = broadcast_file(encoded.sparkSession, model_path)
    ids_df = encoded.select(
        F.col("doc_id").cast("long"),
        F.ifnull(F.col("ids").cast("array<int>"), F.array()).alias("ids"),
    )
    return map_slices(ids_df, partial(_decode, model), _DECODED_SCHEMA, sized_by="ids")


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Run ``encode_texts`` then ``decode_ids`` in a single step, so each task uses one Python worker instead of two."""
    model = broadcast_file(docs.sparkSession, model_path)
    return map_slices(
        select_id_and_text(docs), partial(_round_trip, model), _DECODED_SCHEMA
    )


def _round_trip(model: Broadcast[bytes], texts: pa.RecordBatch) -> Columns:
    return _decode(
        model, pa.record_batch(list(_encode(model, texts)), ["doc_id", "ids"])
    )


def _encode(model: Broadcast[bytes], texts: pa.RecordBatch) -> Columns:
    return texts["doc_id"], _get_encoder(model.value).encode(texts["text"])


def _decode(model: Broadcast[bytes], rows: pa.RecordBatch) -> Columns:
    return rows["doc_id"], rows["ids"], _get_decoder(model.value).decode(rows["ids"])


def _parse_model(serialized: bytes) -> ModelProto:
    model = ModelProto.FromString(serialized)
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    if (
        trainer_spec.model_type != TrainerSpec.BPE
        or not trainer_spec.byte_fallback
        or trainer_spec.treat_whitespace_as_suffix
        or normalizer_spec.precompiled_charsmap
        or normalizer_spec.remove_extra_whitespaces
        or not normalizer_spec.escape_whitespaces
        or any(
            piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for piece in model.pieces
        )
    ):
        raise ValueError(
            "Only lossless merge models are supported: byte fallback, no normalisation, no custom pieces."
        )
    return model


class PieceEncoder:
    """BPE encoder that matches the sentencepiece library. Pieces are stored with spaces instead of ``SPACE_MARK``."""

    def __init__(self, serialized: bytes):
        model = _parse_model(serialized)
        self._prefix = model.normalizer_spec.add_dummy_prefix
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        self._automaton = ahocorasick.Automaton()
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, 0x80:0xC0] = True
        for token_id, piece in enumerate(model.pieces):
            if piece.type == _Piece.BYTE:
                self._byte_ids[int(piece.piece[1:-1], 16)] = token_id
            elif piece.type == _Piece.NORMAL:
                text = piece.piece.replace(SPACE_MARK, " ")
                self._ids[text], self._scores[text] = token_id, piece.score
                self._automaton.add_word(text, text)
                for byte_pair in zip(content := text.encode(), content[1:]):
                    self._joinable[byte_pair] = True
        self._automaton.make_automaton()
        self._history = lru_cache(PAIR_CACHE_SIZE)(self._merge_history)
        self._may_follow = lru_cache(PAIR_CACHE_SIZE)(self.compatible)
        self._cache = EncodingCache(
            lambda batch: pa.array(
                map(self._segment_ids, batch.to_pylist()), batch.type
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts between bytes that are never adjacent in a piece, then encode each distinct segment once."""
        content, offsets = unpack_binary_array(
            pc.replace_substring(texts, SPACE_MARK, " ")
        )
        if self._prefix:
            non_empty = offsets[:-1] < offsets[1:]
            content = np.insert(content, offsets[:-1][non_empty], ord(" "))
            offsets = offsets + np.concatenate([[0], np.cumsum(non_empty)])
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.ravel().take(
            content[:-1].astype(np.uint16) << 8 | content[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, starts = self._cache.ids(
            to_binary_array(content, boundaries).dictionary_encode()
        )
        return to_list_array(
            ids.view(np.int32), starts[np.searchsorted(boundaries, offsets)]
        )

    def last_pieces(self, text: str) -> list[str]:
        """Return each prefix's last piece, indexed by prefix length. Without a compatible match it is one character."""
        last = ["", *text]
        is_compatible = self._may_follow
        resolved_index = -1
        for index, piece in self._automaton.iter(text):
            if index != resolved_index and (
                len(piece) == 1 or is_compatible(last[index + 1 - len(piece)], piece)
            ):
                last[index + 1], resolved_index = piece, index
        return last

    def compatible(self, left: str, right: str) -> bool:
        """Return whether ``left + right`` encodes to these two pieces. ``left`` is empty at the start of a text.

        Replays the merges of both pieces in score order, leftmost first on ties. The pieces are compatible unless
        a merge across their boundary would take priority at some step.
        """
        right_steps = self._history(right)
        if right_steps[-1][1] != right:
            return False
        if not left:
            return True
        left_steps = self._history(left)
        left_idx = 0
        right_idx = 0
        while True:
            (left_score, _, tail), (right_score, head, _) = (
                left_steps[left_idx],
                right_steps[right_idx],
            )
            boundary_score = self._scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            left_idx, right_idx = (
                (left_idx + 1, right_idx)
                if left_score >= right_score
                else (left_idx, right_idx + 1)
            )

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each step of merging the piece's characters."""
        symbols, steps = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-math.inf)
            steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return steps
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _segment_ids(self, segment: bytes) -> bytes:
        last = self.last_pieces(segment.decode(errors=_DECODE_ERROR_HANDLER))
        reversed_ids = array("I")
        end = len(last) - 1
        while end:
            piece = last[end]
            if piece in self._ids:
                reversed_ids.append(self._ids[piece])
            else:
                reversed_ids.extend(
                    self._byte_ids[byte] for byte in reversed(piece.encode())
                )
            end -= len(piece)
        return reversed_ids[::-1].tobytes()


class PieceDecoder:
    """Decoder that matches the sentencepiece library: drops control ids and replaces each invalid byte with U+FFFD."""

    def __init__(self, serialized: bytes):
        model = _parse_model(serialized)
        converters = {
            _Piece.NORMAL: lambda text: text.replace(SPACE_MARK, " ").encode(),
            _Piece.BYTE: lambda text: bytes([int(text[1:-1], 16)]),
            _Piece.UNKNOWN: lambda _: model.trainer_spec.unk_surface.encode(),
            _Piece.CONTROL: lambda _: b"",
        }
        self._surfaces = pa.array(
            [converters[piece.type](piece.piece) for piece in model.pieces],
            pa.large_binary(),
        )
        self._is_control = np.array(
            [piece.type == _Piece.CONTROL for piece in model.pieces]
        )
        self._has_prefix = [
            model.normalizer_spec.add_dummy_prefix
            and piece.piece.startswith(SPACE_MARK)
            for piece in model.pieces
        ]

    def decode(self, rows: pa.ListArray) -> list[str]:
        if rows.flatten().null_count:
            rows = pa.array(
                [
                    [token for token in row if token is not None]
                    for row in rows.to_pylist()
                ],
                rows.type,
            )
        ids, row_offsets = unpack_list_array(rows)
        content, offsets = unpack_binary_array(self._surfaces.take(ids))
        content, bounds, texts = content.tobytes(), offsets[row_offsets], []
        first_non_empty = np.searchsorted(offsets, bounds[:-1], "right") - 1
        # A control token emits no text, but the bytes on either side of it must not decode as one character.
        control_offsets = offsets[np.flatnonzero(self._is_control.take(ids))]
        for start, end, first_index in zip(
            bounds[:-1].tolist(), bounds[1:].tolist(), first_non_empty.tolist()
        ):
            start += start < end and self._has_prefix[ids[first_index]]
            splits = [
                start,
                *control_offsets[
                    slice(*np.searchsorted(control_offsets, [start, end]))
                ].tolist(),
                end,
            ]
            texts.append(
                "".join(
                    content[slice(*span)].decode(errors=_DECODE_ERROR_HANDLER)
                    for span in pairwise(splits)
                )
            )
        return texts


@lru_cache(maxsize=1)
def _get_encoder(serialized: bytes) -> PieceEncoder:
    return PieceEncoder(serialized)


@lru_cache(maxsize=1)
def _get_decoder(serialized: bytes) -> PieceDecoder:
    return PieceDecoder(serialized)
