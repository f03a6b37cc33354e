"""Batch subword tokenization. Words repeat, so each is encoded once and its token ids are cached."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from martwright.llm.batches import to_binary_array, unpack_binary_array
from martwright.llm.words import WordIndex
from martwright.sources import files

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 48 << 20
ENCODE_BATCH_WORDS = 1024


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to the local directory in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a vocabulary file to the executors. A path without a URI scheme is local to the driver."""
    path = path if "://" in path else f"file://{os.path.abspath(path)}"
    return spark.sparkContext.broadcast(files.read_bytes(spark, path))


class EncodingCache:
    """A size-bounded cache of token ids per word. ``encode`` returns the ids of cache misses as ``ID_TYPE`` bytes.

    Words and ids are stored in Arrow arrays, which use a third of the memory of a dict.
    """

    def __init__(
        self,
        encode: Callable[[pa.LargeBinaryArray], pa.LargeBinaryArray],
        capacity: int = CACHE_BYTES,
    ):
        self._encode, self._capacity = encode, capacity
        self._ids = pa.array([], pa.large_binary())
        self._index = WordIndex(self._ids)

    def ids(self, words: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words and each word's start offset."""
        # Frequent words tend to appear early, so evict the newest entries first.
        while self._index.words.nbytes + self._ids.nbytes > self._capacity:
            n_retained = len(self._ids) * 2 // 3
            self._index, self._ids = (
                WordIndex(self._index.words[:n_retained]),
                self._ids[:n_retained],
            )
        positions = self._index.find(words.dictionary)
        if len(misses := words.dictionary.filter(positions < 0)):
            positions[positions < 0] = len(self._ids) + np.arange(len(misses))
            self._ids = pa.concat_arrays([self._ids, self._encode(misses)])
            self._index.extend(misses)
        return unpack_binary_array(
            self._ids.take(positions).take(words.indices), ID_TYPE
        )


class WordTokenizer:
    """Wraps a ``tokenizers`` model that discards whitespace, so that texts can be encoded word by word."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        self.ids = EncodingCache(self._encode).ids
        if self._plain_ids(" One  two,\n\tthree ") != sum(
            map(self._plain_ids, ("One", "two,", "three")), []
        ):
            raise ValueError(
                "The tokenizer encodes white space; only one that drops it can be applied word by word."
            )

    def _plain_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        batches = (
            words.slice(start, ENCODE_BATCH_WORDS)
            for start in range(0, len(words), ENCODE_BATCH_WORDS)
        )
        return pa.concat_arrays(list(map(self._encode_joined, batches)))

    def _encode_joined(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode the space-terminated words as a single text, then map the tokens back to words by offset."""
        text = unpack_binary_array(words)[0].tobytes().decode(errors="replace")
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        space_offsets = np.flatnonzero(
            np.frombuffer(text.encode("utf-32-le"), "<u4") == ord(" ")
        )
        return to_binary_array(
            np.array(encoding.ids, ID_TYPE),
            np.append(0, np.searchsorted(token_starts, space_offsets)),
        )


@lru_cache(maxsize=1)
def word_tokenizer(definition: bytes) -> WordTokenizer:
    """Return a per-process tokenizer, so that its cache is reused across tasks."""
    return WordTokenizer(definition)
