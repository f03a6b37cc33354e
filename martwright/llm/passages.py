"""Fixed-length sliding word windows, each with an anchor hash that identical windows share regardless of position.

The anchor is a minimizer: the minimum hash of the shorter word n-grams in the window. Adjacent windows usually share
one, so a text has far fewer anchors than words. Matching anchors identify candidates, not confirmed duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from martwright.llm.batches import HASH_MULTIPLIER, concat_ranges, run_bounds
from martwright.llm.words import Words


class WordWindows:
    """Sliding windows of ``length`` words over a column of texts, ordered by text and position.

    Attributes:
        starts: Index of each window's first word.
        texts: Index of the text that contains each window.
        anchors: Anchor hash of each window.
    """

    def __init__(self, words: Words, length: int):
        window_counts = np.maximum(np.diff(words.first) - length + 1, 0)
        ngram_size = length // 3 + 1
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.distinct.dictionary.to_pylist()),
            np.uint64,
        )
        self._hashes = word_hashes[words.distinct.indices.to_numpy()]
        self._length = length
        self.starts = concat_ranges(words.first[:-1], window_counts)
        self.texts = np.repeat(np.arange(len(window_counts)), window_counts)
        min_hashes = _sliding_minima(
            _sliding_hashes(self._hashes, ngram_size), length - ngram_size + 1
        )
        self.anchors = min_hashes[self.starts].view(np.int64)

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, stop and anchor of each word span covered by consecutive windows with the same anchor."""
        bounds = np.sort(np.union1d(run_bounds(self.anchors), run_bounds(self.texts)))
        return (
            self.starts[bounds[:-1]],
            self.starts[bounds[1:] - 1] + self._length,
            self.anchors[bounds[:-1]],
        )

    def anchored_at(self, anchors: pa.ListArray) -> np.ndarray:
        """Return a mask that includes every window whose anchor is in its text's list of ``anchors``."""
        lookup_keys = _salt_hashes_by_text(
            anchors.flatten().to_numpy(), pc.list_parent_indices(anchors).to_numpy()
        )
        return _is_in(_salt_hashes_by_text(self.anchors, self.texts), lookup_keys)

    def recurring(self) -> np.ndarray:
        """Return a mask that includes every window that occurs more than once in the same text."""
        keys = _salt_hashes_by_text(
            _sliding_hashes(self._hashes, self._length)[self.starts], self.texts
        )
        sorted_keys = np.sort(keys)
        return _is_in(keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])

    def chosen(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop word indices of the windows selected by ``mask``."""
        return self.starts[mask], self.starts[mask] + self._length


def _sliding_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash, modulo 2**64, over each window of ``width`` consecutive hashes."""
    powers, inverses = (
        np.cumprod(
            np.full(len(hashes), pow(int(HASH_MULTIPLIER), exponent, 2**64), np.uint64)
        )
        for exponent in (1, -1)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    window_sums = prefix_sums[width:] - prefix_sums[:-width]
    return window_sums * inverses[: len(window_sums)]


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each window of ``width`` consecutive values, doubling the covered width at each step."""
    covered_width = 1
    while step := min(covered_width, width - covered_width):
        values = np.minimum(values[:-step], values[step:])
        covered_width = covered_width + step
    return values


def _salt_hashes_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    return hashes.view(np.uint64) + text_indices.astype(np.uint64) * HASH_MULTIPLIER


def _is_in(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(keys), pa.array(lookup_keys)).to_numpy(
        zero_copy_only=False
    )
