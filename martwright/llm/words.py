"""Vectorised word splitting for batches of texts, without allocating a Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.batches import (
    HASH_MULTIPLIER,
    to_binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    sliding_byte_windows,
)

TAB, LINE_FEED, CARRIAGE_RETURN, SPACE = b"\t\n\r "
SLOT_BITS = 22
MAX_PROBES = 6


class Words:
    """The words in a text column, indexed consecutively across all texts.

    Attributes:
        raw: The concatenated bytes of the texts, with a line feed appended to each.
        text_starts: The start offset of each text in ``raw``, followed by the length of ``raw``.
        starts, ends: The start and end offsets of each word in ``raw``.
        first: The index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array):
        content, offsets = unpack_binary_array(texts)
        self.raw = np.insert(content, offsets[1:], LINE_FEED)
        self.text_starts = offsets + np.arange(len(offsets))
        self._in_word = (self.raw != SPACE) & (
            (self.raw < TAB) | (self.raw > CARRIAGE_RETURN)
        )
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """The concatenated words, each followed by one space, and their start offsets."""
        keep_mask = self._in_word.copy()
        keep_mask[1:] |= self._in_word[:-1]
        content = self.raw[keep_mask]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        content[offsets[1:] - 1] = SPACE
        return content, offsets

    @cached_property
    def distinct(self) -> pa.DictionaryArray:
        """The dictionary-encoded words, each including its trailing space."""
        return to_binary_array(*self.spaced).dictionary_encode()


class WordIndex:
    """A fixed-size hash index over ``words`` that supports batch lookups.

    Intended as a cache: there are no false positives, but a word is not found if all its probe slots were occupied.
    """

    def __init__(self, words: pa.LargeBinaryArray):
        self.words = words[:0]
        self._slots = np.full((1 << SLOT_BITS) + MAX_PROBES, -1, np.int32)
        self.extend(words)

    def find(self, words: pa.LargeBinaryArray) -> np.ndarray:
        """Return each word's position in ``self.words``, or -1 if it is not found."""
        positions = np.full(len(words), -1)
        pending = np.arange(len(words))
        slots = _hash_to_slots(words)
        for probe in range(MAX_PROBES):
            candidates = self._slots.take(slots.take(pending) + probe)
            pending = pending[candidates >= 0]
            candidates = candidates[candidates >= 0]
            is_match = pc.equal(
                self.words.take(candidates), words.take(pending)
            ).to_numpy(zero_copy_only=False)
            positions[pending[is_match]], pending = (
                candidates[is_match],
                pending[~is_match],
            )
        return positions

    def extend(self, words: pa.LargeBinaryArray) -> None:
        pending = np.arange(len(self.words), len(self.words) + len(words))
        slots = _hash_to_slots(words)
        for _ in range(MAX_PROBES):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            has_collision = self._slots[slots] != pending
            pending = pending[has_collision]
            slots = slots[has_collision] + 1
        self.words = pa.concat_arrays([self.words, words])


def _hash_to_slots(words: pa.LargeBinaryArray) -> np.ndarray:
    """Map each word to a slot by hashing its length and its first and last eight bytes."""
    content, offsets = unpack_binary_array(words)
    windows = sliding_byte_windows(content)
    lengths = np.diff(offsets)
    width = np.minimum(lengths, 8)
    prefix, suffix = (
        windows[end] >> (64 - 8 * width).astype(np.uint64)
        for end in (offsets[:-1] + width, offsets[1:])
    )
    mixed = (prefix + lengths.astype(np.uint64)) * HASH_MULTIPLIER
    return (
        ((mixed ^ mixed >> 32) + suffix) * HASH_MULTIPLIER >> 64 - SLOT_BITS
    ).astype(np.int64)
