"""Word-level sentence boundary detection."""

from __future__ import annotations

import numpy as np

from martwright.llm.words import LINE_FEED, Words

# Punctuation that ends a sentence, and the closing quotes and brackets that may follow it.
SENTENCE_TERMINATORS = b".!?"
CLOSING_PUNCTUATION = b"\"')]"

_IS_TERMINATOR, _IS_CLOSER = (
    np.isin(np.arange(256), list(chars))
    for chars in (SENTENCE_TERMINATORS, CLOSING_PUNCTUATION)
)


def sentence_bounds(words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count.

    A sentence ends after a word with a trailing terminator, or at the end of a line or text.
    """
    last_bytes = words.raw[words.ends - 1]
    is_sentence_end = _IS_TERMINATOR[last_bytes]
    words_with_closer = np.flatnonzero(_IS_CLOSER[last_bytes])
    is_sentence_end[words_with_closer] = _IS_TERMINATOR[
        words.raw[words.ends[words_with_closer] - 2]
    ]
    words_before_newline = np.searchsorted(
        words.ends, np.flatnonzero(words.raw == LINE_FEED), side="right"
    )
    is_sentence_end[words_before_newline[words_before_newline > 0] - 1] = True
    return np.concatenate([[0], np.flatnonzero(is_sentence_end) + 1])
