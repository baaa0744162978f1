"""Counts that describe whole texts, computed for many texts at once.

``Page`` holds a slice of texts; each count is worked out when first asked
for and kept, so several rules share the work.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from propensity.llm.wordhash import Words, mix, split_words, window_hashes, whole_windows, word_hashes

_SYMBOL, _LETTER, _UPPER, _DIGIT, _END = (np.zeros(256, dtype=bool) for _ in range(5))
_SYMBOL[list(b"#*$%&|<>")] = True
_LETTER[[*range(65, 91), *range(97, 123), *range(0xC3, 0xF5)]] = True
_UPPER[65:91] = True
_DIGIT[48:58] = True
_END[list(b".,!?:;\"')")] = True


#: Words among which repetition is judged.
BLOCK_WORDS = 1_000


class Page:
    """A slice of texts; all counts are arrays with one value per text."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.words: Words = split_words(texts)

    def _bytes(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes per text."""
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[self.words.offsets])

    def _words(self, marked: np.ndarray) -> np.ndarray:
        """Marked words per text."""
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[self.words.bounds])

    def _in_words(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes per word."""
        sums = np.concatenate([[0], np.cumsum(marked)])
        return sums[self.words.ends] - sums[self.words.starts]

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.words.bounds)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Characters in words; a character starts with a byte that is no continuation."""
        chars = self._in_words((self.words.data & 0xC0) != 0x80)
        return np.diff(np.concatenate([[0], np.cumsum(chars)])[self.words.bounds])

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._bytes(_SYMBOL[self.words.data])

    @cached_property
    def n_letter_words(self) -> np.ndarray:
        return self._words(self._in_words(_LETTER[self.words.data]) > 0)

    @cached_property
    def n_capital_words(self) -> np.ndarray:
        """Words of two letters or more without a small ASCII letter."""
        data = self.words.data
        small = self._in_words(_LETTER[data] & ~_UPPER[data] & (data < 128))
        return self._words((self._in_words(_UPPER[data]) > 1) & (small == 0))

    @cached_property
    def n_odd_endings(self) -> np.ndarray:
        """Words that end neither in a letter, a digit nor a sentence's punctuation."""
        last = self.words.data[self.words.ends - 1]
        return self._words(~(_LETTER[last] | _DIGIT[last] | _END[last] | (last >= 128)))

    @cached_property
    def n_shouted_words(self) -> np.ndarray:
        """Words that end in two exclamation marks."""
        data, last = self.words.data, self.words.ends - 1
        return self._words((data[last] == 0x21) & (data[last - 1] == 0x21) & (last > self.words.starts))

    @cached_property
    def n_digits(self) -> np.ndarray:
        return self._bytes(_DIGIT[self.words.data])

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of every line that has a word."""
        data, offsets = self.words.data, self.words.offsets
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:] = data == 0x0A
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:].copy()
        ends -= data[ends - 1] == 0x0A
        has = np.searchsorted(self.words.starts, ends) > np.searchsorted(self.words.starts, starts)
        starts, ends = starts[has], ends[has]
        return starts, ends, np.searchsorted(offsets, starts, side="right") - 1

    @cached_property
    def n_lines(self) -> np.ndarray:
        return np.bincount(self._lines[2], minlength=len(self.texts))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their text."""
        starts, ends, text = self._lines
        if not len(starts):
            return np.zeros(len(self.texts), dtype=np.int64)
        keys = word_hashes(Words(starts, ends, self.words.bounds, self.words.data, self.words.offsets))
        _, first = np.unique(keys ^ mix(text.astype(np.uint64)), return_index=True)
        return self.n_lines - np.bincount(text[first], minlength=len(self.texts))

    @cached_property
    def n_closed_lines(self) -> np.ndarray:
        """Lines that end in punctuation."""
        _, ends, text = self._lines
        return np.bincount(text[_END[self.words.data[ends - 1]]], minlength=len(self.texts))

    @cached_property
    def hashes(self) -> np.ndarray:
        return word_hashes(self.words)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words in three-word windows that occur twice or more in their text."""
        n = len(self.hashes)
        at = np.flatnonzero(whole_windows(self.words.bounds, 3, n))
        text = self.words.document_of_word()[at]
        keys = window_hashes(self.hashes, 3)[at] ^ mix(text.astype(np.uint64))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = at[order][np.append(same, False) | np.append(False, same)] if len(at) else at
        marked = np.zeros(n + 2, dtype=bool)
        for step in range(3):
            marked[again + step] = True
        return self._words(marked[:n])

    @cached_property
    def n_distinct_words(self) -> np.ndarray:
        """Distinct words of each block of ``BLOCK_WORDS`` words, added up, so that their share does not fall with length."""
        text = self.words.document_of_word()
        block = (np.arange(len(text)) - self.words.bounds[text]) // BLOCK_WORDS
        _, first = np.unique(self.hashes ^ mix((text.astype(np.uint64) << np.uint64(32)) + block.astype(np.uint64)), return_index=True)
        return np.bincount(text[first], minlength=len(self.texts))
