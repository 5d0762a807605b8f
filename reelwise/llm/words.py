"""Array representations of texts and words for vectorized processing of document batches."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    hash_segments,
    lengths_to_segment_ids,
)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte array. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def is_space(self) -> np.ndarray:
        """Return a byte mask of ASCII whitespace: space, and tab through carriage return."""
        return (self.data == ord(" ")) | _in_char_range(self.data, "\t", "\r")

    def is_alphanumeric(self) -> np.ndarray:
        """Return a byte mask of ASCII letters, digits and non-ASCII characters.

        Latin-1 symbols and the General Punctuation block, such as curly quotes, are excluded.
        """
        data = self.data
        mask = (
            (data >= 0x80)
            | _in_char_range(data | 0x20, "a", "z")
            | _in_char_range(data, "0", "9")
        )
        latin1_symbols = np.flatnonzero(data == 0xC2)
        punctuation = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] >> 1 == 0x40))
        for starts, width in ((latin1_symbols, 2), (punctuation, 3)):
            mask.put(starts[:, None] + np.arange(width), False, mode="clip")
        return mask


class Words:
    """Words, defined as contiguous runs of bytes in ``word_mask`` and indexed across all texts."""

    def __init__(self, texts: Texts, word_mask: np.ndarray):
        self.texts, self.inside = texts, word_mask
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[texts.bounds] = False
        self.starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        self.lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - self.starts
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    @classmethod
    def between_spaces(cls, column: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        texts = Texts.of(column)
        return cls(texts, ~texts.is_space())

    @classmethod
    def normalized(cls, column: pa.Array) -> "Words":
        """Split valid UTF-8 texts into lowercase words, dropping punctuation."""
        texts = Texts.of(pc.utf8_lower(column))
        return cls(texts, texts.is_alphanumeric())

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_segment_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across tasks."""
        return hash_segments(self.texts.data, self.starts, self.lengths)

    def symbols(self) -> np.ndarray:
        """Return an integer id for each word that uniquely identifies its (text, word) pair."""
        words = to_binary_array(self.texts.data[self.inside], self.lengths)
        return self.rows << 32 | words.dictionary_encode().indices.to_numpy()

    def grams(self, n: int, keep_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of each word n-gram within a text.

        With ``keep_short``, a non-empty text of fewer than ``n`` words counts as a single n-gram.
        """
        indices = np.arange(len(self.starts))
        n_remaining = self.bounds[1:][self.rows] - indices
        padded = np.concatenate([self.hashes, np.zeros(n, np.uint64)])
        hashes = self.hashes
        for shift in range(1, n):
            hashes = hashes * GOLDEN_GAMMA + padded[shift : shift + len(indices)] * (
                shift < n_remaining
            )
        is_ngram_start = n_remaining >= n
        if keep_short:
            is_ngram_start[self.bounds[:-1][self.counts > 0]] = True
        return indices[is_ngram_start], hashes[is_ngram_start]


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))
