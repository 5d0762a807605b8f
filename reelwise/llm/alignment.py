"""Batched Smith-Waterman local alignment of word sequences."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

MATCH = 2
MISMATCH = -1
GAP = -1


class Alignments(NamedTuple):
    """Each pair's best local alignment score and the matching word span in its passage."""

    scores: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class _Sequences(NamedTuple):
    """Slices of ``words`` that start at the offsets in ``firsts`` and run forwards or backwards."""

    words: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    step: int = 1

    @classmethod
    def of(cls, list_array: pa.ListArray, rows: np.ndarray) -> "_Sequences":
        offsets = list_array.offsets.to_numpy()
        return cls(list_array.values.to_numpy(), offsets[rows], np.diff(offsets)[rows])

    def backwards_from(self, ends: np.ndarray) -> "_Sequences":
        return _Sequences(self.words, self.firsts + ends - 1, ends, step=-1)

    def padded(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a padded matrix with one sequence per row, and a mask of non-padding cells."""
        positions = np.arange(self.lengths.max())
        is_word = positions < self.lengths[:, None]
        return (
            self.words[(self.firsts[:, None] + self.step * positions) * is_word],
            is_word,
        )


def align(items: pa.ListArray, passages: pa.ListArray) -> Alignments:
    """Align each item with its passage. A reverse pass from the best end position finds the start.

    Pairs are bucketed by length, within a factor of two, to limit padding.
    """
    result = Alignments(*np.zeros((3, len(items)), np.int64))
    lengths = items.value_lengths().to_numpy() + passages.value_lengths().to_numpy()
    _, length_buckets = np.frexp(lengths)
    for bucket in np.unique(length_buckets):
        rows = np.flatnonzero(length_buckets == bucket)
        item = _Sequences.of(items, rows)
        passage = _Sequences.of(passages, rows)
        scores, item_ends, ends = _find_best_cells(item, passage)
        _, _, span_lengths = _find_best_cells(
            item.backwards_from(item_ends), passage.backwards_from(ends)
        )
        result.scores[rows], result.starts[rows], result.ends[rows] = (
            scores,
            ends - span_lengths,
            ends,
        )
    return result


def _find_best_cells(items: _Sequences, passages: _Sequences) -> tuple[np.ndarray, ...]:
    """Return each pair's highest score with its row and column, taking the first cell on ties.

    The scoring matrix is held in memory one row at a time. Padding never matches, so it cannot
    produce the highest score.
    """
    (item_words, item_mask), (passage_words, passage_mask) = (
        items.padded(),
        passages.padded(),
    )
    n_pairs, width = passage_words.shape
    gap_penalties = GAP * np.arange(width + 1, dtype=np.int32)
    scores = np.zeros((n_pairs, width + 1), np.int32)
    best_scores, best_rows, best_columns = np.zeros((3, n_pairs), np.int64)
    for row in range(item_words.shape[1]):
        matches = (
            (passage_words == item_words[:, [row]]) & passage_mask & item_mask[:, [row]]
        )
        diagonal = scores[:, :-1] + np.where(
            matches, np.int32(MATCH), np.int32(MISMATCH)
        )
        scores[:, 1:] = np.maximum(np.maximum(diagonal, scores[:, 1:] + GAP), 0)
        # The gap penalty is linear, so horizontal gaps reduce to a running maximum.
        scores = np.maximum.accumulate(scores - gap_penalties, axis=1) + gap_penalties
        row_max = scores.max(axis=1)
        is_better = row_max > best_scores
        best_scores[is_better], best_rows[is_better] = row_max[is_better], row + 1
        best_columns[is_better] = scores[is_better].argmax(axis=1)
    return best_scores, best_rows, best_columns
