"""Fixed-depth radix sort of suffixes, and the minimizer keys used to partition them for sorting."""

import numpy as np

from reelwise.llm import arrays
from reelwise.llm.words import Texts

DIGIT_BYTES = 8
MAX_RUN = 64

_BYTES_IN_CACHE = 2**15


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes using MSD radix sort.

    Returns the sort order and a mask over it marking the start of each group of equal suffixes.
    Each pass reads the next most significant digit of the suffixes that are still tied, and
    reorders only the groups in which it varies.
    """
    uint64_windows = arrays.sliding_uint64(data)
    order = np.arange(len(starts))
    is_start = np.arange(len(starts)) == 0
    tied = order.copy()
    suffixes = starts.copy()
    is_tie_start = is_start.copy()
    for offset in range(0, depth, DIGIT_BYTES):
        digits = uint64_windows[suffixes + offset].byteswap() >> 8 * max(
            offset + DIGIT_BYTES - depth, 0
        )
        splits = arrays.is_run_start(digits) & ~is_tie_start
        if not splits.any():
            continue
        group_ids = np.cumsum(is_tie_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[splits]] = True
        targets = np.flatnonzero(needs_sort[group_ids])
        digit_order = targets[np.argsort(digits[targets])]
        ranks = (
            np.sort(group_ids[digit_order] << 32 | np.arange(len(targets))) & 0xFFFFFFFF
        )
        sources = digit_order[ranks]
        order[tied[targets]], suffixes[targets] = (
            order[tied[sources]],
            suffixes[sources],
        )
        is_tie_start[targets] |= arrays.is_run_start(digits[sources])
        is_start[tied[targets]] = is_tie_start[targets]
        is_tied = ~arrays.is_singleton_run(is_tie_start)
        tied = tied[is_tied]
        suffixes = suffixes[is_tied]
        is_tie_start = is_tie_start[is_tied]
    return order, is_start


def has_earlier_copy(
    data: np.ndarray, starts: np.ndarray, ids: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the windows at ``starts`` that duplicate a window with a smaller id."""
    order, is_start = sort_suffixes(data, starts, window)
    sorted_ids = ids[order]
    min_ids = np.minimum.reduceat(sorted_ids, np.flatnonzero(is_start))
    is_duplicate = np.empty(len(starts), bool)
    is_duplicate[order] = sorted_ids > min_ids[np.cumsum(is_start) - 1]
    return is_duplicate


def find_anchored_runs(
    texts: Texts, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group all windows into runs of up to ``MAX_RUN`` consecutive windows with the same key.

    A window's key is its minimizer, the smallest hash among its substrings of ``anchor`` bytes, so
    equal windows have equal keys regardless of position. Returns each run's text index, start
    offset in the data, length and key.
    """
    start_chunks = [np.zeros(0, np.int64)]
    key_chunks = [np.zeros(0, np.uint64)]
    for offset in range(0, len(texts.data) - window + 1, _BYTES_IN_CACHE):
        chunk = texts.data[offset : offset + _BYTES_IN_CACHE + window - 1]
        keys = _compute_window_minimizers(chunk, window, anchor)
        is_start = arrays.is_run_start(keys)
        low, high = np.searchsorted(texts.bounds, [offset, offset + len(keys)])
        is_start[texts.bounds[low:high] - offset] = True
        starts = np.flatnonzero(is_start)
        start_chunks.append(starts + offset)
        key_chunks.append(keys[starts])
    starts = np.concatenate(start_chunks)
    keys = arrays.mix64(np.concatenate(key_chunks))
    rows = arrays.lengths_to_segment_ids(np.diff(np.searchsorted(starts, texts.bounds)))
    ends = starts + np.diff(starts, append=len(texts.data))
    ends = np.minimum(ends, texts.bounds[rows + 1] - window + 1)
    n_parts = np.maximum(-((starts - ends) // MAX_RUN), 0)
    run_ids = arrays.lengths_to_segment_ids(n_parts)
    starts = starts[run_ids] + MAX_RUN * arrays.concat_ranges(
        np.zeros_like(n_parts), n_parts
    )
    return (
        rows[run_ids],
        starts,
        np.minimum(ends[run_ids] - starts, MAX_RUN),
        keys[run_ids],
    )


def _compute_window_minimizers(
    data: np.ndarray, window: int, anchor: int
) -> np.ndarray:
    """Return the minimum hash over the ``anchor``-byte substrings of each window.

    Both the rolling hash and the sliding minimum double their width with each step.
    """
    hashes = (data + np.uint64(1)) * arrays.GOLDEN_GAMMA
    width = 1
    while width < anchor:
        step = min(width, anchor - width)
        hashes = hashes[:-step] * pow(arrays.GOLDEN_GAMMA, width, 2**64) + hashes[step:]
        width += step
    while width < window:
        step = min(width - anchor + 1, window - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes
