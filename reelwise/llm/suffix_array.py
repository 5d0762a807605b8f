"""Build suffix arrays over word ids and use them to find maximal repeats."""

import numpy as np

from reelwise.llm.arrays import is_singleton_run, is_run_start


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) length with the next.

    Prefix doubling refines the ranks of the suffixes that are still tied. The ranks from each
    iteration are then used to compute the LCP lengths by binary lifting.
    """
    n = len(symbols)
    suffixes = np.argsort(symbols)
    positions = np.arange(n)
    is_start = is_run_start(symbols[suffixes])
    ranks, rank_levels = np.zeros(n + 1, np.int32), []
    while len(positions):
        ranks = ranks.copy()
        ranks[suffixes[positions]] = np.maximum.accumulate(positions * is_start) + 1
        positions = positions[~is_singleton_run(is_start)]
        tied = suffixes[positions]
        keys = ranks[tied].astype(np.int64) << 32 | ranks[tied + 2 ** len(rank_levels)]
        key_order = np.argsort(keys)
        suffixes[positions], is_start = tied[key_order], is_run_start(keys[key_order])
        rank_levels.append(ranks)

    matching_pairs = np.flatnonzero(symbols[suffixes[:-1]] == symbols[suffixes[1:]])
    left = suffixes[matching_pairs]
    right = suffixes[matching_pairs + 1]
    for level in reversed(range(len(rank_levels) - 1)):
        same_rank = np.flatnonzero(
            rank_levels[level][left] == rank_levels[level][right]
        )
        left[same_rank] += 2**level
        right[same_rank] += 2**level
    lcp = np.zeros(n, np.int64)
    lcp[matching_pairs] = left - suffixes[matching_pairs]
    return suffixes, lcp


def find_maximal_repeats(
    suffixes: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal repeat occurrence not contained in a longer one.

    The deepest LCP interval containing a suffix gives the longest repeat that starts there, which
    can't be extended to the right. It can be extended to the left if and only if the repeat that
    starts one symbol earlier is longer.
    """
    repeat_lengths = np.empty(len(suffixes), np.int64)
    repeat_lengths[suffixes] = np.maximum(lcp, np.roll(lcp, 1))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, repeat_lengths[starts]


def find_repeated_ngrams(
    suffixes: np.ndarray, lcp: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each occurrence of a repeated n-gram, and that n-gram's frequency."""
    is_start = np.roll(lcp, 1) < n
    positions = np.flatnonzero(~is_singleton_run(is_start))
    counts = np.diff(np.flatnonzero(is_start[positions]), append=len(positions))
    return suffixes[positions], np.repeat(counts, counts)
