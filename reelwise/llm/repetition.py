"""Quality filters that reject repetitive texts, using metrics computed from suffix arrays."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm import arrays, tasks
from reelwise.llm.suffix_array import (
    find_maximal_repeats,
    find_repeated_ngrams,
    build_suffix_array,
)
from reelwise.llm.words import Words

SYMBOLS = b"#*$%&|<>"
METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "covered_chars",
    "longest_repeat",
)

_METRICS_TYPE = pa.struct(dict.fromkeys(METRICS, pa.int64()))


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition thresholds. Words are case-sensitive and delimited by ASCII whitespace.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them
    in repeated n-grams of length ``window_words``. In addition, maximal repeats of at least
    ``min_phrase_words`` may cover up to ``max_covered_fraction`` of the word characters, and none
    may exceed ``max_repeat_words``. Every occurrence of a repeat counts, including the first.

    Longer texts repeat longer phrases by chance, so an n-gram counts only if it recurs more than
    once per ``10 ** n`` words of the text. Two occurrences are therefore enough when ``n`` is at
    least the number of digits in the text's word count, while shorter n-grams need more.
    """

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    min_phrase_words: int = 3
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 200

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the ``METRICS`` and ``covered_fraction, base_failed, kept`` per row.

        ``word_chars`` counts the code points in words, ``n_symbols`` those in ``SYMBOLS``, and
        ``n_dup_lines`` the non-blank lines that duplicate an earlier line. A null or empty text
        scores 0 on every metric and fails. Duplicate rows and null ids get no special handling.
        """
        metrics_df = docs.select("doc_id", self._measures(docs).alias("measures"))
        metrics = F.col("measures")
        return metrics_df.select(
            "doc_id",
            "measures.*",
            _covered_fraction(metrics).alias("covered_fraction"),
            self._fails_base(metrics).alias("base_failed"),
            self._passes(metrics).alias("kept"),
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that pass every rule, preserving all columns. Requires no shuffle."""
        return docs.filter(self._passes(self._measures(docs)))

    def _measures(self, docs: DataFrame) -> Column:
        compute_metrics = partial(
            _compute_metrics, self.window_words, self.min_phrase_words
        )
        metrics_udf = tasks.make_text_udf(
            docs.sparkSession, lambda: compute_metrics, _METRICS_TYPE
        )
        return metrics_udf(F.col("text").cast("string"))

    def _fails_base(self, metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > self.max_repeat_percent * metrics["n_words"]
        )
        return (metrics["n_words"] < self.min_words) | is_repetitive

    def _passes(self, metrics: Column) -> Column:
        return (
            ~self._fails_base(metrics)
            & (_covered_fraction(metrics) <= self.max_covered_fraction)
            & (metrics["longest_repeat"] <= self.max_repeat_words)
        )


def _covered_fraction(metrics: Column) -> Column:
    return metrics["covered_chars"] / F.greatest(metrics["word_chars"], F.lit(1))


def _compute_metrics(
    window_words: int, min_phrase_words: int, column: pa.Array
) -> pa.Array:
    """Compute the ``METRICS`` for each text.

    One suffix array covers the whole batch, since symbol ids are never shared between texts.
    """
    words = Words.between_spaces(column)
    texts = words.texts
    suffix_array, lcp = build_suffix_array(words.symbols())
    starts, lengths = find_maximal_repeats(suffix_array, lcp)
    longest_repeat = np.zeros(len(column), np.int64)
    np.maximum.at(longest_repeat, words.rows[starts], lengths)

    def is_covered(min_length: int | np.ndarray) -> np.ndarray:
        repeat_ends = np.zeros(len(words.starts), np.int64)
        repeat_ends[starts] = (starts + lengths) * (lengths >= min_length)
        return np.maximum.accumulate(repeat_ends) > np.arange(len(repeat_ends))

    is_char_start = words.inside & (texts.data >> 6 != 0b10)
    char_counts = np.add.reduceat(is_char_start, words.starts, dtype=np.int64)
    is_symbol = np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
    n_digits = np.searchsorted(10 ** np.arange(10), words.counts, "right")
    in_phrase = is_covered(np.maximum(n_digits, min_phrase_words)[words.rows[starts]])
    for n in range(min_phrase_words, n_digits.max(initial=0)):
        positions, counts = find_repeated_ngrams(suffix_array, lcp, n)
        frequent_starts = positions[
            (counts - 1) * 10**n > words.counts[words.rows[positions]]
        ]
        in_phrase[frequent_starts[:, None] + np.arange(n)] = True
    columns = [
        words.counts,
        arrays.sum_segments(char_counts, words.bounds),
        texts.count(is_symbol),
        _count_duplicate_lines(words),
        arrays.sum_segments(is_covered(window_words), words.bounds),
        arrays.sum_segments(char_counts * in_phrase, words.bounds),
        longest_repeat,
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_METRICS_TYPE))


def _count_duplicate_lines(words: Words) -> np.ndarray:
    lines = Words(words.texts, words.texts.data != ord("\n"))
    start_word, end_word = np.searchsorted(
        words.starts, [lines.starts, lines.starts + lines.lengths]
    )
    symbols = np.sort(lines.symbols()[end_word > start_word])
    duplicates = symbols[~arrays.is_run_start(symbols)]
    return np.bincount(duplicates >> 32, minlength=len(words.counts))
