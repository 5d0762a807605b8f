"""Test repetition metrics against brute-force n-gram counts."""

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelwise.llm import queries
from reelwise.llm.repetition import METRICS, RepetitionRules
from reelwise.llm.suffix_array import build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    to_row_counts,
    stored,
    table,
    words,
)


def repeated_ngram_positions(tokens: list[str], n: int) -> set[int]:
    ngrams = [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]
    counts = Counter(ngrams)
    return {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(n)
    }


def expected_base_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = list(filter(words, (text or "").split("\n")))
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_ngram_positions(tokens, 5)),
    )


def expected_all_metrics(text: str | None) -> tuple:
    tokens = words(text)
    longest_repeat = next(
        n for n in range(len(tokens) + 1) if not repeated_ngram_positions(tokens, n + 1)
    )
    return (
        *expected_base_metrics(text),
        sum(len(tokens[i]) for i in repeated_ngram_positions(tokens, 3)),
        longest_repeat,
    )


@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffix_array_and_lcp_match_reference(symbols):
    order, lcp = build_suffix_array(np.array(symbols, np.int64))
    suffixes = [symbols[start:] for start in order]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    pairs = zip(suffixes, [*suffixes[1:], []])
    assert list(lcp) == [len(os.path.commonprefix(pair)) for pair in pairs]


def test_metrics_match_reference(spark):
    random_choices = TextGenerator(4).random.choices
    fragments = ["a ", "a ", "b\n", "É# ", "\n", " \n", "<c>\r\n"]
    rows = [
        *((n, "".join(random_choices(fragments, k=n % 70))) for n in range(200)),
        *EDGE_CASE_TEXTS,
    ]
    result = RepetitionRules().judge(table(spark, rows))
    expected = Counter((doc_id, *expected_all_metrics(text)) for doc_id, text in rows)
    assert to_row_counts(result, "doc_id", *METRICS) == expected


def test_each_threshold_rejects_independently(spark):
    gen = TextGenerator(5)
    phrase, passage = gen.text(5), gen.text(201)
    valid_texts = [gen.text(10), f"{phrase} {gen.text(40)} {phrase}", gen.text(300_000)]
    base_failures = [
        gen.text(9),
        f"{phrase} {gen.text(39)} {phrase}",
        "echo " * 200_000,
        None,
    ]
    extended_failures = [
        " ".join(f"buy this now {gen.word()} {gen.word()}" for _ in range(20)),
        f"{passage} {gen.text(5_000)} {passage}",
    ]
    docs = table(spark, enumerate(valid_texts + base_failures + extended_failures))
    flags = (
        RepetitionRules().judge(docs).orderBy("doc_id")["base_failed", "kept"].collect()
    )
    assert flags == [(False, True)] * 3 + [(True, False)] * 4 + [(False, False)] * 2
    filtered_df = RepetitionRules().keep(docs)
    assert filtered_df.columns == docs.columns
    assert to_row_counts(filtered_df, "doc_id", "text") == Counter(
        enumerate(valid_texts)
    )


def test_keeps_long_text_with_repeated_short_phrases(spark):
    gen = TextGenerator(6)
    text = " ".join(f"one of the {gen.word()}{n} {gen.word()}{n}" for n in range(400))
    assert RepetitionRules().judge(table(spark, [(1, text)])).first().kept


@pytest.mark.parametrize(
    "n_words, length",
    [(999, 3), (1_000, 3), (10_000, 3), (10_000, 4), (100_000, 3), (100_000, 5)],
)
def test_rejects_text_half_covered_by_short_phrase_at_any_size(spark, n_words, length):
    # Synthetic spam: one repeated phrase interleaved with unique words.
    tokens = [
        f"w{i:06}" if i // length % 2 else f"phrase{i % length}" for i in range(n_words)
    ]
    docs = table(spark, [(1, " ".join(tokens))])
    result = RepetitionRules().judge(docs).first()
    assert result.covered_fraction == pytest.approx(0.5, abs=0.01)
    assert (result.base_failed, result.kept) == (length >= 5, False)
    assert RepetitionRules().keep(docs).count() == 0


def test_coverage_of_long_texts_is_exact(spark):
    def count_covered_chars(tokens: list[str]) -> int:
        positions = set()
        for n in range(3, 8):
            ngrams = [
                tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)
            ]
            counts = Counter(ngrams)
            for i, ngram in enumerate(ngrams):
                if (counts[ngram] - 1) * 10**n > len(tokens):
                    positions.update(range(i, i + n))
        return sum(len(tokens[i]) for i in positions)

    gen = TextGenerator(8)
    vocabulary = gen.text(200).split()
    weights = [1 / rank for rank in range(1, 201)]
    sizes = (0, 50, 999, 1_000, 1_999, 2_000, 9_999, 10_000, 30_000)
    texts = {n: gen.random.choices(vocabulary, weights, k=n) for n in sizes}
    result = RepetitionRules().judge(
        table(spark, [(n, " ".join(texts[n])) for n in sizes])
    )
    expected = Counter((n, count_covered_chars(texts[n])) for n in sizes)
    assert to_row_counts(result, "doc_id", "covered_chars") == expected


def test_empty_input(spark):
    assert RepetitionRules().judge(table(spark, [])).collect() == []


def test_query_on_sample_documents(spark, medium_dir):
    result = queries.evaluate_repetition(spark, medium_dir)
    docs = stored(medium_dir, "documents", "doc_id", "text")
    expected = Counter((doc_id, *expected_base_metrics(text)) for doc_id, text in docs)
    assert to_row_counts(result, *result.columns[:6]) == expected
    assert result.filter("NOT base_failed AND NOT kept").count() < 0.01 * len(docs)
