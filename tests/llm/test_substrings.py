"""Test substring deduplication against a brute-force index of all byte windows."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelwise.llm import parcels, queries, substrings
from reelwise.llm.radix import sort_suffixes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    to_row_counts,
    id_order,
    stored,
    table,
)


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    sorted_rows = sorted(rows, key=lambda row: id_order(row[0]))
    first_doc_by_window, results = {}, []
    for doc_id, text in sorted_rows:
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + window], doc_id)
                != doc_id
            ):
                mask[start : start + window] = b"x" * window
        retained = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                retained,
                tuple(match.span() for match in re.finditer(b"x+", mask)),
            )
        )
    return results


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    gen = TextGenerator(2)
    line = gen.text(7)
    passage = gen.text(60)
    long_text = gen.text(130_000)
    texts = [f"{gen.text(n % 9)} {line} {gen.text(n % 5)}" for n in range(150)]
    texts += [gen.edited(passage, edits % 4) for edits in range(40)]
    texts += [
        long_text,
        long_text[400_000:480_000],
        "z" * 49,
        "z" * 50,
        "z" * 5_000,
        "ab" * 300,
    ]
    texts += [
        passage[:30],
        passage[30:60],
        f"{gen.text(20)} " * 3,
        "é" * 40,
        "x" + "é" * 30,
    ]
    gen.random.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_TEXTS]


@pytest.mark.parametrize("window, as_if_huge", [(50, False), (50, True), (21, True)])
def test_removes_only_substrings_seen_in_earlier_documents(
    spark, rows, monkeypatch, window, as_if_huge
):
    if as_if_huge:
        monkeypatch.setattr(substrings, "CROWDED_RUNS", 5)
        monkeypatch.setattr(substrings, "WINDOWS_PER_SORT", 10_000)
        monkeypatch.setattr(parcels, "MAX_FAN_OUT", 5)
    result = substrings.remove_repeated_substrings(table(spark, rows), window).collect()
    actual = [
        (row.doc_id, bytes(row.kept), tuple(map(tuple, row.removed))) for row in result
    ]
    assert Counter(actual) == Counter(brute_force(rows, window))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_inputs_without_text(spark, rows):
    result = substrings.remove_repeated_substrings(table(spark, rows))
    assert sorted(map(tuple, result.collect())) == [
        (doc_id, b"", []) for doc_id, _ in rows
    ]


@given(st.text("abé", min_size=30, max_size=200), st.integers(1, 30))
def test_suffixes_are_sorted_and_grouped_up_to_depth(text, depth):
    data = (text * 2).encode()
    starts = np.arange(len(data) - depth + 1)
    order, is_group_start = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    windows = [data[start : start + depth] for start in starts[order]]
    assert sorted(order) == list(starts) and windows == sorted(windows)
    assert list(is_group_start) == [
        curr != prev for curr, prev in zip(windows, [None, *windows])
    ]


def test_query_on_sample_documents(spark, sample_dir):
    expected = []
    for doc_id, retained, spans in brute_force(
        stored(sample_dir, "documents", "doc_id", "text"), 50
    ):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(retained)
        expected.append(
            (
                doc_id,
                len(retained) + n_removed,
                n_removed,
                len(spans),
                digest.hexdigest(),
            )
        )
    result = queries.remove_repeated_passages(spark, sample_dir)
    assert to_row_counts(result, *result.columns) == Counter(expected)
