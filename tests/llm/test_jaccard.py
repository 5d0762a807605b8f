"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
from collections import Counter

import numpy as np
import pytest

from reelwise.llm import jaccard, parcels, queries, shared_keys
from reelwise.llm.prefixes import (
    MAX_MATCHES,
    SimilarityConfig,
    choose_prefix_match_counts,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    to_row_counts,
    id_order,
    stored,
    table,
    words,
)


def brute_force(
    rows: list[tuple], shingle_size: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    shingles = []
    for _, text in rows:
        tokens = [word.encode().lower() for word in words(text)]
        starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else []
        shingles.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    components = [{i} for i in range(len(rows))]
    n_links = Counter()
    for left, right in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            n_links.update([left, right])
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    component_ids = [
        min((rows[member][0] for member in component), key=id_order)
        for component in components
    ]
    return [
        (row[0], len(shingles[i]), component_ids[i], n_links[i])
        for i, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    gen = TextGenerator(1)
    frequent_text = gen.text(90)
    passage = gen.text(70)
    long_text = gen.text(60_000)
    texts = [frequent_text] * 30 + [
        gen.edited(frequent_text, edits % 6) for edits in range(120)
    ]
    texts += [f"{passage} {gen.text(n_words)}" for n_words in range(0, 60, 2)]
    texts += itertools.accumulate([2] * 25, gen.edited, initial=gen.text(100))
    texts += [long_text, gen.edited(long_text, 500), *(gen.text(n) for n in range(40))]
    # A Jaccard similarity of 3/4 is exactly at the threshold, and 3/5 is below it.
    texts += ["a b c d e f g", "A b c d e f g h", "q r s t u v w", "q r s t u v w x y"]
    gen.random.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_TEXTS]


@pytest.fixture
def tiny_pieces(monkeypatch):
    monkeypatch.setattr(jaccard, "SETS_PER_STRIP", 4)
    monkeypatch.setattr(shared_keys, "ENTRIES_PER_BUCKET", 10_000)
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 8)


def test_components_and_link_counts_are_exact(spark, rows, tiny_pieces):
    result = jaccard.similarity_join(table(spark, rows))
    assert to_row_counts(result, *result.columns) == Counter(brute_force(rows))


def test_skipping_connected_pairs_preserves_components(spark, rows, tiny_pieces):
    result = jaccard.near_duplicate_groups(table(spark, rows), SimilarityConfig(3, 85))
    assert to_row_counts(result, *result.columns) == Counter(
        row[:3] for row in brute_force(rows, 3, 85)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, rows):
    docs = table(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    expected = {row for row, ref in zip(rows, brute_force(rows)) if ref[0] == ref[2]}
    assert deduplicated_df.columns == docs.columns
    assert to_row_counts(deduplicated_df, "doc_id", "text") == Counter(expected)


def test_empty_input_has_no_groups(spark):
    assert jaccard.similarity_join(table(spark, [])).count() == 0


def test_prefix_extension_stops_at_high_frequency_shingle():
    uniform = [2] * 40
    skewed = [2] * 12 + [10**6] * 28
    short = [2, 2]
    counts = np.array(uniform + skewed + short)
    match_counts = choose_prefix_match_counts(
        counts, np.array([40, 40, 2]), np.array([10, 10, 1])
    )
    assert match_counts.tolist() == [MAX_MATCHES, 3, 1]


def test_query_on_sample_documents(spark, sample_dir):
    result = queries.link_similar_documents(spark, sample_dir)
    expected = brute_force(stored(sample_dir, "documents", "doc_id", "text"))
    assert to_row_counts(
        result, "doc_id", "n_shingles", "component_id", "n_links"
    ) == Counter(expected)
