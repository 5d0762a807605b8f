"""Test decontamination on injected benchmark items, and alignment against Smith-Waterman."""

import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm import queries
from reelwise.llm.alignment import GAP, MATCH, MISMATCH, align
from reelwise.llm.contamination import DecontaminationConfig
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    to_row_counts,
    stored,
    table,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=25)


def reference_alignment_score(item: list, passage: list) -> int:
    scores = defaultdict(int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal = scores[i - 1, j - 1] + (
                MATCH if item_token == passage_token else MISMATCH
            )
            scores[i, j] = max(
                0, diagonal, scores[i - 1, j] + GAP, scores[i, j - 1] + GAP
            )
    return max(scores.values(), default=0)


@settings(deadline=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), max_size=8))
def test_alignment_score_and_span(pairs):
    sliced = [
        pa.array([[9], *[pair[side] for pair in pairs]], pa.list_(pa.int64()))[1:]
        for side in (0, 1)
    ]
    for (item, passage), score, start, end in zip(pairs, *align(*sliced), strict=True):
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


@pytest.fixture(scope="module")
def planted() -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Synthetic benchmark items, contaminated documents and clean documents."""
    gen = TextGenerator(7)
    item = gen.text(30)
    frequent_item = gen.text(20)
    long_item = gen.text(400)
    reworded = [
        gen.word() if i % 5 == 4 else word for i, word in enumerate(item.split())
    ]
    contaminated_texts = [
        f"{gen.text(11)} {item} {gen.text(50)}",
        f"{gen.text(150_000)} “{item.upper().replace(' ', ', ')}”",
        f"{gen.text(9)} {' '.join(reworded)}",
        f"{gen.edited(item, 5)} {gen.text(300)} {frequent_item}",
        " ".join(long_item.split()[100:113]),
        *[f"{gen.text(n % 7)} {frequent_item}" for n in range(300)],
    ]
    clean = [gen.text(n * 10) for n in range(30)]
    clean += [" ".join(item.split()[::-1]), " ".join(item.split()[:8]), "too short"]
    items = [
        (4, item),
        (9, item),
        (5, frequent_item),
        (None, long_item),
        (6, None),
        (7, "too short"),
    ]
    contaminated = [
        *enumerate(contaminated_texts),
        (None, item),
        (0, contaminated_texts[0]),
    ]
    return (
        items,
        contaminated,
        [*enumerate(clean, 1_000), (1, gen.text(40)), *EDGE_CASE_TEXTS],
    )


def test_detects_and_locates_contamination(spark, planted):
    items, contaminated, clean = planted
    docs = table(spark, contaminated + clean)
    benchmark = table(spark, items, "item_id text")
    result = DecontaminationConfig().judge(docs, benchmark).collect()
    expected = [(row[0], True) for row in contaminated] + [
        (row[0], False) for row in clean
    ]
    assert Counter(row[:2] for row in result) == Counter(expected)
    matches = {row.doc_id: row[2:] for row in result if row.contaminated}
    assert matches[0] == (1, 4, 1.0, 11, 41) and matches[1] == (
        1,
        4,
        1.0,
        150_000,
        150_030,
    )
    assert matches[2][2] == pytest.approx(43 / 60) and matches[3][:3] == (2, 5, 1.0)


def test_keeps_clean_rows_and_preserves_columns(spark, planted):
    items, contaminated, clean = planted
    docs = table(spark, contaminated + clean)
    clean_df = DecontaminationConfig().keep_clean(
        docs, table(spark, items, "item_id text")
    )
    assert clean_df.columns == docs.columns
    assert to_row_counts(clean_df, "doc_id", "text") == Counter(clean)


def test_detects_exact_ngram_match_of_common_words(spark):
    common_words = [f"common{n}" for n in range(20)]
    item = " ".join([*[f"rare{n}" for n in range(30)], *common_words])
    excerpts = [(i, " ".join(common_words[i : i + 13])) for i in range(8)]
    clean = [
        (100, " ".join(common_words[::-1] * 5_000)),
        (101, " ".join(common_words[:12])),
    ]
    benchmark = table(spark, [(1, item)], "item_id text")
    clean_df = DecontaminationConfig().keep_clean(
        table(spark, excerpts + clean), benchmark
    )
    assert to_row_counts(clean_df, "doc_id", "text") == Counter(clean)


@pytest.mark.parametrize("n_items", [20, 21, 500])
def test_detects_edited_copy_when_many_items_share_a_template(spark, n_items):
    gen = TextGenerator(11)
    prefix, suffix = gen.text(15), gen.text(15)
    items = [(n, f"{prefix} number{n} {suffix}") for n in range(n_items)]
    docs = [(1, f"{prefix} other {suffix}"), (2, items[-1][1]), (3, gen.text(40))]
    result = DecontaminationConfig().judge(
        table(spark, docs), table(spark, items, "item_id text")
    )
    rows_by_id = {row.doc_id: row for row in result.collect()}
    assert [rows_by_id[n].similarity for n in (1, 2, 3)] == pytest.approx(
        [59 / 62, 1, 0]
    )
    assert rows_by_id[2].item_id == n_items - 1


@pytest.mark.parametrize("n_items", [20, 21, 500])
def test_shared_spans_below_exact_match_length_match_all_items(spark, n_items):
    # The items and their edited copies are synthetic.
    gen = TextGenerator(12)
    prefix, suffix = gen.text(12), gen.text(12)
    items = [(n, f"{prefix} number{n} {suffix}") for n in range(n_items)]
    clean = [(3, gen.text(40)), (4, prefix)]
    docs = table(spark, [(1, f"{prefix} other {suffix}"), (2, items[-1][1]), *clean])
    benchmark = table(spark, items, "item_id text")
    assert sorted(DecontaminationConfig().judge(docs, benchmark).collect()) == [
        (1, True, n_items, 0, 47 / 50, 0, 25),
        (2, True, n_items, n_items - 1, 1.0, 0, 25),
        *[(doc_id, False, 0, None, 0.0, None, None) for doc_id, _ in clean],
    ]
    assert to_row_counts(
        DecontaminationConfig().keep_clean(docs, benchmark), "doc_id", "text"
    ) == Counter(clean)


def test_exact_match_of_common_words_counts_every_matching_item(spark):
    common_words = [f"common{n}" for n in range(13)]
    items = [(n, " ".join([*common_words, *[f"number{n}"] * 3])) for n in range(30)]
    docs = table(
        spark, [(1, " ".join(common_words)), (2, " ".join(common_words[::-1] * 5_000))]
    )
    result = DecontaminationConfig().judge(docs, table(spark, items, "item_id text"))
    assert to_row_counts(result, "doc_id", "n_items") == Counter([(1, 30), (2, 0)])


def test_drops_copy_matching_one_of_many_items_sharing_a_seed(spark):
    # By construction, the copy's only intact trigrams are those shared by all items.
    prefix = TextGenerator(13).text(6)
    unique_words = [[f"item{n}word{i}" for i in range(14 + n)] for n in range(25)]
    edited = ["other" if i % 3 == 0 else word for i, word in enumerate(unique_words[7])]
    items = [(n, " ".join([prefix, *words])) for n, words in enumerate(unique_words)]
    docs = table(spark, [(1, " ".join([prefix, *edited])), (2, prefix)])
    clean_df = DecontaminationConfig().keep_clean(
        docs, table(spark, items, "item_id text")
    )
    assert to_row_counts(clean_df, "doc_id", "text") == Counter([(2, prefix)])


def test_detects_all_copied_items_in_long_text_with_many_seeds(spark):
    items = [[f"item{n}word{i}" for i in range(20 + n % 7)] for n in range(2_000)]
    seed_words = [word for item in items for word in item[:3]]
    copied_words = [word for item in items[::2] for word in item]
    docs = table(spark, [(1, " ".join([*seed_words, *copied_words, *seed_words]))])
    benchmark = table(
        spark, [(n, " ".join(item)) for n, item in enumerate(items)], "item_id text"
    )
    result = DecontaminationConfig().judge(docs, benchmark).collect()
    assert result == [(1, True, 1_000, 0, 1.0, 6_000, 6_020)]


@pytest.mark.parametrize("docs, items", [([], EDGE_CASE_TEXTS), (EDGE_CASE_TEXTS, [])])
def test_empty_inputs(spark, docs, items):
    result = DecontaminationConfig().judge(
        table(spark, docs), table(spark, items, "item_id text")
    )
    assert [row.contaminated for row in result.collect()] == [False] * len(docs)


def test_query_on_sample_documents(spark, medium_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(text) for (text,) in stored(medium_dir, "benchmark", "text")]
    docs = stored(medium_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, any(map(normalize(text).__contains__, items))) for doc_id, text in docs
    ]
    result = queries.detect_contamination(spark, medium_dir)
    assert to_row_counts(result, "doc_id", "contaminated") == Counter(expected)
