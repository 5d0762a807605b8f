"""Test source mixing against hand-calculated word budgets."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelwise.llm import mixing, queries
from reelwise.llm.mixing import MixConfig
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    to_row_counts,
    stored,
    table,
    words,
)
from tests.support import as_if_huge

COLUMNS = "doc_id text source"

# In code point order the sources are B, a, b, é and null, so their weights are 5, 2, 1, 5 and 2.
# Of 10,000 words, B is capped at 300, é at 0 and a at 3,600; b and null split the remaining 6,100.
SIZES = {"B": 100, "a": 1_200, "b": 7_000, "é": 0, None: 1_700}
TARGETS = {"B": 300, "a": 3_600, "b": 6_100 / 3, "é": 0, None: 12_200 / 3}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    gen = TextGenerator(8)
    sources = [source for source, size in SIZES.items() for _ in range(size // 50)]
    rows = [(n, gen.text(50), source) for n, source in enumerate(sources)]
    duplicates = [(None, *rows[-1][1:])] * 20
    return [*rows[:-20], *duplicates, (1, None, "é"), (2, " ", "é"), (3, "", "b")]


def sum_sampled_by_source(rows) -> Counter:
    totals = Counter()
    for source, n_words in rows:
        totals[source] += n_words
    return totals


def test_samples_exact_budget_from_each_source(spark, rows):
    plan = MixConfig((5, 2, 1)).plan(table(spark, rows, COLUMNS)).collect()
    assert len(plan) == len(rows)
    assert {row.source: row.source_size for row in plan} == SIZES
    assert {row.source: row.target for row in plan} == pytest.approx(TARGETS)
    budgets = Counter({source: round(target) for source, target in TARGETS.items()})
    assert sum_sampled_by_source((row.source, row.taken) for row in plan) == budgets
    for row in plan:
        epochs = budgets[row.source] // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size


def test_sampling_depends_on_seed_not_row_order_or_partitioning(
    spark, rows, monkeypatch
):
    def sample(rows: list[tuple], seed: int) -> Counter:
        return to_row_counts(
            MixConfig((5, 2, 1), seed=seed).plan(table(spark, rows, COLUMNS)),
            "doc_id",
            "taken",
        )

    baseline = sample(rows, seed=0)
    monkeypatch.setattr(mixing, "RANGES_PER_TASK", 13)
    assert sample(rows[::-1], seed=0) == baseline != sample(rows, seed=1)


def test_mix_upsamples_and_truncates_rows(spark, rows):
    docs = table(spark, rows, COLUMNS).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    mixed = MixConfig({"B": 1, None: 3}, scale=0.1).apply(docs)
    assert mixed.dtypes == docs.dtypes
    mixed_rows = mixed.collect()
    totals = sum_sampled_by_source(
        (row.source, len(words(row.text))) for row in mixed_rows
    )
    assert totals == {"B": 250, None: 750}
    assert all(row.n_chars == len(row.text) for row in mixed_rows)


def test_mix_matches_plan_without_broadcast_joins(spark, rows):
    mix = MixConfig((5, 2, 1))
    docs = table(spark, rows, COLUMNS)
    planned = sum_sampled_by_source(
        (row.doc_id, row.taken) for row in mix.plan(docs).collect()
    )
    with as_if_huge(spark):
        mixed = mix.apply(docs).collect()
    assert (
        sum_sampled_by_source((row.doc_id, len(words(row.text))) for row in mixed)
        == planned
    )


def test_duplicate_rows_at_cutoff_consume_remaining_budget_sequentially(spark):
    mix = MixConfig([1], scale=1.35)
    docs = table(spark, [(1, "a b c d", "x")] * 10, COLUMNS)
    assert to_row_counts(mix.plan(docs), "taken") == {(8,): 3, (6,): 1, (4,): 6}
    assert to_row_counts(mix.apply(docs), "text") == {("a b c d",): 13, ("a b",): 1}


def test_texts_are_not_shuffled(spark, sample_dir, capsys):
    queries.STANDARD_MIX.apply(queries.read_corpus(spark, sample_dir)).explain()
    assert " Exchange " not in capsys.readouterr().out


def test_long_text_is_truncated_to_budget(spark):
    text = f" {TextGenerator(9).text(200_000)}\n"
    mixed = MixConfig([1], scale=1.5).apply(table(spark, [(1, text, "a")], COLUMNS))
    assert to_row_counts(mixed, "text") == {
        (text,): 1,
        (f" {' '.join(text.split()[:100_000])}",): 1,
    }


@pytest.mark.parametrize("texts", [[], [(1, None)], EDGE_CASE_TEXTS])
def test_single_source_is_sampled_for_one_epoch(spark, texts):
    plan = MixConfig((5, 2, 1)).plan(
        table(spark, [(*row, None) for row in texts], COLUMNS)
    )
    assert to_row_counts(plan, "doc_id", "taken") == Counter(
        (row[0], len(words(row[1]))) for row in texts
    )


def test_query_on_sample_documents(spark, medium_dir):
    plan = queries.plan_source_mix(spark, medium_dir).collect()
    docs = stored(medium_dir, "documents", "doc_id", "text")
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: len(words(text)) for doc_id, text in docs
    }
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan))
    sampled_totals = sum_sampled_by_source((row.source, row.taken) for row in plan)
    assert sampled_totals == pytest.approx(targets, abs=0.5)
