"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    to_row_counts,
    table,
    words,
)


def write_inputs(spark, folder, docs: list[tuple], items: list[tuple]) -> str:
    table(spark, docs, "doc_id text source").write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, items, "item_id text").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_applies_every_stage(spark, tmp_path):
    gen = TextGenerator(10)
    item = gen.text(25)
    clean = [(n, gen.text(100), "ab"[n % 2]) for n in range(20)]
    clean += [(20, gen.text(50_000), None)]
    bad_rows = [
        (21, "buy now " * 50, "a"),
        (22, clean[3][1], "a"),
        (23, gen.edited(clean[4][1], 1), "b"),
        (24, f"{gen.text(60)} {item}", "b"),
    ]
    edge_cases = [(*row, None) for row in EDGE_CASE_TEXTS]
    data_dir = write_inputs(spark, tmp_path, clean + bad_rows + edge_cases, [(1, item)])
    index = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    assert all(df.dtypes == input_dtypes for df in stage_dfs[:-1])
    filtered, deduplicated, decontaminated, mixed, _ = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert filtered == Counter(
        [*range(21), 22, 23, 24, 9_007, 9_007, 9_007, None, None]
    )
    assert deduplicated == Counter([*range(21), 24, 9_007, 9_007, None])
    assert decontaminated == deduplicated - Counter([24])
    assert all(mixed[doc_id] == 3 for doc_id in range(20))
    words_before, words_after = (
        sum(len(words(row.text)) for row in df.collect()) for df in stage_dfs[2:4]
    )
    assert words_before == words_after
    assert to_row_counts(index, "doc_id") == to_row_counts(stage_dfs[3], "doc_id")
    assert list(tmp_path.glob("out/tokens/*.tokens"))


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [])).count() == 0
    )
