"""Test extendible hashing against a reference that splits buckets recursively."""

from collections import Counter

import pytest

from reelwise.llm import queries, sharding
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    to_row_counts,
    stored,
    table,
)

SHARD_SIZE_LIMIT = 2_000


def split(hashed_rows: list[tuple[str, int, int]], prefix: str = "") -> dict[int, str]:
    bucket = [row for row in hashed_rows if row[0].startswith(prefix)]
    if len(bucket) <= 1 or sum(size for _, _, size in bucket) <= SHARD_SIZE_LIMIT:
        return {doc_id: f"h{prefix}" for _, doc_id, _ in bucket}
    return split(bucket, f"{prefix}0") | split(bucket, f"{prefix}1")


def get_shard_assignments(spark, rows: list[tuple]) -> dict[int, str]:
    return dict(
        sharding.assign_shards(table(spark, rows), SHARD_SIZE_LIMIT)[
            "doc_id", "shard"
        ].collect()
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return [(n, "é" * (n * 37 % 200)) for n in range(400)] + [
        (400, "x" * 9_000),
        (401, None),
    ]


def test_only_oversized_buckets_split(spark, rows):
    hashed_df = table(spark, rows).selectExpr(
        "lpad(bin(xxhash64(doc_id)), 64, '0')",
        "doc_id",
        "zeroifnull(octet_length(text))",
    )
    assert get_shard_assignments(spark, rows) == split(hashed_df.collect())


def test_adding_rows_only_splits_existing_shards(spark, rows):
    before = get_shard_assignments(spark, rows[:300])
    after = get_shard_assignments(spark, rows[:330])
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert sum(after[doc_id] == shard for doc_id, shard in before.items()) > 200


def test_written_shards_respect_size_limit_and_preserve_rows(spark, tmp_path):
    rows = [
        *EDGE_CASE_TEXTS,
        *[(7, "x" * 300)] * 40,
        *[(None, "y" * 900)] * 5,
        (8, "long " * 200_000),
    ]
    written_df = sharding.write_shards(
        table(spark, rows), f"{tmp_path}/shards", SHARD_SIZE_LIMIT
    )
    assert to_row_counts(written_df, "row.doc_id", "row.text") == Counter(rows)
    assert written_df.select("row.*").columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ]
    shard_stats = (
        written_df.groupBy("shard").agg({"n_bytes": "sum", "*": "count"}).collect()
    )
    assert all(
        stats["sum(n_bytes)"] <= SHARD_SIZE_LIMIT or stats["count(1)"] == 1
        for stats in shard_stats
    )
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == len(shard_stats)


def test_empty_input_has_no_shards(spark, tmp_path):
    assert sharding.write_shards(table(spark, []), f"{tmp_path}/shards").count() == 0


def test_query_on_sample_documents(spark, sample_dir):
    docs = stored(sample_dir, "documents", "doc_id", "text")
    expected = Counter((doc_id, len(text.encode()), "h", 0) for doc_id, text in docs)
    result = queries.shard_documents(spark, sample_dir)
    assert to_row_counts(result, *result.columns) == expected
