"""Tests that multiple passes over the same users reuse one locality partitioning."""

from tests.support import (
    QUERIES,
    assert_matches_sql,
    list_scratch_folders,
    without_broadcasts,
)


def test_similarity_report_reuses_partitioning_across_passes(spark, odd_dir):
    folders_before = list_scratch_folders(spark, "parties")
    with without_broadcasts(spark):
        report = QUERIES["similarity_evaluation_job"](spark, odd_dir)
        assert_matches_sql(report, "similarity_evaluation_job", odd_dir)
    assert len(list_scratch_folders(spark, "parties") - folders_before) == 1
