"""Tests that item-based recommendations are aggregated in the partition with a user's ratings."""

from tests.support import (
    QUERIES,
    assert_matches_sql,
    measure_shuffle_bytes,
    without_broadcasts,
)

N_RATINGS = 4_800


def test_similar_movies_are_not_shuffled_per_like(spark, clubs_dir):
    with without_broadcasts(spark):
        recommendations = QUERIES["because_you_liked"](spark, clubs_dir)
        assert measure_shuffle_bytes(recommendations) < 160 * N_RATINGS
        assert_matches_sql(recommendations, "because_you_liked", clubs_dir)
