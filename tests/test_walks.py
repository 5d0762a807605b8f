"""Tests that random walks on large graphs keep typical users' probability mass task-local."""

from reelwise.operators import random_walk
from reelwise.sources.tables import read_ratings, read_target_users
from tests.support import assert_same_rows, without_broadcasts


def test_probability_mass_of_typical_users_is_not_materialized(
    spark, clubs_dir, monkeypatch
):
    inputs = read_ratings(spark, clubs_dir), read_target_users(spark, clubs_dir)
    expected = random_walk.recommend_by_walks(*inputs, n_steps=3).toArrow()
    original_materialize = random_walk.materialize
    row_counts = []

    def materialize_spy(df, name):
        materialized = original_materialize(df, name)
        if name == "walk-masses" and "user_id" in materialized.columns:
            row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(random_walk, "materialize", materialize_spy)
    with without_broadcasts(spark):
        assert_same_rows(random_walk.recommend_by_walks(*inputs, n_steps=3), expected)
    assert expected.num_rows == 15 and sum(row_counts) == 0
