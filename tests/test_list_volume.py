"""Tests for the shuffle volume of the neighbour recommender."""

from reelwise.models import neighbour_lists
from reelwise.models.neighbours import NeighbourModel
from reelwise.operators.deviations import Tastes
from reelwise.sources.tables import read_ratings, read_table, read_target_users
from reelwise.workspace import materialize
from tests.support import assert_same_rows, count_shuffle_rows, without_broadcasts


def test_full_ratings_are_shuffled_only_for_catalogue_and_aggregation(
    spark, clubs_dir, monkeypatch
):
    ratings = read_ratings(spark, clubs_dir)
    movies = read_table(spark, clubs_dir, "movies")
    users = read_target_users(spark, clubs_dir)
    model = NeighbourModel.fit(Tastes.fit(ratings), 2, users)
    expected = neighbour_lists.recommend(model, movies, users).toArrow()
    shuffle_row_counts = []

    def measure_and_materialize(df, name):
        shuffle_row_counts.append(count_shuffle_rows(df.selectExpr("max(hash(*))")))
        return materialize(df, name)

    monkeypatch.setattr(neighbour_lists, "materialize", measure_and_materialize)
    with without_broadcasts(spark):
        assert_same_rows(neighbour_lists.recommend(model, movies, users), expected)
    assert sum(shuffle_row_counts) < 3 * ratings.count()
