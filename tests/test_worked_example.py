"""Tests against hand-computed results for nine training ratings and five test ratings.

User 3 always gives the same rating, movie 9 and user 8 occur only in the test set, and user 4 is
equally similar to users 1 and 2.
"""

import math
from datetime import UTC, datetime

import pytest
from reelwise.models.baseline import BaselineModel
from reelwise.models.neighbours import NeighbourModel
from reelwise.operators import similarity, workload
from reelwise.operators.deviations import Tastes
from tests.support import QUERIES, assert_same_rows, create_dataframe, write_tables

SCHEMA = "user_id bigint, movie_id bigint, rating double"
TRAIN_RATINGS = {
    1: {1: 5, 2: 1},
    2: {1: 4, 2: 2, 3: 3},
    3: {1: 3, 3: 3},
    4: {1: 4, 4: 2},
}
TEST_RATINGS = [(1, 3, 4.0), (1, 4, 2.0), (3, 2, 1.0), (2, 9, 5.0), (8, 1, 4.0)]


@pytest.fixture(scope="module")
def train(spark):
    rows = [
        (user, movie, float(TRAIN_RATINGS[user][movie]))
        for user in TRAIN_RATINGS
        for movie in TRAIN_RATINGS[user]
    ]
    return create_dataframe(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def held_out(spark):
    return create_dataframe(spark, TEST_RATINGS, SCHEMA)


@pytest.fixture(scope="module")
def tastes(train):
    return Tastes.fit(train)


def test_stored_baseline_model_recommends_by_popularity(spark, train, tmp_path):
    BaselineModel.fit(train.filter("user_id = 1"), str(tmp_path))
    BaselineModel.fit(train, str(tmp_path))
    model = BaselineModel.load(spark, str(tmp_path))
    deviations = model.movies.select("movie_id", "movie_deviation")
    assert_same_rows(deviations, [(1, 0.5), (2, -0.75), (3, 0.0), (4, -0.5)])

    catalogue = create_dataframe(
        spark, [(movie,) for movie in (1, 2, 3, 4, 9)], "movie_id bigint"
    )
    recommendations = model.recommend(catalogue, train, by_popularity=True).filter(
        "user_id = 1"
    )
    assert_same_rows(
        recommendations,
        [(1, 1, 3, 3.261594), (1, 2, 9, 2.0), (1, 3, 4, 1.744919)],
        1e-6,
    )


def test_cosine_and_jaccard_similarities(train, tastes):
    assert_same_rows(
        similarity.cosine_pairs(tastes).drop("n_common"),
        [(1, 1, 1.0), (2, 2, 1.0), (4, 4, 1.0), (1, 2, 1.0), (1, 4, 0.5), (2, 4, 0.5)],
    )
    assert_same_rows(
        similarity.jaccard_pairs(train).select("user_a", "user_b", "sim"),
        [
            (1, 2, 2 / 3),
            (1, 3, 1 / 3),
            (1, 4, 1 / 3),
            (2, 3, 2 / 3),
            (2, 4, 1 / 4),
            (3, 4, 1 / 3),
        ],
    )


def test_similarity_compute_and_storage_costs(tastes):
    sizes = workload.compute_similarity_sizes(tastes.user_vectors())
    assert_same_rows(sizes, [(10, 1, 3, 1.7, 0.640312, 48)], 1e-6)


def test_stored_neighbours_break_ties_by_smaller_id(spark, tastes, tmp_path):
    all_neighbours = NeighbourModel.fit(tastes, 100, folder=str(tmp_path)).neighbours
    storage = workload.compute_neighbour_storage(all_neighbours, [1, 100])
    assert_same_rows(storage, [(1, 32, 357_913_941), (100, 96, 3_579_139)])
    nearest = NeighbourModel.load(spark, str(tmp_path)).narrowed(1).neighbours
    assert_same_rows(
        nearest.select("user_id", "neighbour_id"), [(1, 2), (2, 1), (3, 1), (4, 1)]
    )


def test_zero_k_predicts_user_mean_and_large_k_uses_all_raters(tastes, held_out):
    df, prediction_cols = NeighbourModel.fit(tastes, 2_000).sweep(held_out, [0, 2_000])
    assert_same_rows(
        df.select("user_id", "movie_id", *prediction_cols.values()),
        [
            (1, 3, 3.0, 3.0),
            (1, 4, 3.0, 2.0),
            (2, 9, 3.0, 3.0),
            (3, 2, 3.0, 3.0),
            (8, 1, None, None),
        ],
    )


def test_random_walk_between_two_users(spark, tmp_path):
    ratings = [(1, 1, 4.0), (2, 1, 5.0), (2, 2, 4.0), (2, 3, 3.5)]
    data_dir = write_tables(tmp_path, ratings=ratings, target_users=[(1,)])
    # Each step updates user 2's probability mass b to 0.425 + 0.2125 b; movie 2 gets half of it.
    mass_after_nine_steps = 0.425 * (1 - 0.2125**9) / (1 - 0.2125)
    recommendations = QUERIES["random_walk_recommendations"](spark, data_dir)
    assert_same_rows(recommendations, [(1, 1, 2, mass_after_nine_steps / 2)], 1e-11)


def test_quality_report_counts_each_issue_type(spark, tmp_path):
    ratings = [
        (None, 1, 9.0),
        (1, 1, math.nan),
        (1, 1, 0.5),
        (1, 1, 4.0),
        (1, 1, 4.0),
        (1, 1, 2.0),
    ]
    ratings += [(1, 2, 3.0, datetime(2024, 1, 1, tzinfo=UTC))]
    data_dir = write_tables(tmp_path, ratings=ratings, movies=[(1,)])
    report = QUERIES["ratings_quality_report"](spark, data_dir).filter(
        "table_name = 'ratings'"
    )
    assert_same_rows(report, [("ratings", 7, 1, 2, 4, 2, 1, 1, 3)])


def test_loading_missing_model_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        BaselineModel.load(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        NeighbourModel.load(spark, str(tmp_path))
