"""Tests for shuffle volume and materialization in neighbour queries with broadcasts disabled."""

from pyspark.sql import functions as F

from reelwise.models.neighbour_lists import recommend
from reelwise.models.neighbours import NeighbourModel
from reelwise.operators import hubs, joins
from reelwise.operators.deviations import Tastes
from reelwise.operators.seating import BENCH
from reelwise.operators.shortlists import get_top_n_from_catalogue
from reelwise.sources.tables import read_ratings, read_table
from tests.odd_tables import make_clustered_tables
from tests.support import (
    QUERIES,
    assert_matches_sql,
    assert_same_rows,
    noting_stored_tables,
    get_shuffle_columns,
    count_shuffle_rows,
    without_broadcasts,
    write_tables,
)


def run_and_verify_query(spark, name: str, data_dir: str):
    """Check a query against its reference SQL and return its result and materialized tables."""
    with without_broadcasts(spark), noting_stored_tables() as materialized:
        result = QUERIES[name](spark, data_dir)
        assert_matches_sql(result, name, data_dir)
    return result, materialized


def reads_from_table(df, table: str) -> bool:
    return any(f"/{table}" in path for path in df.inputFiles())


def test_neighbour_search_counts_raters_per_movie_once(spark, clubs_dir):
    tastes = Tastes.fit(read_ratings(spark, clubs_dir))
    with without_broadcasts(spark), noting_stored_tables() as materialized:
        NeighbourModel.fit(tastes, 3).stored()
    downstream_tables = [
        name for name, df in materialized if reads_from_table(df, "scores")
    ]
    assert downstream_tables == ["popularity", "circles", "neighbours"]


def test_catalogue_join_shuffles_only_votes_for_unlisted_movies(spark, tmp_path):
    tables = make_clustered_tables()
    data_dir = write_tables(
        tmp_path, ratings=tables["ratings"], movies=tables["movies"][5:]
    )
    _, materialized = run_and_verify_query(spark, "recommendation_exposure", data_dir)
    voters = next(df for name, df in materialized if name == "voters")
    assert count_shuffle_rows(voters) < len(tables["ratings"]) / 10


def test_exclude_ids_keeps_bitmap_false_positives(spark, monkeypatch):
    monkeypatch.setattr(joins, "SIEVE_BITS", 128)
    df = spark.range(1_000).selectExpr("nullif(id DIV 2, 1) AS id")
    excluded_ids = spark.range(0, 500, 10)
    with without_broadcasts(spark):
        filtered = joins.exclude_ids(df, excluded_ids)
        assert_same_rows(filtered, df.join(excluded_ids, "id", "left_anti"))


def test_fallback_means_are_not_shuffled_per_request(spark, clubs_dir):
    result, materialized = run_and_verify_query(
        spark, "predict_with_fallback", clubs_dir
    )
    assert not any(
        {"user_id", "movie_mean"} <= columns for columns in get_shuffle_columns(result)
    )
    assert sum(reads_from_table(df, "test_ratings") for _, df in materialized) == 1


def test_entries_get_hub_profile_and_partition_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(hubs, "MIN_HUB_VECTORS", 40)
    tables = make_clustered_tables()
    hub_user_ratings = [
        (-1, movie, movie % 5 + 1.0) for movie, _ in tables["movies"][10:]
    ]
    data_dir = write_tables(tmp_path, ratings=tables["ratings"] + hub_user_ratings)
    result, _ = run_and_verify_query(spark, "similar_movies", data_dir)
    assert sum("hub_0" in columns for columns in get_shuffle_columns(result)) == 1


def test_request_partition_lookup_adds_no_shuffle(spark, clubs_dir):
    result, _ = run_and_verify_query(spark, "predict_knn", clubs_dir)
    request_shuffles = [
        columns
        for columns in get_shuffle_columns(result)
        if {"id", "movie_id"} <= columns
    ]
    assert [BENCH in columns for columns in request_shuffles] == [True]


def test_recommender_materializes_neighbour_pairs_once(spark, clubs_dir):
    model = NeighbourModel.fit(Tastes.fit(read_ratings(spark, clubs_dir)), 30)
    with noting_stored_tables() as materialized:
        recommend(model, read_table(spark, clubs_dir, "movies"))
    assert (
        sum(df.count() for _, df in materialized if "sim" in df.columns)
        < 1.5 * 30 * 480
    )


def test_ratings_of_non_candidate_movies_are_not_shuffled(spark):
    bounds = spark.range(5_000).selectExpr(
        "id % 1 AS band", "id AS movie_id", "-id AS low", "-id AS high"
    )
    users = spark.range(10).selectExpr("id AS user_id", "id % 1 AS band")
    seen = spark.range(5_000).selectExpr("id % 10 AS user_id", "id AS movie_id")
    with without_broadcasts(spark):
        recommendations = get_top_n_from_catalogue(
            users, bounds, seen, -F.col("movie_id"), 1
        )
        assert count_shuffle_rows(recommendations) < 500
    assert {row.user_id: row.movie_id for row in recommendations.collect()} == {
        user: int(user == 0) for user in range(10)
    }


def test_neighbour_list_export_does_not_materialize_neighbour_pairs(spark, clubs_dir):
    _, materialized = run_and_verify_query(spark, "neighbour_lists", clubs_dir)
    assert not any("neighbour_id" in df.columns for _, df in materialized)


def test_neighbour_influence_does_not_materialize_neighbour_pairs(spark, clubs_dir):
    _, materialized = run_and_verify_query(spark, "neighbour_influence", clubs_dir)
    assert not any("neighbour_id" in df.columns for _, df in materialized)
