"""Queries that generate and analyse recommendations over the full catalogue."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.models import neighbour_lists
from reelwise.models.baseline import BaselineModel
from reelwise.models.neighbours import LIST_KS, SERVING_K, NeighbourModel
from reelwise.operators import shortlists
from reelwise.operators.associations import (
    mine_association_rules,
    recommend_similar_movies,
)
from reelwise.operators.deviations import Tastes
from reelwise.operators.random_walk import recommend_by_walks
from reelwise.sources.sinks import write_output
from reelwise.sources.tables import read_ratings, read_table, read_target_users
from reelwise.workspace import output_path


def _read_ratings_and_movies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_ratings(spark, data_dir).drop("rated_at"), read_table(
        spark, data_dir, "movies"
    )


def _write_recommendations(
    recommendations: DataFrame, movies: DataFrame, folder: str | None
) -> DataFrame:
    path = output_path(recommendations.sparkSession, folder, "recommendations")
    return write_output(shortlists.with_titles(recommendations, movies), path)


def unrated_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue movies that each target user has not rated."""
    ratings, movies = _read_ratings_and_movies(spark, data_dir)
    return shortlists.get_unrated_movies(
        read_target_users(spark, data_dir), movies, ratings
    )


def recommend_all_baseline(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return each user's top five unrated movies by baseline prediction."""
    ratings, movies = _read_ratings_and_movies(spark, data_dir)
    return _write_recommendations(
        BaselineModel.fit(ratings).recommend(movies, ratings), movies, folder
    )


def recommend_all_popularity(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return each user's top five unrated movies by popularity-adjusted baseline."""
    ratings, movies = _read_ratings_and_movies(spark, data_dir)
    recommendations = BaselineModel.fit(ratings).recommend(
        movies, ratings, by_popularity=True
    )
    return _write_recommendations(recommendations, movies, folder)


def recommend_all_knn(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return each user's top five unrated movies by k-NN prediction (k=30)."""
    ratings, movies = _read_ratings_and_movies(spark, data_dir)
    model = NeighbourModel.fit(Tastes.fit(ratings), SERVING_K)
    return _write_recommendations(
        neighbour_lists.recommend(model, movies), movies, folder
    )


def cold_start_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 catalogue movies for users with no ratings."""
    ratings, movies = _read_ratings_and_movies(spark, data_dir)
    return BaselineModel.fit(ratings).chart(movies)


def explain_knn_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target user's top five recommendations with the contributing neighbours."""
    ratings, movies = _read_ratings_and_movies(spark, data_dir)
    target_users = read_target_users(spark, data_dir)
    model = NeighbourModel.fit(Tastes.fit(ratings), SERVING_K, target_users)
    return neighbour_lists.explain(
        model, neighbour_lists.recommend(model, movies, target_users)
    )


def compare_k_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each target user's top five recommendations at k=30 and k=300."""
    ratings, movies = _read_ratings_and_movies(spark, data_dir)
    target_users = read_target_users(spark, data_dir)
    model = NeighbourModel.fit(Tastes.fit(ratings), max(LIST_KS), target_users)
    return neighbour_lists.compare_neighbourhood_sizes(
        model, movies, target_users, LIST_KS
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often k-NN recommends each catalogue movie with that movie's popularity."""
    ratings, movies = _read_ratings_and_movies(spark, data_dir)
    model = NeighbourModel.fit(Tastes.fit(ratings), SERVING_K)
    recommendations = neighbour_lists.recommend(model, movies)
    return shortlists.compute_exposure(recommendations, movies, model.tastes.popularity)


def random_walk_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five movies per target user using multi-hop random walks over shared likes."""
    return recommend_by_walks(
        read_ratings(spark, data_dir), read_target_users(spark, data_dir)
    )


def because_you_liked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five item-based recommendations per user, each with the liked movie it is based on."""
    tastes = Tastes.fit(read_ratings(spark, data_dir))
    return recommend_similar_movies(tastes, read_table(spark, data_dir, "movies"))


def liked_together_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules on liked movies (one or two antecedents), with confidence and lift."""
    return mine_association_rules(read_ratings(spark, data_dir))
