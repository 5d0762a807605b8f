"""Descriptive statistics for the ratings dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.scale import SIMILARITY_DECIMALS, round_half_away_from_zero
from reelwise.models.baseline import BaselineModel
from reelwise.operators import deviations, statistics
from reelwise.sources.tables import read_ratings, read_table
from reelwise.workspace import new_folder


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, density, mean and spread of the ratings dataset."""
    return statistics.summary(read_ratings(spark, data_dir))


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating count and mean, flagging means close to the global mean."""
    return statistics.user_report(read_ratings(spark, data_dir))


def movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count and mean, flagging means close to the global mean."""
    movies = read_table(spark, data_dir, "movies")
    return statistics.movie_report(read_ratings(spark, data_dir), movies)


def normalized_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each rating to a deviation from its user's mean, to correct for user bias."""
    ratings = read_ratings(spark, data_dir).drop("rated_at")
    return deviations.with_deviations(ratings, deviations.user_means(ratings)).drop(
        "user_ratings"
    )


def movie_deviations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit and save the baseline model, and return each movie's mean deviation from user means."""
    folder = folder or new_folder(spark, "baseline")
    return BaselineModel.fit(read_ratings(spark, data_dir), folder).movies.select(
        "movie_id",
        F.col("movie_ratings").alias("n_ratings"),
        round_half_away_from_zero("movie_deviation", SIMILARITY_DECIMALS).alias(
            "deviation"
        ),
    )


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count and popularity adjustment."""
    movies = read_table(spark, data_dir, "movies")
    return statistics.popularity(read_ratings(spark, data_dir), movies)


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket users and movies by rating count, with each bucket's size and share of ratings."""
    return statistics.activity_distribution(read_ratings(spark, data_dir))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating volume, new user count and running global mean by month."""
    return statistics.monthly_trend(read_ratings(spark, data_dir))
