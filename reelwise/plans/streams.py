"""Streaming jobs, each run until all available data in its source table is processed.

A job starts from scratch, or resumes from its checkpoint if given a previous run's ``folder``.
Models are fitted on the first run and saved in that folder, so later ratings don't change them.
"""

from pyspark.sql import DataFrame, SparkSession

from reelwise.models.baseline import BaselineModel
from reelwise.models.neighbours import PREDICTION_K, NeighbourModel
from reelwise.operators.deviations import Tastes
from reelwise.sources.streams import read_stream
from reelwise.sources.tables import read_ratings, read_table, table_path
from reelwise.streaming.activity import (
    HourlyRatings,
    NewUsersReady,
    RatingSessions,
    TrendingMovies,
)
from reelwise.streaming.base import StreamJob
from reelwise.streaming.ratings import CurrentRatings, RatingFileLoader, RunningMeans
from reelwise.streaming.scoring import (
    BaselineError,
    NeighbourScores,
    PersonalRecommendations,
)
from reelwise.workspace import new_folder


def _run_stream_job(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    job: type[StreamJob],
    *static_inputs,
) -> DataFrame:
    stream = read_stream(spark, table_path(data_dir, job.source), job.source)
    return job(spark, folder or new_folder(spark, "stream"), *static_inputs).catch_up(
        stream
    )


def _run_with_static_model(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    job: type[StreamJob],
    kind: type,
) -> DataFrame:
    folder = folder or new_folder(spark, "stream")
    model_path = f"{folder}/model"
    try:
        model = kind.load(spark, model_path)
    except FileNotFoundError:
        ratings = read_ratings(spark, data_dir)
        if kind is NeighbourModel:
            model = NeighbourModel.fit(
                Tastes.fit(ratings), PREDICTION_K, folder=model_path
            )
        else:
            model = BaselineModel.fit(ratings, model_path)
    return _run_stream_job(spark, data_dir, folder, job, model)


def stream_load_rating_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the loaded and rejected line counts and the mean rating for each input file."""
    return _run_stream_job(spark, data_dir, folder, RatingFileLoader)


def stream_current_ratings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the latest rating or withdrawal for each user and movie in the change feed."""
    return _run_stream_job(spark, data_dir, folder, CurrentRatings)


def stream_running_means(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute user and movie means over the change feed's current ratings."""
    return _run_stream_job(spark, data_dir, folder, RunningMeans)


def stream_hourly_ratings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute the hourly rating count and mean, dropping events that arrive over a day late."""
    return _run_stream_job(spark, data_dir, folder, HourlyRatings)


def stream_trending_movies(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the top ten movies by distinct raters in each seven-day sliding window."""
    movies = read_table(spark, data_dir, "movies")
    return _run_stream_job(spark, data_dir, folder, TrendingMovies, movies)


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each user's ratings with a 30-minute inactivity gap."""
    return _run_stream_job(spark, data_dir, folder, RatingSessions)


def stream_new_users_ready(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report when each new user reached the 20 rated movies required for recommendations."""
    return _run_stream_job(
        spark, data_dir, folder, NewUsersReady, read_ratings(spark, data_dir)
    )


def stream_score_knn(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score each incoming rating with a neighbour model fitted on the stored ratings."""
    return _run_with_static_model(
        spark, data_dir, folder, NeighbourScores, NeighbourModel
    )


def stream_baseline_error(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report daily error and coverage on incoming ratings for a baseline fitted on stored ratings."""
    return _run_with_static_model(spark, data_dir, folder, BaselineError, BaselineModel)


def stream_personal_recommendations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Recommend five movies for each incoming personal file, without retraining the baseline."""
    return _run_with_static_model(
        spark, data_dir, folder, PersonalRecommendations, BaselineModel
    )
