"""Streaming jobs that score incoming data with a pretrained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.utc import utc_date
from reelwise.models.baseline import BaselineModel
from reelwise.models.neighbours import NeighbourModel
from reelwise.operators.joins import join_lookups
from reelwise.operators.mean_predictors import baseline_prediction
from reelwise.operators.shortlists import get_top_n_per_user
from reelwise.sources.personal_files import parse_personal_lines
from reelwise.streaming.base import (
    StreamJob,
    add_to_totals,
    filter_valid_rating_events,
    deduplicate_events,
)


class NeighbourScores(StreamJob):
    """Appends each incoming rating to ``scores`` with the neighbour model's prediction."""

    def __init__(self, spark: SparkSession, folder: str, model: NeighbourModel):
        super().__init__(spark, folder)
        self._model = model.stored()
        self.scores = self.table(
            "scores",
            "event_id bigint, user_id bigint, movie_id bigint, rating double, prediction double",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_events(filter_valid_rating_events(stream)).select(
            "event_id", "user_id", "movie_id", "rating"
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.scores.add(self._model.predict(batch), label)

    def result(self) -> DataFrame:
        return self.scores.read()


class BaselineError(StreamJob):
    """Tracks the baseline model's MAE and coverage per UTC day to show when to retrain it."""

    def __init__(self, spark: SparkSession, folder: str, model: BaselineModel):
        super().__init__(spark, folder)
        self._model = model
        self.days = self.table(
            "days",
            "received_on date, n_ratings bigint,"
            " n_cold_user bigint, n_cold_movie bigint, error double",
            "received_on",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_events(filter_valid_rating_events(stream))

    def store(self, batch: DataFrame, label: str) -> None:
        by_day = self._model.describe(batch).groupBy(
            utc_date("received_at").alias("received_on")
        )
        deltas = by_day.agg(
            F.expr("count(*) AS n_ratings"),
            F.expr("count_if(user_mean IS NULL) AS n_cold_user"),
            F.expr("count_if(movie_mean IS NULL) AS n_cold_movie"),
            F.sum(F.abs(F.col("rating") - baseline_prediction())).alias("error"),
        )
        add_to_totals(self.days, deltas, label)

    def result(self) -> DataFrame:
        return self.days.read().selectExpr(
            "* EXCEPT (error)", "try_divide(error, n_ratings - n_cold_user) AS mae"
        )


class PersonalRecommendations(StreamJob):
    """Generates recommendations from incoming personal files using the model's movie deviations.

    A user's mean rating is computed from their file only. Each micro-batch replaces the
    recommendations of the users it contains.
    """

    source = "personal_lines"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, model: BaselineModel):
        super().__init__(spark, folder)
        self._model = model
        self.listed = self.table(
            "listed_movies",
            "user_id bigint, movie_id bigint, title string, n_rated bigint, stars double",
            "user_id",
            "movie_id",
        )
        self.lists = self.table(
            "lists",
            "user_id bigint, rank bigint, movie_id bigint, title string, prediction double",
            "user_id",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            parse_personal_lines(stream)
            .filter("status <> 'malformed'")
            .groupBy("user_id", "movie_id")
            .agg(
                F.min_by("title", "line_id").alias("title"),
                F.count("rating").alias("n_rated"),
                F.sum("rating").alias("stars"),
            )
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.listed.add(batch, label)
        user_movies = self.listed.rows_of(batch.select("user_id"))
        user_means = user_movies.groupBy("user_id").agg(
            F.expr("try_divide(sum(stars), sum(n_rated)) AS user_mean")
        )
        scored = (
            join_lookups(
                user_movies.filter("n_rated = 0"),
                user_id=user_means,
                movie_id=self._model.movies,
            )
            .filter("user_mean IS NOT NULL")
            .select(
                "user_id",
                "movie_id",
                "title",
                baseline_prediction().alias("prediction"),
            )
        )
        # Users with no unrated candidates left get a null-rank row that clears their previous list.
        self.lists.add(
            user_means.join(get_top_n_per_user(scored), "user_id", "left"), label
        )

    def result(self) -> DataFrame:
        return self.lists.read().filter("rank IS NOT NULL")
