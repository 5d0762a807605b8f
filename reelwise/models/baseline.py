"""Baseline model built from user mean ratings and each movie's deviation from those means."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.scale import (
    MAX_RATING,
    MIN_RATING,
    PREDICTION_DECIMALS,
    clamp_rating,
    popularity_adjustment,
    round_half_away_from_zero,
)
from reelwise.operators.deviations import user_means, with_deviations
from reelwise.operators.joins import join_lookups, prune_to_requested_keys
from reelwise.operators.mean_predictors import (
    baseline_prediction,
    mean_predictions,
    movie_means,
)
from reelwise.operators.ranking import top_n
from reelwise.operators.shortlists import DEFAULT_TOP_N, get_top_n_from_catalogue
from reelwise.sizing import estimate_task_count
from reelwise.sources.versioned import (
    VersionedTable,
    new_edition_label,
    require_same_edition,
)
from reelwise.workspace import materialize, create_scratch_folder

USERS_SCHEMA = "user_id bigint, user_ratings bigint, user_mean double"
MOVIES_SCHEMA = (
    "movie_id bigint, movie_ratings bigint, movie_mean double, movie_deviation double"
)

CHART_LENGTH = 100
MEAN_BANDS_PER_STAR = 4

_FLOAT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class BaselineModel:
    """Persisted user and movie statistics, following ``USERS_SCHEMA`` and ``MOVIES_SCHEMA``."""

    users: DataFrame
    movies: DataFrame

    @staticmethod
    def tables(
        spark: SparkSession, folder: str
    ) -> tuple[VersionedTable, VersionedTable]:
        """Return the user and movie tables of the model in ``folder``."""
        return (
            VersionedTable(spark, f"{folder}/user_means", USERS_SCHEMA, ["user_id"]),
            VersionedTable(
                spark, f"{folder}/movie_deviations", MOVIES_SCHEMA, ["movie_id"]
            ),
        )

    @classmethod
    def fit(
        cls, ratings: DataFrame, folder: str | None = None, label: str | None = None
    ) -> "BaselineModel":
        """Fit on valid ratings, including duplicates, and overwrite the model in ``folder``."""
        spark = ratings.sparkSession
        folder = folder or create_scratch_folder(spark, "baseline")
        label = label or new_edition_label()
        users, movies = cls.tables(spark, folder)
        users.replace(user_means(ratings), label)
        movies.replace(movie_means(with_deviations(ratings, users.read())), label)
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BaselineModel":
        """Load the latest fully committed model in ``folder``. The movie table is written last."""
        users, movies = cls.tables(spark, folder)
        latest_label = movies.last_label()
        if latest_label is None:
            raise FileNotFoundError(f"{folder} holds no baseline model")
        return cls(users.read(after=latest_label), movies.read(after=latest_label))

    @classmethod
    def take_in(cls, folder: str, old: DataFrame, new: DataFrame, label: str) -> None:
        """Upsert changes into a stored model, replacing some users' ``old`` ratings with ``new``.

        Both must contain all ratings of the affected users; no other ratings are processed.
        Deviations from the old user means are subtracted from the movie totals, and those from the
        new means are added. Users and movies with no remaining ratings are deleted. The update is
        idempotent per ``label``.
        """
        users, movies = cls.tables(new.sparkSession, folder)
        require_same_edition(users, movies, label)
        old, new = materialize(old, "old-ratings"), materialize(new, "new-ratings")
        old_stats, new_stats = (
            movie_means(with_deviations(ratings, user_means(ratings)))
            for ratings in (old, new)
        )
        deltas = old_stats.withColumn(
            "movie_ratings", -F.col("movie_ratings")
        ).unionByName(new_stats)
        deltas = materialize(deltas, "movie-moves")
        means = [
            F.expr(
                f"try_divide(sum(movie_ratings * {name}), sum(movie_ratings)) AS {name}"
            )
            for name in ("movie_mean", "movie_deviation")
        ]
        totals = (
            movies.rows_of(deltas.select("movie_id"))
            .unionByName(deltas)
            .groupBy("movie_id")
            .agg(*means, F.sum("movie_ratings").alias("movie_ratings"))
        )
        users.add(user_means(new), label, clearing=old)
        movies.add(totals.filter("movie_ratings > 0"), label, clearing=deltas)

    def describe(self, requests: DataFrame) -> DataFrame:
        """Join user and movie statistics onto ``requests``, with nulls for unknown ids."""
        return join_lookups(
            requests,
            user_id=prune_to_requested_keys(requests, self.users, "user_id"),
            movie_id=prune_to_requested_keys(requests, self.movies, "movie_id"),
        )

    def global_mean(self) -> Column:
        """Return the mean of all training ratings as a scalar subquery."""
        mean = "sum(movie_mean * movie_ratings) / sum(movie_ratings)"
        return self.movies.selectExpr(mean).scalar()

    def predictions(self) -> dict[str, Column]:
        """Return the global, user, movie and baseline predictions for rows from ``describe``."""
        return mean_predictions(self.global_mean())

    def adjustment(self) -> Column:
        """Return the additive popularity adjustment for rows from ``describe``."""
        max_rating_count = self.movies.select(F.max("movie_ratings")).scalar()
        return popularity_adjustment("movie_ratings", max_rating_count)

    def popularity_prediction(self) -> Column:
        """Return the popularity-adjusted, clamped baseline for rows from ``describe``."""
        is_known_user = F.col("user_mean").isNotNull()
        return F.when(
            is_known_user, clamp_rating(baseline_prediction() + self.adjustment())
        )

    def recommend(
        self,
        catalogue: DataFrame,
        rated: DataFrame,
        by_popularity: bool = False,
        n: int = DEFAULT_TOP_N,
    ) -> DataFrame:
        """Return each user's top movies not in ``rated`` as ``user_id, rank, movie_id, prediction``.

        Predictions are non-decreasing in the user's mean, so within a narrow band of means, each
        movie's prediction is bounded by its values at the band's two edges.
        """

        def predict(mean: Column) -> Column:
            baseline = baseline_prediction(mean)
            return (
                clamp_rating(baseline + F.col("adjustment"))
                if by_popularity
                else baseline
            )

        def compute_bound(edge: Column, margin: float) -> Column:
            mean = F.least(MIN_RATING + edge / MEAN_BANDS_PER_STAR, F.lit(MAX_RATING))
            return round_half_away_from_zero(
                predict(mean) + margin, PREDICTION_DECIMALS
            )

        last_band = int((MAX_RATING - MIN_RATING) * MEAN_BANDS_PER_STAR)
        band = F.col("band")
        bounds = (
            catalogue.join(self.movies, "movie_id", "left")
            .select(
                "movie_id", "movie_deviation", self.adjustment().alias("adjustment")
            )
            .repartition(estimate_task_count(catalogue), "movie_id")
            .withColumn("band", F.expr(f"explode(sequence(0L, {last_band}))"))
            .withColumns(
                {
                    "low": compute_bound(band, -_FLOAT_TOLERANCE),
                    "high": compute_bound(band + 1, _FLOAT_TOLERANCE),
                }
            )
        )
        users = self.users.selectExpr(
            "user_id",
            "user_mean",
            f"floor((user_mean - {MIN_RATING}) * {MEAN_BANDS_PER_STAR}) AS band",
        )
        return get_top_n_from_catalogue(
            users, bounds, rated, predict(F.col("user_mean")), n
        )

    def chart(self, catalogue: DataFrame, n: int = CHART_LENGTH) -> DataFrame:
        """Return the top ``n`` movies for a cold-start user, using the global mean as their mean."""
        scored = (
            catalogue.join(self.movies, "movie_id", "left")
            .withColumns(
                {"user_mean": self.global_mean(), "adjustment": self.adjustment()}
            )
            .withColumn("score", baseline_prediction() + F.col("adjustment"))
        )
        order = [
            round_half_away_from_zero("score", PREDICTION_DECIMALS).desc(),
            "movie_id",
        ]
        return (
            top_n(scored, [], order, n)
            .filter("score IS NOT NULL")
            .withColumn("n_ratings", F.zeroifnull("movie_ratings"))
            .select("rank", "movie_id", "title", "n_ratings", "score")
        )
