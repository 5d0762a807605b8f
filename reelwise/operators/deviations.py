"""Mean-centre ratings per user and normalize the deviations to unit vectors."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.scale import deviation
from reelwise.operators.joins import (
    AddTotals,
    join_lookups,
    semi_join,
    apply_with_group_totals,
)
from reelwise.operators.seating import LocalityPartitioner
from reelwise.workspace import materialize

MANY_RATERS = 1_000
TASTES_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, deviation double, score double,"
    " n_movies bigint, user_mean double, user_norm double, is_first boolean"
)

_UNIT_WEIGHT = "IF(squares > 0, deviation / sqrt(squares), 0)"


def bounded_mean(
    mean: Column | str, lowest: Column | str, highest: Column | str
) -> Column:
    """Clamp a mean to the minimum and maximum of the values it was computed from.

    Floating-point error can make the mean of identical ratings such as 3.3 differ slightly from
    them, and normalizing to unit length would amplify that error into a spurious preference.
    """
    return F.least(F.greatest(mean, lowest), highest)


def user_means(ratings: DataFrame) -> DataFrame:
    """Return ``user_id, user_ratings, user_mean``: each user's row count and mean rating."""
    mean = bounded_mean(F.avg("rating"), F.min("rating"), F.max("rating"))
    return ratings.groupBy("user_id").agg(
        F.count("*").alias("user_ratings"), mean.alias("user_mean")
    )


def with_deviations(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Join ``users`` to ``ratings`` and add each rating's ``deviation`` from ``user_mean``."""
    return join_lookups(ratings, user_id=users).withColumn(
        "deviation", deviation("rating", "user_mean")
    )


def deduplicate_by_max_rating(ratings: DataFrame) -> DataFrame:
    """Return one ``user_id, movie_id, rating`` row per pair, keeping the highest rating."""
    return ratings.groupBy("user_id", "movie_id").agg(F.max("rating").alias("rating"))


@dataclass(frozen=True)
class Tastes:
    """Mean-centred rating vectors per user, the input to all similarity computations.

    ``ratings`` has one ``TASTES_SCHEMA`` row per user and movie. ``score`` is the deviation divided
    by the user's norm, or 0 if all their ratings are equal. ``is_first`` flags one row per user.
    ``seating`` is a partitioner that colocates users with many movies in common; one built from
    similar data can be reused.
    """

    ratings: DataFrame
    seating: LocalityPartitioner | None = field(default=None, repr=False, compare=False)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "seating", self.seating or LocalityPartitioner(self.user_vectors())
        )
        object.__setattr__(
            self, "_popularity", self.seating.popularity(self.user_vectors())
        )

    @classmethod
    def fit(cls, ratings: DataFrame) -> "Tastes":
        """Build the vectors from valid ratings, keeping the highest rating per user-movie pair."""
        ratings = ratings.select("user_id", "movie_id", "rating")
        return cls(
            materialize(
                apply_with_group_totals(ratings, "user_id", _with_normalized_scores),
                "scores",
            )
        )

    @property
    def users(self) -> DataFrame:
        """One ``user_id, n_movies, user_mean`` row per user."""
        return self.ratings.filter("is_first").select(
            "user_id", "n_movies", "user_mean"
        )

    @cached_property
    def popularity(self) -> DataFrame:
        """The materialized rater count per movie, as ``movie_id, count``."""
        return self._popularity().toDF("movie_id", "count")

    @cached_property
    def much_rated_movies(self) -> DataFrame | None:
        """``movie_id, count`` for movies with more than ``MANY_RATERS`` raters, or None if empty."""
        movies = self.popularity.filter(f"count > {MANY_RATERS}")
        return None if movies.isEmpty() else movies

    def user_vectors(self, users: DataFrame | None = None) -> DataFrame:
        """Return sparse unit vector entries for all users, or for the ``user_id``s in ``users``."""
        entries = self.ratings.selectExpr(
            "user_id AS id",
            "movie_id AS feature",
            "score AS weight",
            "n_movies AS size",
        )
        if users is None:
            return entries
        ids = users.selectExpr("user_id AS id")
        return materialize(semi_join(entries, ids), "user-vectors")

    def movie_vectors(self) -> DataFrame:
        """Return sparse unit vector entries for each movie, built from its raters' deviations."""
        entries = self.ratings.selectExpr(
            "movie_id AS id", "user_id AS feature", "deviation"
        )
        return materialize(
            apply_with_group_totals(entries, "id", _normalize_entries), "movie-vectors"
        )


def _with_normalized_scores(ratings: DataFrame, add_totals: AddTotals) -> DataFrame:
    with_stats = add_totals(
        deduplicate_by_max_rating(ratings),
        n_movies=F.count("*"),
        mean=F.avg("rating"),
        lowest=F.min("rating"),
        highest=F.max("rating"),
        first_movie=F.min("movie_id"),
    )
    deviations = with_stats.withColumn(
        "user_mean", bounded_mean("mean", "lowest", "highest")
    )
    deviations = deviations.withColumn("deviation", deviation("rating", "user_mean"))
    return add_totals(
        deviations, squares=F.expr("sum(deviation * deviation)")
    ).selectExpr(
        "user_id",
        "movie_id",
        "rating",
        "deviation",
        f"{_UNIT_WEIGHT} AS score",
        "n_movies",
        "user_mean",
        "sqrt(squares) AS user_norm",
        "movie_id = first_movie AS is_first",
    )


def _normalize_entries(entries: DataFrame, add_totals: AddTotals) -> DataFrame:
    with_stats = add_totals(
        entries, size=F.count("*"), squares=F.expr("sum(deviation * deviation)")
    )
    return with_stats.selectExpr("id", "feature", f"{_UNIT_WEIGHT} AS weight", "size")
