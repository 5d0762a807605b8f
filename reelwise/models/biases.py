"""Model ratings as the global mean plus jointly fitted user and movie biases."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.joins import join_lookups
from reelwise.workspace import StepCheckpointer, materialize, materialize_with_metrics

DAMPING = 5.0
MAX_ITERATIONS = 1_000


@dataclass(frozen=True)
class Biases:
    """Fitted biases. ``users`` and ``movies`` each have an id, ``n_ratings`` and ``bias``.

    ``mean`` is None if there were no ratings.
    """

    mean: float | None
    users: DataFrame
    movies: DataFrame

    def adjusted_means(self) -> DataFrame:
        """Return ``subject, subject_id, n_ratings, adjusted_mean`` for every user and movie."""
        users, movies = (
            table.select(
                F.lit(subject).alias("subject"),
                F.col(f"{subject}_id").alias("subject_id"),
                "n_ratings",
                (F.col("bias") + self.mean).alias("adjusted_mean"),
            )
            for subject, table in (("user", self.users), ("movie", self.movies))
        )
        return users.union(movies)


def fit_biases(
    ratings: DataFrame, damping: float = DAMPING, tolerance: float = 1e-6
) -> Biases:
    """Fit the biases by least squares with an L2 penalty weighted by ``damping``.

    The optimal user biases have a closed form given the movie biases, which leaves one linear
    equation per movie. This system is solved by preconditioned conjugate gradients, with two passes
    over the ratings per iteration. It is diagonally dominant by at least ``damping``, so the error
    in any bias is at most the largest absolute residual divided by ``damping``. Iteration stops
    once that bound is within ``tolerance``.
    """
    pairs, metrics = materialize_with_metrics(
        ratings.groupBy("user_id", "movie_id").agg(
            F.expr("count(*) AS n"), F.expr("sum(rating) AS stars")
        ),
        "pairs",
        mean="sum(stars) / sum(n)",
    )
    pairs = pairs.withColumn(
        "surplus", F.col("stars") - F.col("n") * F.lit(metrics["mean"])
    )
    movies = _solve_movie_biases(pairs, damping, tolerance)
    with_movie_bias = join_lookups(pairs, movie_id=movies.select("movie_id", "bias"))
    return Biases(
        metrics["mean"],
        _compute_user_biases(with_movie_bias, "surplus - n * bias", damping),
        movies,
    )


def _compute_user_biases(
    pairs: DataFrame, residual_expr: str, damping: float
) -> DataFrame:
    biases = pairs.groupBy("user_id").agg(
        F.expr("sum(n) AS n_ratings"),
        F.expr(f"sum({residual_expr}) / (sum(n) + {damping}D) AS bias"),
    )
    return materialize(biases, "user-biases")


def _solve_movie_biases(
    pairs: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve for the movie biases using Chronopoulos-Gear conjugate gradients.

    This variant collects all of an iteration's inner products from a single write.
    """
    equations = (
        join_lookups(
            pairs,
            user_id=_compute_user_biases(pairs, "surplus", damping).select(
                "user_id", "bias"
            ),
        )
        .groupBy("movie_id")
        .agg(
            F.expr("sum(n) AS n_ratings"), F.expr("sum(surplus - n * bias) AS residual")
        )
    )
    state = materialize(equations, "movie-biases").selectExpr(
        "*", "0D AS bias", "0D AS direction", "0D AS direction_image"
    )
    previous = None
    checkpointer = StepCheckpointer(pairs.sparkSession)
    for _ in range(MAX_ITERATIONS):
        state = state.withColumn(
            "guess", F.expr(f"residual / (n_ratings + {damping}D)")
        )
        with checkpointer.next():
            state, metrics = materialize_with_metrics(
                _with_matvec_product(state, pairs, damping),
                "movie-biases",
                worst="zeroifnull(max(abs(residual)))",
                progress="sum(residual * guess)",
                curvature="sum(guess_image * guess)",
            )
        if metrics["worst"] <= tolerance * damping:
            return state.select("movie_id", "n_ratings", "bias")
        momentum = metrics["progress"] / previous["progress"] if previous else 0.0
        if previous:
            metrics["curvature"] -= momentum**2 * previous["curvature"]
        step_size = metrics["progress"] / metrics["curvature"]
        previous = metrics
        state = state.withColumns(
            {
                "direction": F.expr(f"guess + {momentum}D * direction"),
                "direction_image": F.expr(
                    f"guess_image + {momentum}D * direction_image"
                ),
            }
        ).withColumns(
            {
                "bias": F.expr(f"bias + {step_size}D * direction"),
                "residual": F.expr(f"residual - {step_size}D * direction_image"),
            }
        )
    raise RuntimeError(f"The biases did not settle within {MAX_ITERATIONS} iterations")


def _with_matvec_product(
    state: DataFrame, pairs: DataFrame, damping: float
) -> DataFrame:
    """Add ``guess_image``: the system matrix, with user biases eliminated, times ``guess``."""
    with_guess = join_lookups(pairs, movie_id=state.select("movie_id", "guess"))
    users = _compute_user_biases(with_guess, "-n * guess", damping).select(
        "user_id", "bias"
    )
    user_terms = (
        join_lookups(pairs, user_id=users)
        .groupBy("movie_id")
        .agg(F.expr("sum(n * bias) AS echo"))
    )
    product = F.expr(f"(n_ratings + {damping}D) * guess + echo")
    return (
        user_terms.join(state, "movie_id")
        .withColumn("guess_image", product)
        .drop("echo")
    )
