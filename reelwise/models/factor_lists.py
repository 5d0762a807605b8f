"""Exact top-N recommendations from the factor model, without scoring every user-movie pair.

Users with similar factors are bucketed into grid cells. Scoring the top movies of their cell's
centroid gives each user a threshold (``floor``): a lower bound on their n-th best score. For a
user p and a movie q,

    bias + p.q <= bias + |p| |q|,

which also holds, more tightly, in a basis that whitens the movie factors. Only movies with a large
bias or norm have an upper bound that reaches a threshold. Users with a similar norm and threshold
share a shortlist of those movies, and all other movies are pruned.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.scale import PREDICTION_DECIMALS, clamp_rating
from reelwise.models.factors import FactorModel, dot_product
from reelwise.operators.joins import semi_join
from reelwise.operators.ranking import top_n
from reelwise.operators.shortlists import (
    DEFAULT_TOP_N,
    RECOMMENDATIONS_SCHEMA,
    get_top_n_per_user,
    cross_join_catalogue,
)
from reelwise.operators.tiles import tiled_join
from reelwise.workspace import materialize, materialize_with_metrics

# These affect performance only, never results. Lengths (norms) are relative to the mean user norm.
CELLS_PER_LENGTH = 2
MAX_CELL_AXES = 4
BANDS_PER_LOG_LENGTH = 48
THRESHOLD_STEP = 0.02
SEED_USER_NORMS = (0, 0.5, 1, 3)
N_SEED_MOVIES = 1_000
# Users with too few unrated candidates are retried with more, then fall back to the full catalogue.
EXTRA_CANDIDATE_COUNTS = (11, 507)

_ROUNDING_TOLERANCE = 2 * 10.0**-PREDICTION_DECIMALS
_USER_COLUMNS = ("user_id", "user_bias", "user_factors")
_MOVIE_COLUMNS = ("movie_id", "movie_bias", "movie_factors")


def recommend(
    model: FactorModel, catalogue: DataFrame, rated: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each user's top movies not in ``rated`` as ``user_id, rank, movie_id, prediction``.

    Movies are ranked before scores are clamped to the rating scale. A movie with no ratings has
    zero bias.
    """
    if model.mean is None:
        return catalogue.sparkSession.createDataFrame([], RECOMMENDATIONS_SCHEMA)
    scored = candidates(model, catalogue, rated, n).selectExpr(
        "user_id", "movie_id", f"{model.mean}D + user_bias + score AS prediction"
    )
    ranked = get_top_n_per_user(scored, n)
    return ranked.select(
        "user_id", "rank", "movie_id", clamp_rating("prediction").alias("prediction")
    )


def candidates(
    model: FactorModel, catalogue: DataFrame, rated: DataFrame, n: int
) -> DataFrame:
    """Return a superset of each user's top ``n`` unrated movies, with their ``score``."""
    n_factors = model.settings.n_factors
    rated = rated.select("user_id", "movie_id")
    user_axes, movie_axes = _compute_principal_axes(model.movies, n_factors)
    movies = _get_eligible_movies(catalogue, model, rated, n)
    movies = materialize(
        movies.withColumn("reach", _projected_norm("movie_factors", movie_axes)),
        "movies",
    )
    users, metrics = materialize_with_metrics(
        model.users.withColumn("length", _projected_norm("user_factors", user_axes)),
        "user-lengths",
        mean="avg(length)",
    )
    mean_norm = metrics["mean"] or 1.0
    cell_coords = [
        F.floor(_project_onto_axis("user_factors", axis) / mean_norm * CELLS_PER_LENGTH)
        for axis in user_axes[:MAX_CELL_AXES]
    ]
    user_cells = users.select(*_USER_COLUMNS, F.xxhash64(*cell_coords).alias("cell"))
    thresholds = _compute_score_thresholds(
        user_cells, _select_seed_movies(movies, mean_norm, n), rated, n_factors, n
    )
    band = F.when(
        F.isnotnull("floor"),
        F.ceil(F.log1p(users.length / mean_norm) * BANDS_PER_LOG_LENGTH),
    )
    user_thresholds = users.join(thresholds, "user_id", "left").select(
        *users.columns,
        F.coalesce(band, F.lit(-1)).alias("band"),
        F.xxhash64(band, F.floor(F.col("floor") / THRESHOLD_STEP)).alias("shortlist"),
        F.expr(f"coalesce(floor - {_ROUNDING_TOLERANCE}, double('-inf')) AS bar"),
    )
    user_thresholds = materialize(user_thresholds, "user-floors")
    pairs = tiled_join(
        user_thresholds.drop("band", "length"),
        _build_shortlists(user_thresholds, movies),
        "shortlist",
    )
    return _exclude_rated(
        pairs.withColumn("score", _score(n_factors)).filter("score >= bar"), rated
    )


def _get_eligible_movies(
    catalogue: DataFrame, model: FactorModel, rated: DataFrame, n: int
) -> DataFrame:
    """Return the catalogue, keeping only the first ``n`` cold-start movies since they all tie."""
    known = model.movies.select("movie_id").union(rated.select("movie_id")).distinct()
    ids = catalogue.select("movie_id")
    cold_start = ids.join(known, "movie_id", "left_anti").orderBy("movie_id").limit(n)
    eligible = ids.join(known, "movie_id", "left_semi").union(cold_start)
    return eligible.join(model.movies, "movie_id", "left").selectExpr(
        "movie_id",
        "zeroifnull(movie_bias) AS movie_bias",
        f"coalesce(movie_factors, array_repeat(0D, {model.settings.n_factors})) AS movie_factors",
    )


def _compute_principal_axes(
    movies: DataFrame, n_factors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the movies' principal axes, largest first, scaled for users and inversely for movies."""
    moments = [
        f"zeroifnull(avg(movie_factors[{row}] * movie_factors[{column}]))"
        for row, column in np.ndindex(n_factors, n_factors)
    ]
    matrix = np.reshape(
        tuple(movies.selectExpr(moments).first()), (n_factors, n_factors)
    )
    variances, axes = np.linalg.eigh(matrix)
    scales = np.sqrt(np.maximum(variances, 1e-6 * variances.max() + 1e-100))
    return (axes * scales).T[::-1], (axes / scales).T[::-1]


def _select_seed_movies(movies: DataFrame, mean_norm: float, n: int) -> DataFrame:
    """Select the movies with the highest score upper bounds at a few typical user norms."""
    top_per_norm = (
        movies.orderBy(
            F.expr(f"movie_bias + {relative_norm * mean_norm}D * reach").desc(),
            "movie_id",
        )
        .limit(n + N_SEED_MOVIES)
        .select(*_MOVIE_COLUMNS)
        for relative_norm in SEED_USER_NORMS
    )
    return materialize(reduce(DataFrame.union, top_per_norm).distinct(), "rim")


def _compute_score_thresholds(
    users: DataFrame, seed_movies: DataFrame, rated: DataFrame, n_factors: int, n: int
) -> DataFrame:
    """Return ``user_id, floor``: each user's n-th best score among their cell's top movies.

    Movies the user has rated are excluded, and users left with fewer than ``n`` are omitted.
    """
    rated = materialize(semi_join(rated, seed_movies.select("movie_id")), "rated")
    thresholds = []
    centroid = F.array(*[F.expr(f"avg(user_factors[{i}])") for i in range(n_factors)])
    for n_extra in EXTRA_CANDIDATE_COUNTS:
        users, metrics = materialize_with_metrics(users, "user-cells", n="count(*)")
        if thresholds and not metrics["n"]:
            break
        centroids = materialize(
            users.groupBy("cell").agg(centroid.alias("user_factors")), "centres"
        )
        order = [_score(n_factors).desc(), "movie_id"]
        top_movies = top_n(
            cross_join_catalogue(centroids, seed_movies), ["cell"], order, n + n_extra
        )
        pairs = tiled_join(
            users,
            materialize(top_movies["cell", *_MOVIE_COLUMNS], "favourites"),
            "cell",
        )
        scored = _exclude_rated(pairs.withColumn("score", _score(n_factors)), rated)
        nth_best = top_n(scored, ["user_id"], [F.desc("score")], n).filter(
            f"rank = {n}"
        )
        thresholds.append(
            materialize(nth_best.selectExpr("user_id", "score AS floor"), "floors")
        )
        users = users.join(thresholds[-1], "user_id", "left_anti")
    return reduce(DataFrame.union, thresholds)


def _build_shortlists(user_thresholds: DataFrame, movies: DataFrame) -> DataFrame:
    """Return, per ``shortlist``, the movies whose upper bound meets its lowest user threshold."""
    loosest_bounds = [F.max("length").alias("length"), F.min("bar").alias("bar")]
    may_qualify = f"movie_bias + length * reach + {_ROUNDING_TOLERANCE} >= bar"
    bounds = materialize(
        user_thresholds.groupBy("band", "shortlist").agg(*loosest_bounds), "bars"
    )
    band_movies = cross_join_catalogue(
        bounds.groupBy("band").agg(*loosest_bounds), movies
    ).filter(may_qualify)
    joined = tiled_join(
        bounds,
        materialize(band_movies["band", "reach", *_MOVIE_COLUMNS], "charts"),
        "band",
    )
    return materialize(
        joined.filter(may_qualify).select("shortlist", *_MOVIE_COLUMNS), "shortlists"
    )


def _exclude_rated(scored: DataFrame, rated: DataFrame) -> DataFrame:
    scores = scored.select("user_id", "user_bias", "movie_id", "score")
    return scores.join(rated, ["user_id", "movie_id"], "left_anti")


def _score(n_factors: int) -> Column:
    return F.expr(
        f"movie_bias + {dot_product('user_factors', 'movie_factors', n_factors)}"
    )


def _project_onto_axis(factors: str, axis: np.ndarray) -> Column:
    terms = [f"{factors}[{i}] * {weight}D" for i, weight in enumerate(axis.tolist())]
    return F.expr(" + ".join(terms))


def _projected_norm(factors: str, axes: np.ndarray) -> Column:
    return F.sqrt(sum(_project_onto_axis(factors, axis) ** 2 for axis in axes))
