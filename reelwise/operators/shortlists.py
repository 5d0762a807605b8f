"""Top-N movies per user from a catalogue, without scoring every user-movie pair.

Similar users form a *band*, within which each movie's prediction is bounded by ``low`` and
``high``. Each band's movies are ranked by ``low``. If a user has ``n`` eligible movies within some
depth of that ranking, they are guaranteed ``n`` predictions of at least the ``low`` at that depth.
Only movies whose ``high`` reaches that threshold are candidates for their top ``n``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.scale import recommendation_order
from reelwise.operators.joins import (
    join_lookups,
    lookup_join,
    semi_join,
    bitmap_prefilter,
)
from reelwise.operators.ranking import top_n
from reelwise.operators.tiles import tiled_join
from reelwise.sizing import estimate_task_count
from reelwise.workspace import materialize

DEFAULT_TOP_N = 5
RECOMMENDATIONS_SCHEMA = (
    "user_id bigint, rank bigint, movie_id bigint, prediction double"
)

# Extra ranking depths to try beyond n. A user with more excluded movies in the ranking than the
# largest margin allows for is scored against the whole catalogue.
CANDIDATE_DEPTH_MARGINS = (3, 27, 123, 507)


def get_top_n_per_user(
    scored: DataFrame, n: int = DEFAULT_TOP_N, *variants: str
) -> DataFrame:
    """Return the top ``n`` rows ranked by ``prediction``, per user and value of ``variants``."""
    return top_n(scored, ["user_id", *variants], recommendation_order(), n)


def get_top_n_from_catalogue(
    users: DataFrame, bounds: DataFrame, excluded: DataFrame, prediction: Column, n: int
) -> DataFrame:
    """Return each user's exact top ``n`` eligible movies: ``user_id, rank, movie_id, prediction``.

    ``users`` has one row per ``user_id`` with their ``band``. ``bounds`` has ``low`` and ``high``
    for each ``band`` and ``movie_id``, in any unit that sorts like the rounded prediction.
    ``prediction`` may use the columns of both. ``excluded`` lists ``user_id, movie_id`` pairs.
    """
    excluded = excluded.select("user_id", "movie_id")
    depths = [n + margin for margin in CANDIDATE_DEPTH_MARGINS]
    lower_bound_order = [F.desc("low"), "movie_id"]
    rankings = top_n(
        bounds.select("band", "movie_id", "low"),
        ["band"],
        lower_bound_order,
        depths[-1],
    )
    rankings = materialize(rankings, "charts")
    user_depths = materialize(
        _with_candidate_depth(users, rankings, excluded, depths), "chart-depths"
    )

    depth_thresholds = rankings.selectExpr(
        "band", "rank AS depth", "low AS bar", "movie_id AS bar_id"
    )
    user_depths = user_depths.withColumn(
        "shortlist", F.expr("concat_ws(':', band, depth)")
    )
    band_depths = user_depths.select("band", "depth", "shortlist").distinct()
    thresholds = materialize(
        band_depths.join(depth_thresholds, ["band", "depth"], "left"), "bars"
    )
    candidate_movies = (
        join_lookups(bounds, band=thresholds)
        .filter("shortlist IS NOT NULL")
        .filter("bar IS NULL OR high > bar OR (high = bar AND movie_id <= bar_id)")
        .drop("band", "depth", "bar", "bar_id", "low", "high")
    )
    candidate_movies = materialize(candidate_movies, "shortlists")
    candidate_pairs = tiled_join(user_depths, candidate_movies, "shortlist")
    scored = candidate_pairs.select(
        "user_id", "movie_id", prediction.alias("prediction")
    )
    excluded_candidates = bitmap_prefilter(excluded, candidate_movies, "movie_id")
    eligible = scored.join(excluded_candidates, ["user_id", "movie_id"], "left_anti")
    return get_top_n_per_user(eligible, n).select(
        "user_id", "rank", "movie_id", "prediction"
    )


def _with_candidate_depth(
    users: DataFrame, rankings: DataFrame, excluded: DataFrame, depths: list[int]
) -> DataFrame:
    """Add the smallest ``depth`` that gives each user enough eligible movies, or null if none."""
    movies = rankings.select("movie_id")
    ranked_exclusions = semi_join(
        bitmap_prefilter(excluded, movies, "movie_id"), movies
    ).distinct()
    with_bands = lookup_join(
        ranked_exclusions,
        users.select("user_id", "band"),
        "user_id",
        distributed_like=excluded,
    )
    when_clauses = " ".join(
        f"WHEN count_if(rank <= {depth}) <= {margin} THEN {depth}"
        for depth, margin in zip(depths, CANDIDATE_DEPTH_MARGINS)
    )
    required_depths = (
        lookup_join(with_bands, rankings, "band", "movie_id", how="inner")
        .groupBy("user_id")
        .agg(
            F.expr(f"CASE {when_clauses} END AS needed"), F.expr("true AS has_charted")
        )
    )
    return users.join(required_depths, "user_id", "left").selectExpr(
        *users.columns, f"IF(has_charted, needed, {depths[0]}) AS depth"
    )


def cross_join_catalogue(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Cross join a small set of bands or users with ``movies``, one catalogue shard per task."""
    n_shards = estimate_task_count(movies)
    sharded = movies.withColumn(
        "_shelf", F.expr(f"pmod(xxhash64(movie_id), {n_shards})")
    )
    replicated = df.withColumn(
        "_shelf", F.expr(f"explode(sequence(0L, {n_shards - 1}))")
    )
    return tiled_join(replicated, sharded, "_shelf").drop("_shelf")


def get_unrated_movies(
    users: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Pair each of ``users`` with every row of ``movies`` that they haven't rated."""
    rated = semi_join(ratings, users.select("user_id"))
    return cross_join_catalogue(users, movies).join(
        rated, ["user_id", "movie_id"], "left_anti"
    )


def compute_exposure(
    recommendations: DataFrame, movies: DataFrame, rater_counts: DataFrame
) -> DataFrame:
    """Count each catalogue movie's raters, recommendations and rank-1 recommendations."""
    combined = recommendations.select("movie_id", "rank").unionByName(
        rater_counts, allowMissingColumns=True
    )
    counts = combined.groupBy("movie_id").agg(
        F.expr("sum(count) AS n_raters"),
        F.expr("count(rank) AS n_shown"),
        F.expr("count_if(rank = 1) AS n_first"),
    )
    return movies.select("movie_id").join(counts, "movie_id", "left").fillna(0)


def with_titles(recommendations: DataFrame, movies: DataFrame) -> DataFrame:
    """Add movie titles, returning ``user_id, rank, movie_id, title, prediction``."""
    joined = join_lookups(materialize(recommendations, "lists"), movie_id=movies)
    return joined.select("user_id", "rank", "movie_id", "title", "prediction")
