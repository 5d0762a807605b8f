"""Generate top-N recommendations over the full catalogue from the neighbour model.

Only movies rated by a user's neighbours need scoring; all others get the user's mean and are
ranked by id. A *catch-all* account, one that rated much of the catalogue, would force every user
who has it as a neighbour to score all of those movies. To avoid this fan-out, a user's largest
catch-all neighbour, their *anchor*, is not expanded: its ratings are looked up only for movies the
other neighbours rated, and the rest of the catalogue is ranked once per anchor.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.scale import (
    PREDICTION_DECIMALS,
    predict_rating,
    round_half_away_from_zero,
)
from reelwise.models.neighbours import NeighbourModel
from reelwise.operators.joins import (
    join_lookups,
    semi_join,
    bitmap_prefilter,
    exclude_ids,
)
from reelwise.operators.products import MAX_TERMS_IN_ONE_TASK
from reelwise.operators.shortlists import (
    DEFAULT_TOP_N,
    get_top_n_from_catalogue,
    get_top_n_per_user,
    cross_join_catalogue,
)
from reelwise.operators.seating import BENCH, LocalityPartitioner, get_keys_with_bucket
from reelwise.operators.tiles import TiledJoin, align_partitioning, tiled_join
from reelwise.operators.votes import to_neighbour_votes, weighted_mean_deviation
from reelwise.sizing import fits_broadcast
from reelwise.workspace import materialize, run_concurrently

CATCH_ALL_MIN_MOVIES = 5_000
CATCH_ALL_MIN_CATALOGUE_SHARE = 0.02


def recommend(
    model: NeighbourModel,
    catalogue: DataFrame,
    users: DataFrame | None = None,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top ``n`` unrated movies for each of ``users`` (all users by default).

    The output columns are ``user_id, rank, movie_id, prediction``.
    """
    catalogue = catalogue.select("movie_id")
    excluded_movies = model.tastes.popularity.select("movie_id").join(
        catalogue, "movie_id", "left_anti"
    )
    neighbour_votes = exclude_ids(
        to_neighbour_votes(model.tastes.ratings), materialize(excluded_movies, "ids")
    )
    neighbour_votes = materialize(neighbour_votes, "voters")
    anchor_votes = to_neighbour_votes(
        model.tastes.ratings.filter(f"n_movies > {CATCH_ALL_MIN_MOVIES}")
    )
    partitioner = (
        model.tastes.seating
        if users is None
        else LocalityPartitioner(model.tastes.user_vectors(users))
    )
    target_users = _get_target_users(model, users)
    bucketed_users = (
        target_users
        if fits_broadcast(neighbour_votes)
        else partitioner.booked(target_users, "user_id")
    )
    links = materialize(
        _expand_neighbour_links(model, bucketed_users, catalogue), "links"
    )
    target_users = links.filter("neighbour_id = user_id")
    target_users = target_users.select(
        "user_id", "user_mean", "anchor_id", "anchor_sim"
    )
    neighbour_recs = materialize(
        _top_n_from_neighbours(links, neighbour_votes, anchor_votes, partitioner, n),
        "voted-lists",
    )

    # Without an anchor, other movies get the user's mean; skip the fallback if rank n beats it.
    prediction, user_mean = (
        round_half_away_from_zero(name, PREDICTION_DECIMALS)
        for name in ("prediction", "user_mean")
    )
    complete_users = (
        neighbour_recs.filter(f"rank = {n} AND anchor_id IS NULL")
        .filter(prediction > user_mean)
        .select("user_id")
    )
    fallback_users = materialize(
        target_users.join(complete_users, "user_id", "left_anti"), "askers"
    )
    fallback_links = semi_join(
        bitmap_prefilter(links, fallback_users, "user_id"),
        fallback_users.select("user_id"),
    )
    excluded_pairs = _join_neighbour_votes(fallback_links, neighbour_votes).select(
        "user_id", "movie_id"
    )
    fallback_recs = _top_n_fallback(
        fallback_users,
        materialize(excluded_pairs, "tallied"),
        anchor_votes,
        catalogue,
        n,
    )
    columns = ["user_id", "movie_id", "prediction"]
    recs = get_top_n_per_user(
        neighbour_recs.select(*columns).union(fallback_recs.select(*columns)), n
    )
    return recs.select("user_id", "rank", "movie_id", "prediction")


def _get_target_users(model: NeighbourModel, users: DataFrame | None) -> DataFrame:
    """Return ``user_id, user_mean, is_small`` for the users who need recommendations."""
    is_small = f"n_movies <= {CATCH_ALL_MIN_MOVIES} AS is_small"
    all_users = model.tastes.users.selectExpr("user_id", "user_mean", is_small)
    return all_users if users is None else all_users.join(users, "user_id", "left_semi")


def _expand_neighbour_links(
    model: NeighbourModel, target_users: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Join each user to their non-anchor ``neighbour_id, sim`` and add ``anchor_id, anchor_sim``.

    A self-link brings the user's own movies into the aggregation, where they are filtered out.
    """
    catalogue_threshold = catalogue.select(
        F.count("*") * CATCH_ALL_MIN_CATALOGUE_SHARE
    ).scalar()
    is_catch_all = F.col("n_movies") > F.greatest(
        catalogue_threshold, F.lit(CATCH_ALL_MIN_MOVIES)
    )
    all_users = model.tastes.users
    catch_alls = all_users.filter(is_catch_all).selectExpr(
        "user_id AS neighbour_id", "n_movies"
    )
    catch_alls = materialize(catch_alls, "catch-alls")
    # A lookup join that can't broadcast reads the neighbour lists twice.
    neighbours = model.lists() if fits_broadcast(catch_alls) else model.neighbours
    links = neighbours.filter("sim <> 0").select("user_id", "neighbour_id", "sim")
    self_links = target_users.selectExpr(
        "user_id", "user_id AS neighbour_id", "0D AS sim"
    )
    links = join_lookups(links, neighbour_id=catch_alls).unionByName(
        self_links, allowMissingColumns=True
    )
    # A user has at most k + 1 links, which bounds the window partition size.
    anchor_sort_key = (
        "IF(n_movies IS NULL, NULL, struct(-n_movies AS place, neighbour_id, sim))"
    )
    return (
        target_users.join(links, "user_id")
        .withColumn(
            "anchor", F.expr(f"min({anchor_sort_key}) OVER (PARTITION BY user_id)")
        )
        .selectExpr("*", "anchor.neighbour_id AS anchor_id", "anchor.sim AS anchor_sim")
        .filter("neighbour_id IS DISTINCT FROM anchor_id")
        .drop("anchor", "n_movies")
    )


def _join_neighbour_votes(links: DataFrame, neighbour_votes: DataFrame) -> DataFrame:
    """Join links to their neighbours' votes, prefiltering so unrelated votes aren't shuffled."""
    links = materialize(links, "links")
    filtered_votes = materialize(
        bitmap_prefilter(neighbour_votes, links, "neighbour_id"), "voters"
    )
    return tiled_join(links, filtered_votes, "neighbour_id")


def _top_n_from_neighbours(
    links: DataFrame,
    neighbour_votes: DataFrame,
    anchor_votes: DataFrame,
    seating: LocalityPartitioner,
    n: int,
) -> DataFrame:
    """Return each user's top ``n`` unrated movies among those rated by a non-anchor neighbour."""

    def aggregate_votes(votes: DataFrame) -> DataFrame:
        sums = votes.groupBy(get_keys_with_bucket(votes, "user_id", "movie_id")).agg(
            F.expr("sum(sim * deviation) AS weighted"),
            F.expr("sum(abs(sim)) AS weight"),
            F.expr("bool_or(neighbour_id = user_id) AS is_rated"),
            *[
                F.max(name).alias(name)
                for name in ("user_mean", "anchor_id", "anchor_sim")
            ],
        )
        return sums.filter("NOT is_rated")

    def select_top_n(sums: DataFrame) -> DataFrame:
        mean_deviation = weighted_mean_deviation(F.col("weighted"), F.col("weight"))
        prediction = predict_rating("user_mean", mean_deviation).alias("prediction")
        bucket_cols = get_keys_with_bucket(sums)
        scored = sums.select(
            *bucket_cols, "user_id", "user_mean", "anchor_id", "movie_id", prediction
        )
        return get_top_n_per_user(scored, n, *bucket_cols).drop(BENCH)

    # A regular user's votes are produced, aggregated and ranked within a single task.
    join = TiledJoin(links, neighbour_votes, "neighbour_id")
    is_regular = F.expr("is_small AND anchor_id IS NULL")
    if (skewed_users := join.prolific("user_id", MAX_TERMS_IN_ONE_TASK)) is not None:
        skew_flags = materialize(
            skewed_users.withColumn("prolific", F.lit(True)), "ids"
        )
        links = join_lookups(links, user_id=skew_flags)
        is_regular = is_regular & F.isnull("prolific")
    colocated_votes = join.gathered(
        links.filter(is_regular), "user_id", align_partitioning([join], seating)
    )
    anchor_votes = anchor_votes.withColumnRenamed("neighbour_id", "anchor_id")
    sums_with_anchor = (
        aggregate_votes(
            _join_neighbour_votes(links.filter(~is_regular), neighbour_votes)
        )
        .join(anchor_votes, ["anchor_id", "movie_id"], "left")
        .withColumn("weighted", F.expr("weighted + zeroifnull(anchor_sim * deviation)"))
        .withColumn(
            "weight", F.expr("weight + IF(deviation IS NULL, 0, abs(anchor_sim))")
        )
    )
    return select_top_n(aggregate_votes(colocated_votes)).union(
        select_top_n(sums_with_anchor)
    )


def _top_n_fallback(
    target_users: DataFrame,
    excluded_pairs: DataFrame,
    anchor_votes: DataFrame,
    catalogue: DataFrame,
    n: int,
) -> DataFrame:
    """Return each user's top ``n`` unrated movies among those no non-anchor neighbour rated."""
    user_groups = target_users.selectExpr("*", "signum(anchor_sim) AS side").selectExpr(
        "user_id",
        "user_mean",
        "anchor_id",
        "side",
        "concat_ws('/', anchor_id, side) AS band",
    )
    anchor_groups = user_groups.selectExpr(
        "band", "anchor_id AS neighbour_id", "side"
    ).distinct()
    bounds = (
        cross_join_catalogue(anchor_groups, catalogue)
        .join(anchor_votes, ["neighbour_id", "movie_id"], "left")
        .selectExpr("band", "movie_id", "zeroifnull(side * deviation) AS shift")
    )
    bounds = materialize(bounds, "anchor-shifts").selectExpr(
        "*", "shift AS low", "shift AS high"
    )
    return get_top_n_from_catalogue(
        user_groups, bounds, excluded_pairs, predict_rating("user_mean", "shift"), n
    )


def explain(model: NeighbourModel, recs: DataFrame) -> DataFrame:
    """Return each neighbour's rating of a recommended movie and its share of the mean deviation."""
    ratings = model.tastes.ratings.selectExpr(
        "user_id AS neighbour_id", "movie_id", "rating AS neighbour_rating", "deviation"
    )
    # A recommendation has at most k votes, which bounds the window partition size.
    total_weight = F.sum(F.abs("sim")).over(Window.partitionBy("user_id", "rank"))
    contribution = F.zeroifnull(
        weighted_mean_deviation(F.expr("nullifzero(sim * deviation)"), total_weight)
    )
    return (
        recs.join(model.neighbours.drop("rank"), "user_id")
        .join(ratings, ["neighbour_id", "movie_id"])
        .withColumn("contribution", contribution)
        .select(
            *recs.columns, "neighbour_id", "sim", "neighbour_rating", "contribution"
        )
    )


def compare_neighbourhood_sizes(
    model: NeighbourModel, catalogue: DataFrame, users: DataFrame, ks: Sequence[int]
) -> DataFrame:
    """Return each user's ``top_k<k>`` list for each ``k`` and the size of their intersection."""

    def recommend_for_k(k: int) -> DataFrame:
        return recommend(model.narrowed(k), catalogue, users).withColumn("k", F.lit(k))

    recs = reduce(
        DataFrame.union, run_concurrently(users.sparkSession, recommend_for_k, ks)
    )
    column_names = {k: f"top_k{k}" for k in ks}
    ranked_movies_sql = "sort_array(collect_list(struct(rank, movie_id)) FILTER (WHERE k = {})).movie_id"
    return (
        model.tastes.users.join(users, "user_id", "left_semi")
        .join(recs, "user_id", "left")
        .groupBy("user_id")
        .agg(
            *[
                F.expr(ranked_movies_sql.format(k)).alias(name)
                for k, name in column_names.items()
            ]
        )
        .withColumn(
            "n_shared",
            F.size(reduce(F.array_intersect, column_names.values())).cast("bigint"),
        )
    )
