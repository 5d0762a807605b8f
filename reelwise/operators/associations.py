"""Item-based recommendations and association rule mining over liked movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.scale import (
    MIN_LIKED_RATING,
    SIMILARITY_DECIMALS,
    round_half_away_from_zero,
)
from reelwise.operators.deviations import Tastes
from reelwise.operators.hubs import Hubs
from reelwise.operators.joins import join_lookups, lookup_join, semi_join
from reelwise.operators.products import (
    MAX_ENTRIES_IN_ONE_TASK,
    VectorJoin,
    compute_pair_products,
)
from reelwise.operators.ranking import top_n
from reelwise.operators.seating import colocate_by_bucket, get_keys_with_bucket
from reelwise.operators.shortlists import DEFAULT_TOP_N
from reelwise.operators.similarity import similar_movies
from reelwise.operators.tiles import TiledJoin
from reelwise.sizing import fits_broadcast
from reelwise.workspace import materialize


def recommend_similar_movies(
    tastes: Tastes, catalogue: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Recommend the unrated movies most similar to each user's liked movies.

    Returns ``user_id, rank, movie_id, score, because_id``. The score sums a movie's similarities
    to the liked movies that have it in their top ten; ``because_id`` is the most similar of those.
    """
    similarities = materialize(similar_movies(tastes), "similar-movies")
    neighbours = similarities.selectExpr(
        "movie_id AS liked", "similar_id AS movie_id", "sim"
    )
    neighbours = semi_join(neighbours, catalogue.select("movie_id")).groupBy("liked")
    neighbour_array = F.expr("collect_list(struct(movie_id, sim)) AS relatives")
    neighbours = materialize(neighbours.agg(neighbour_array), "relatives")
    ratings = tastes.ratings.selectExpr(
        "user_id",
        "movie_id AS liked",
        f"rating >= {MIN_LIKED_RATING} AS is_liked",
        "n_movies",
    )
    fits_one_task = F.col("n_movies") <= MAX_ENTRIES_IN_ONE_TASK
    non_skewed = ratings.filter(fits_one_task)
    n_tasks = TiledJoin(neighbours, ratings, "liked").n_tasks
    if fits_broadcast(neighbours):
        colocated = join_lookups(
            non_skewed.repartition(n_tasks, "user_id"), liked=neighbours
        )
    else:
        bucketed = tastes.seating.seated(non_skewed, "user_id", n_tasks)
        colocated = colocate_by_bucket(bucketed, n_tasks, (neighbours, ["liked"]))
    skewed = join_lookups(ratings.filter(~fits_one_task), liked=neighbours)
    return _rank_similar_movies(colocated, n).union(_rank_similar_movies(skewed, n))


def _rank_similar_movies(ratings: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` movies from ratings joined to their ``relatives`` arrays."""
    # Emit each rated movie with a null similarity so it can be filtered out as already rated.
    self_entry_sql = "array(struct(liked AS movie_id, double(NULL) AS sim))"
    candidates_sql = f"IF(is_liked AND relatives IS NOT NULL, concat(relatives, {self_entry_sql}), {self_entry_sql})"
    user_keys = get_keys_with_bucket(ratings, "user_id")
    scored = (
        ratings.selectExpr(*user_keys, "liked", f"inline({candidates_sql})")
        .groupBy(*user_keys, "movie_id")
        .agg(
            round_half_away_from_zero(F.sum("sim"), SIMILARITY_DECIMALS).alias("score"),
            F.expr("min_by(liked, struct(-sim, liked)) AS because_id"),
            F.expr("bool_or(sim IS NULL) AS is_rated"),
        )
    )
    top_movies = top_n(
        scored.filter("NOT is_rated"), user_keys, [F.desc("score"), "movie_id"], n
    )
    return top_movies.select("user_id", "rank", "movie_id", "score", "because_id")


def mine_association_rules(
    ratings: DataFrame, min_support: int = 10, min_confidence: float = 0.5
) -> DataFrame:
    """Mine rules of the form: users who like ``first_id`` and ``second_id`` also like ``then_id``.

    ``first_id`` equals ``second_id`` for single-movie antecedents. Each movie and each frequent
    pair is represented as a vector of the users who like it. A rule's support ``n_all`` is the
    overlap of the antecedent and consequent vectors.
    """
    liked = ratings.filter(f"rating >= {MIN_LIKED_RATING}").select(
        "movie_id", "user_id"
    )
    likes = materialize(liked.toDF("id", "feature").distinct(), "likes")
    sizes = (
        likes.groupBy("id")
        .agg(F.count("*").alias("size"))
        .filter(f"size >= {min_support}")
    )
    sizes = materialize(sizes, "fan-counts")
    movie_vectors = materialize(lookup_join(likes, sizes, "id", how="inner"), "fans")
    movie_vectors = movie_vectors.withColumn("weight", F.lit(1.0))
    other_sizes = sizes.toDF("other_id", "other_size")

    single_rules = join_lookups(
        _find_frequent_overlaps(movie_vectors, movie_vectors, min_support).filter(
            "id <> other_id"
        ),
        id=sizes,
    )
    pairs = join_lookups(single_rules.filter("id < other_id"), other_id=other_sizes)
    pairs = materialize(
        pairs.withColumn("pair", F.monotonically_increasing_id()), "movie-pairs"
    )
    pair_vectors = compute_pair_products(pairs, movie_vectors).selectExpr(
        "pair AS id", "feature", "product AS weight", "n_common AS size"
    )
    pair_rules = join_lookups(
        _find_frequent_overlaps(
            materialize(pair_vectors, "fans"), movie_vectors, min_support
        ),
        id=pairs.select("pair", "id", "other_id", "n_common").toDF(
            "id", "first", "second", "size"
        ),
    ).filter("other_id NOT IN (first, second)")

    columns = ["other_id", "size", "n_common"]
    rules = pair_rules.select("first", "second", *columns).union(
        single_rules.select("id", "id", *columns)
    )
    n_users = likes.select(F.count_distinct("feature")).scalar()
    return join_lookups(
        rules.filter(f"n_common >= {min_confidence} * size"), other_id=other_sizes
    ).select(
        F.col("first").alias("first_id"),
        F.col("second").alias("second_id"),
        F.col("other_id").alias("then_id"),
        F.col("size").alias("n_if"),
        F.col("n_common").alias("n_all"),
        F.expr("n_common / size AS confidence"),
        (F.expr("n_common / size / other_size") * n_users).alias("lift"),
    )


def _find_frequent_overlaps(
    antecedents: DataFrame, consequents: DataFrame, min_support: int
) -> DataFrame:
    """Return the vector pairs whose overlap is at least ``min_support``.

    Hubs are capped at ``min_support - 1`` so no pair can reach the threshold through hubs alone.
    """
    hubs = Hubs(Hubs.find(antecedents, consequents).features[: min_support - 1])
    overlaps = (
        VectorJoin(antecedents, consequents, hubs)
        .products()
        .filter(f"n_common >= {min_support}")
    )
    return materialize(overlaps.select("id", "other_id", "n_common"), "supports")
