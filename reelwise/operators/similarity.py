"""User-user and movie-movie similarity tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.scale import SIMILARITY_DECIMALS, round_half_away_from_zero
from reelwise.operators.deviations import Tastes
from reelwise.operators.hubs import Hubs
from reelwise.operators.joins import AddTotals, apply_with_group_totals
from reelwise.operators.nearest import TopKQuery, nearest
from reelwise.operators.products import VectorJoin
from reelwise.operators.ranking import rank_all
from reelwise.workspace import materialize


def movie_sets(ratings: DataFrame) -> DataFrame:
    """Return each user's distinct movies as the entries of a sparse binary vector."""

    def deduplicate_and_add_size(pairs: DataFrame, add_totals: AddTotals) -> DataFrame:
        return add_totals(pairs.distinct(), size=F.count("*"))

    pairs = ratings.selectExpr("user_id AS id", "movie_id AS feature")
    sets = materialize(
        apply_with_group_totals(pairs, "id", deduplicate_and_add_size), "movie-sets"
    )
    return sets.withColumn("weight", F.lit(1.0))


def cosine_pairs(profiles: Tastes) -> DataFrame:
    """Return ``user_a <= user_b, sim, n_common`` for every pair with a non-zero adjusted cosine."""
    vectors = profiles.user_vectors()
    return (
        VectorJoin(vectors, vectors, Hubs())
        .products("id <= other_id")
        .withColumn("sim", round_half_away_from_zero("dot", SIMILARITY_DECIMALS))
        .filter("sim <> 0")
        .selectExpr("id AS user_a", "other_id AS user_b", "sim", "n_common")
    )


def jaccard_pairs(ratings: DataFrame) -> DataFrame:
    """Return ``user_a < user_b, n_common, n_union, sim`` for every pair with a movie in common."""
    sets = movie_sets(ratings)
    pairs = VectorJoin(sets, sets, Hubs()).products("id < other_id")
    return pairs.selectExpr(
        "id AS user_a",
        "other_id AS user_b",
        "n_common",
        "n_either AS n_union",
        "n_common / n_either AS sim",
    )


def compute_user_similarities(profiles: Tastes, users: DataFrame) -> DataFrame:
    """Compute cosine and Jaccard similarity of ``users`` to their co-raters, ranked by cosine."""
    join = VectorJoin(profiles.user_vectors(users), profiles.user_vectors(), Hubs())
    pairs = join.sum_terms(join.spread_terms().filter("id <> other_id")).select(
        F.col("id").alias("user_id"),
        "other_id",
        round_half_away_from_zero("dot", SIMILARITY_DECIMALS).alias("sim"),
        F.expr("n_common / n_either AS jaccard"),
        "n_common",
    )
    return rank_all(
        materialize(pairs, "user-pairs"), ["user_id"], [F.desc("sim"), "other_id"]
    )


def similar_movies(
    profiles: Tastes, n: int = 10, min_common_raters: int = 3
) -> DataFrame:
    """Return each movie's ``n`` most similar movies among those with a positive adjusted cosine."""
    vectors = profiles.movie_vectors()
    return nearest(
        vectors, vectors, TopKQuery(n, min_common_raters, positive_only=True)
    ).selectExpr("id AS movie_id", "rank", "other_id AS similar_id", "sim", "n_common")
