"""Near-duplicate user detection that avoids comparing every pair of users who share a movie."""

from pyspark.sql import DataFrame

from reelwise.operators.joins import join_lookups
from reelwise.operators.products import with_other_prefix, compute_pair_products
from reelwise.operators.ranking import rank_all
from reelwise.operators.similarity import movie_sets
from reelwise.operators.tiles import tiled_join
from reelwise.workspace import materialize


def find_near_duplicate_users(ratings: DataFrame) -> DataFrame:
    """Return ``user_a < user_b, n_common, sim`` for all pairs with Jaccard similarity >= 0.5."""
    sets = movie_sets(ratings)
    candidates = materialize(_find_prefix_candidates(sets), "candidate-pairs")
    return (
        compute_pair_products(candidates, sets)
        .groupBy(*candidates.columns)
        .count()
        .selectExpr(
            "least(id, other_id) AS user_a",
            "greatest(id, other_id) AS user_b",
            "count AS n_common",
            "count / (size + other_size - count) AS sim",
        )
        .filter("sim >= 0.5")
    )


def _find_prefix_candidates(sets: DataFrame) -> DataFrame:
    """Use prefix filtering to find candidate user pairs that include all near duplicates.

    Near duplicates overlap by at least a third of their combined size, so by at least two thirds of
    the smaller set and half of the larger. With movies sorted rarest first, their first shared
    movie is thus in the first third of the smaller set and the first half of the larger, and enough
    movies must follow it in both to reach that overlap.
    """
    popularity = materialize(sets.groupBy("feature").count(), "popularity")
    ranked = rank_all(
        join_lookups(sets, feature=popularity), ["id"], ["count", "feature"]
    )
    prefixes = ranked.filter("rank <= size DIV 2 + 1").select(
        "id", "size", "feature", "rank"
    )
    prefixes = materialize(prefixes, "rarest-first")
    return (
        tiled_join(
            prefixes.filter("rank <= size DIV 3 + 1"),
            with_other_prefix(prefixes, "feature"),
            "feature",
        )
        .filter("size < other_size OR (size = other_size AND id < other_id)")
        .filter(
            "3 * (least(size - rank, other_size - other_rank) + 1) >= size + other_size"
        )
        .select("id", "size", "other_id", "other_size")
        .distinct()
    )
