"""Compute and storage cost metrics for user-user similarities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.scale import SIMILARITY_DECIMALS, round_half_away_from_zero
from reelwise.operators.hubs import Hubs
from reelwise.operators.joins import semi_join, anti_join
from reelwise.operators.products import VectorJoin, with_other_prefix
from reelwise.operators.ranking import rank_all
from reelwise.operators.seating import LocalityPartitioner, get_keys_with_bucket
from reelwise.operators.similarity import movie_sets
from reelwise.operators.tiles import tiled_join
from reelwise.workspace import materialize

# Sizing assumptions: a similarity is one double, a neighbour in memory takes three such values,
# and the serving machine has 8 GiB.
BYTES_PER_SIMILARITY = 8
BYTES_PER_NEIGHBOUR_IN_RAM = 24
RAM_BYTES = 8_589_934_592


def compute_cost_by_movie(ratings: DataFrame) -> DataFrame:
    """Rank movies by pairwise multiplication count and add the cumulative share of the total."""
    costs = (
        ratings.groupBy("movie_id")
        .agg(F.count_distinct("user_id").alias("n_raters"))
        .withColumn("n_products", F.expr("n_raters * (n_raters + 1) DIV 2"))
    )
    costs = materialize(costs, "movie-costs")
    ranked = rank_all(
        costs, [], [F.desc("n_products"), "movie_id"], so_far=F.col("n_products")
    )
    running_share = F.col("so_far") / costs.select(F.sum("n_products")).scalar()
    return ranked.withColumn("running_share", running_share).drop("so_far")


def count_pairs_by_overlap(vectors: DataFrame, self_join: VectorJoin) -> DataFrame:
    """Count all unordered vector pairs by overlap, including self-pairs and disjoint pairs.

    ``self_join`` must join ``vectors`` with itself. The result has one row of ``n_common, n_pairs,
    n_self_pairs, n_nonzero`` per distinct overlap.

    Disjoint pairs are never enumerated: their count is derived by subtracting the overlapping
    pairs from the U * (U + 1) / 2 total.
    """
    pair_products = self_join.products("id < other_id")
    self_products = vectors.groupBy("id").agg(
        F.expr("count(*) AS n_common"), F.expr("sum(weight * weight) AS dot")
    )
    total_pairs = self_products.selectExpr("count(*) * (count(*) + 1) DIV 2 AS n_all")
    adjustments = [
        _build_count_adjustments(
            self_products, "n_common", "dot", "1", n_self_pairs="1"
        ),
        _build_count_adjustments(pair_products, "n_common", "dot", "1"),
    ]
    if self_join.hubs:
        # Pairs that share a hub are counted in bulk using only their hub features, so subtract
        # the enumerated pairs from that count to avoid double counting.
        adjustments += [
            _build_hub_adjustments(self_join),
            _build_count_adjustments(pair_products, "hub_common", "hub_dot", "-1"),
        ]
    counts = total_pairs.selectExpr(
        "0L AS n_common", "n_all AS n_pairs", "0L AS n_self_pairs", "0L AS n_nonzero"
    )
    for adjustment in adjustments:
        counts = counts.union(adjustment)
    return (
        counts.groupBy("n_common")
        .agg(*[F.sum(name).alias(name) for name in counts.columns[1:]])
        .filter("n_pairs > 0")
    )


def _build_count_adjustments(
    df: DataFrame, n_common: str, dot: str, n_pairs: str, n_self_pairs: str = "0"
) -> DataFrame:
    """Build count deltas that move ``n_pairs`` pairs per row from overlap 0 to ``n_common``."""
    is_nonzero = round_half_away_from_zero(F.expr(dot), SIMILARITY_DECIMALS) != 0
    totals = df.groupBy(F.expr(f"bigint({n_common}) AS overlap")).agg(
        F.expr(f"sum({n_pairs}) AS moved"),
        F.expr(f"sum({n_self_pairs}) AS own"),
        F.sum(F.when(is_nonzero, F.expr(n_pairs)).otherwise(0)).alias("nonzero"),
    )
    return totals.selectExpr(
        "stack(2, overlap, moved, own, nonzero, 0L, -moved, 0L, 0L)"
    )


def _build_hub_adjustments(self_join: VectorJoin) -> DataFrame:
    """Build count deltas for pairs of distinct vectors that share a hub, grouped by hub profile."""
    hubs = self_join.hubs
    profile_groups = materialize(
        _coarsen_profiles(self_join)
        .groupBy(*hubs.columns)
        .agg(F.expr("count(*) AS n"), F.expr("min(id) AS id"))
        .selectExpr("*", f"explode(sequence(0, {len(hubs) - 1})) AS hub")
        .filter("getbit(hub_mask, hub) = 1"),
        "profile-groups",
    )
    is_first_shared_hub = "hub_mask & other_hub_mask & (shiftleft(1, hub) - 1) = 0"
    group_pairs = tiled_join(
        profile_groups, with_other_prefix(profile_groups, "hub"), "hub"
    )
    group_pairs = group_pairs.filter(f"id <= other_id AND {is_first_shared_hub}")
    n_pairs = "IF(id = other_id, n * (n - 1) DIV 2, n * other_n)"
    return _build_count_adjustments(group_pairs, hubs.n_common, hubs.dot, n_pairs)


def _coarsen_profiles(self_join: VectorJoin) -> DataFrame:
    """Set a single-hub profile's weight to 1 if that cannot change which products round to 0."""
    profiles = self_join.index_profiles
    epsilon = 10.0**-SIMILARITY_DECIMALS
    weights = profiles.select(
        F.explode(F.array(*self_join.hubs.weights)).alias("weight")
    )
    nonzero_weights = weights.filter(
        round_half_away_from_zero("weight", SIMILARITY_DECIMALS) != 0
    )
    min_abs_weight = nonzero_weights.select(F.min(F.abs("weight")))
    can_coarsen = F.expr(self_join.hubs.norm) * min_abs_weight.scalar() >= epsilon
    return profiles.withColumn("is_clear", can_coarsen).selectExpr(
        "id",
        "hub_mask",
        *[
            f"IF(is_clear AND hub_mask = {1 << hub_index}, 1, {name}) AS {name}"
            for hub_index, name in enumerate(self_join.hubs.weights)
        ],
    )


def compute_overlap_histogram(ratings: DataFrame) -> DataFrame:
    """Return the count and share of user pairs for each number of co-rated movies."""
    vectors = movie_sets(ratings)
    self_join = VectorJoin(vectors, vectors)
    pair_counts = count_pairs_by_overlap(vectors, self_join)
    # The unpartitioned window is safe: it holds one row per distinct overlap, far fewer than movies.
    return pair_counts.selectExpr(
        "n_common", "n_pairs", "n_self_pairs", "n_pairs / sum(n_pairs) OVER () AS share"
    )


def summarize_pair_counts(pair_counts: DataFrame) -> DataFrame:
    """Return one row with the total pair count, overlap statistics and bytes for non-zero pairs."""
    mean = "sum(double(n_pairs) * n_common) / sum(n_pairs)"
    mean_square = "sum(double(n_pairs) * n_common * n_common) / sum(n_pairs)"
    return pair_counts.selectExpr(
        "zeroifnull(sum(n_pairs)) AS n_similarities",
        "min(n_common) AS overlap_min",
        "max(n_common) AS overlap_max",
        f"{mean} AS overlap_mean",
        f"sqrt(abs({mean_square} - pow({mean}, 2))) AS overlap_stddev",
        f"zeroifnull(sum(n_nonzero)) * {BYTES_PER_SIMILARITY} AS nonzero_bytes",
    )


def compute_similarity_sizes(
    vectors: DataFrame,
    hubs: Hubs | None = None,
    partitioner: LocalityPartitioner | None = None,
) -> DataFrame:
    """Compute ``summarize_pair_counts`` for a set of vectors without materializing the pairs."""
    self_join = VectorJoin(vectors, vectors, hubs, partitioner)
    return summarize_pair_counts(count_pairs_by_overlap(vectors, self_join))


def compute_neighbour_storage(
    neighbours: DataFrame, ks: Sequence[int], ram_bytes: int = RAM_BYTES
) -> DataFrame:
    """Return ``k, stored_bytes, users_in_ram`` for each neighbourhood size."""
    return _build_storage_report(
        neighbours, {k: f"count_if(rank <= {k})" for k in ks}, ram_bytes
    )


def estimate_neighbour_storage(
    ratings: DataFrame, ks: Sequence[int], ram_bytes: int = RAM_BYTES
) -> DataFrame:
    """Derive the ``compute_neighbour_storage`` report without running a neighbour search.

    Each user has min(k, number of co-raters) neighbours. Anyone who rated a movie with more than
    ``max(ks)`` raters has a full neighbour list, so only less popular movies need to be joined.
    """
    vectors = movie_sets(ratings).drop("weight")
    popular_movies = (
        vectors.groupBy("feature")
        .count()
        .filter(f"count > {max(ks)}")
        .select("feature")
    )
    full_list_users = materialize(
        semi_join(vectors, popular_movies).select("id").distinct(), "full-lists"
    )
    n_co_raters = F.expr("count(DISTINCT other_id) - 1 AS n")
    co_rater_counts = VectorJoin(
        anti_join(vectors, full_list_users), vectors, Hubs()
    ).per_probe(
        lambda terms: terms.groupBy(get_keys_with_bucket(terms, "id")).agg(n_co_raters)
    )
    neighbour_counts = co_rater_counts.union(
        full_list_users.withColumn("n", F.lit(max(ks)))
    )
    return _build_storage_report(
        neighbour_counts, {k: f"zeroifnull(sum(least(n, {k})))" for k in ks}, ram_bytes
    )


def _build_storage_report(
    df: DataFrame, count_exprs: dict[int, str], ram_bytes: int
) -> DataFrame:
    stack_args = ", ".join(
        f"{k}L, {count_expr}" for k, count_expr in count_exprs.items()
    )
    return df.selectExpr(
        f"stack({len(count_exprs)}, {stack_args}) AS (k, n_stored)"
    ).selectExpr(
        "k",
        f"n_stored * {BYTES_PER_SIMILARITY} AS stored_bytes",
        f"{ram_bytes}L DIV nullifzero({BYTES_PER_NEIGHBOUR_IN_RAM} * k) AS users_in_ram",
    )
