"""An approximate top-k search that may miss a match, but reports exact similarities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.scale import SIMILARITY_DECIMALS, round_half_away_from_zero
from reelwise.operators.hubs import Hubs
from reelwise.operators.nearest import TopKQuery, nearest
from reelwise.operators.products import VectorJoin, compute_pair_products
from reelwise.operators.ranking import top_n
from reelwise.operators.seating import LocalityPartitioner, get_keys_with_bucket
from reelwise.workspace import (
    StepCheckpointer,
    materialize,
    materialize_with_metrics,
    run_concurrently,
)

FIRST_CANDIDATES_PER_NEIGHBOUR = 3
INDEXED_PER_CANDIDATE = 3
DEPTH_GROWTH_FACTOR = 3
N_AUDITED_USERS = 500


def probable_nearest(vectors: DataFrame, k: int, min_recall: float = 0.95) -> DataFrame:
    """Return ``id, other_id, sim, rank`` for each vector's approximate top ``k`` with cosine > 0.

    Only a movie's strongest likes and dislikes are indexed, since they dominate high similarities.
    The cost is then linear in the number of ratings, regardless of movie popularity. Recall is
    measured against an exact search on a sample, and the depth grows until ``min_recall`` is met.
    """
    spark = vectors.sparkSession
    partitioner = LocalityPartitioner(vectors)
    depth, checkpointer = FIRST_CANDIDATES_PER_NEIGHBOUR * k, StepCheckpointer(spark)

    def compute_ground_truth() -> tuple[DataFrame, dict]:
        return materialize_with_metrics(
            _find_exact_neighbours_for_sample(vectors, k), "audit", n="count(*)"
        )

    def search() -> DataFrame:
        with checkpointer.next():
            matches = _find_approximate_neighbours(vectors, partitioner, k, depth)
            return materialize(matches, "probable-nearest")

    (ground_truth, metrics), neighbours = run_concurrently(
        spark, lambda step: step(), [compute_ground_truth, search]
    )
    while (
        neighbours.join(ground_truth, ["id", "other_id"], "left_semi").count()
        < min_recall * metrics["n"]
    ):
        depth *= DEPTH_GROWTH_FACTOR
        neighbours = search()
    return neighbours


def _find_exact_neighbours_for_sample(vectors: DataFrame, k: int) -> DataFrame:
    nonzero_vector_ids = vectors.filter("weight <> 0").select("id").distinct()
    sample = nonzero_vector_ids.orderBy(F.xxhash64("id")).limit(N_AUDITED_USERS)
    probes = materialize(
        vectors.join(F.broadcast(sample), "id", "left_semi"), "audit-sample"
    )
    return nearest(probes, vectors, TopKQuery(k, positive_only=True))


def _find_approximate_neighbours(
    vectors: DataFrame, partitioner: LocalityPartitioner, k: int, depth: int
) -> DataFrame:
    """Select ``depth`` candidates per vector from a pruned index, then rerank them exactly."""
    signed_entries = vectors.filter("weight <> 0").withColumn(
        "feature", F.expr("xxhash64(feature, weight > 0)")
    )
    by_magnitude = [F.abs("weight").desc(), "id"]
    pruned_index = top_n(
        signed_entries, ["feature"], by_magnitude, INDEXED_PER_CANDIDATE * depth
    )

    def select_candidates(terms: DataFrame) -> DataFrame:
        probe_keys = get_keys_with_bucket(terms, "id")
        pairs = terms.filter("id <> other_id").groupBy(
            *probe_keys, "size", "other_id", "other_size"
        )
        partial_dot = round_half_away_from_zero(
            F.expr("sum(weight * other_weight)"), SIMILARITY_DECIMALS
        )
        scored = pairs.agg(partial_dot.alias("sim"))
        return top_n(scored, probe_keys, [F.desc("sim"), "other_id"], depth).drop(
            "sim", "rank"
        )

    join = VectorJoin(
        signed_entries,
        materialize(pruned_index.drop("rank"), "strongest"),
        Hubs(),
        partitioner,
    )
    candidates = materialize(join.per_probe(select_candidates), "candidate-pairs")
    exact_sims = compute_pair_products(candidates, vectors, partitioner).groupBy(
        "id", "other_id"
    )
    exact_sims = exact_sims.agg(
        round_half_away_from_zero(F.sum("product"), SIMILARITY_DECIMALS).alias("sim")
    )
    return top_n(exact_sims.filter("sim > 0"), ["id"], [F.desc("sim"), "other_id"], k)
