"""Exact top-k search by dot product that doesn't pair up the vectors of a hub.

Two vectors that share only hubs have a positive product only if they agree in sign on one of
them, and that product is at most the product of their *hub norms* (Cauchy-Schwarz). So each hub
lines its vectors up in three queues, one for each sign that a probe can have there: by
*potential*, which is the hub norm if the signs agree and else 0, and then by id.

1. Every probe is compared with the vectors it overlaps outside the hubs, and with the heads of
   its queues.
2. If no vector behind those heads can beat its k-th best, the probe is done.
3. The other probes are searched again, as deep into their queues as their k-th best demands.

A crowd of equal vectors would tie all through a queue, so only its first few stay in the index.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.scale import SIMILARITY_DECIMALS, round_half_away_from_zero
from reelwise.operators.joins import join_lookups, anti_join
from reelwise.operators.products import VectorJoin, with_other_prefix
from reelwise.operators.ranking import top_n
from reelwise.operators.seating import LocalityPartitioner, get_keys_with_bucket
from reelwise.operators.tiles import TiledJoin, tiled_join
from reelwise.workspace import materialize, materialize_with_metrics

N_POTENTIAL_BANDS = 64
MANY_DUPLICATES_THRESHOLD = 1_000

_SIM_STEP = 10.0**-SIMILARITY_DECIMALS
_SIM_SENTINEL = -2.0


@dataclass(frozen=True)
class TopKQuery:
    """The ``k`` most similar other vectors among those that share ``min_common`` features."""

    k: int
    min_common: int = 1
    positive_only: bool = False

    @property
    def min_sim(self) -> float:
        """The lowest similarity that qualifies."""
        return _SIM_STEP / 2 if self.positive_only else _SIM_SENTINEL

    @property
    def head_length(self) -> int:
        """How many vectors of a queue the first pass reads. It affects speed, never the result."""
        return 2 * self.k + 16


def nearest(
    probes: DataFrame,
    index: DataFrame,
    wanted: TopKQuery,
    seating: LocalityPartitioner | None = None,
) -> DataFrame:
    """``id, other_id, dot, n_common, sim, rank``: each probe's best matches in the index.

    Vectors must not be longer than 1. Matches rank by ``sim``, the rounded product, then by id.
    """
    join = VectorJoin(probes, index, seating=seating, with_sizes=False)
    if join.hubs:
        copies = _find_redundant_duplicates(index, wanted.k)
        copies, found = materialize_with_metrics(copies, "surplus-copies", n="count(*)")
        if found["n"] >= MANY_DUPLICATES_THRESHOLD:
            index = materialize(anti_join(index, copies), "entries")
            join = VectorJoin(probes, index, seating=seating, with_sizes=False)
    best = partial(best_matches, join, wanted)
    if len(join.hubs) < wanted.min_common:
        return join.per_probe(best)
    queues = _HubQueues(join, wanted)
    first = materialize(join.per_probe(best, queues.with_heads()), "nearest")
    unsettled, found = materialize_with_metrics(
        queues.unsettled(first), "unsettled", n="count(*)"
    )
    if not found["n"]:
        return first
    contenders = queues.contenders(unsettled)
    second = best(
        join.spread_terms(unsettled).unionByName(contenders, allowMissingColumns=True)
    )
    return first.join(unsettled, "id", "left_anti").unionByName(second)


def _find_redundant_duplicates(index: DataFrame, k: int) -> DataFrame:
    """The ids of vectors that can be nobody's match, since k + 1 equal ones have smaller ids."""
    digests = ", ".join(
        f"bit_xor(xxhash64({seed}, feature, weight))" for seed in (0, 1)
    )
    vectors = index.groupBy("id").agg(F.expr(f"struct({digests}) AS digest"))
    eligible = top_n(vectors, ["digest"], ["id"], k + 1)
    return vectors.select("id").join(eligible, "id", "left_anti")


def best_matches(join: VectorJoin, wanted: TopKQuery, terms: DataFrame) -> DataFrame:
    """The rows of ``nearest`` among the pairs in ``terms``, in the tasks where those arise."""
    pairs = (
        join.sum_terms(terms.filter("id <> other_id"))
        .select(*get_keys_with_bucket(terms, "id", "other_id"), "dot", "n_common")
        .withColumn("sim", round_half_away_from_zero("dot", SIMILARITY_DECIMALS))
        .filter(f"n_common >= {wanted.min_common} AND sim >= {wanted.min_sim}D")
    )
    return top_n(
        pairs, get_keys_with_bucket(pairs, "id"), [F.desc("sim"), "other_id"], wanted.k
    )


def _band(potential: Column) -> Column:
    return F.ceil(
        F.least(F.greatest(potential, F.lit(0)), F.lit(1)) * N_POTENTIAL_BANDS
    )


class _HubQueues:
    """The queues of a join's hubs, and the probes that read them."""

    def __init__(self, join: VectorJoin, wanted: TopKQuery):
        self._hubs, self._wanted = join.hubs, wanted
        self._profile = ["id", *join.hubs.columns]
        self._readers = self._per_hub(join.probe_profiles).selectExpr(
            *self._profile, "size", "hub_norm", "3 * hub + sign AS queue"
        )
        self._members = (
            self._per_hub(join.index_profiles)
            .selectExpr("*", "explode(array(-1, 0, 1)) AS probe_sign")
            .selectExpr(
                *self._profile,
                "3 * hub + probe_sign AS queue",
                "IF(sign * probe_sign > 0, hub_norm, 0) AS potential",
            )
        )
        in_line = [F.desc("potential"), "id"]
        self._heads = materialize(
            top_n(self._members, ["queue"], in_line, wanted.head_length), "queue-heads"
        )

    def with_heads(self) -> TiledJoin:
        """Each probe with the heads of its queues, as terms without weights."""
        heads = with_other_prefix(self._heads.select("queue", *self._profile), "queue")
        return TiledJoin(self._readers, heads, "queue")

    def unsettled(self, found: DataFrame) -> DataFrame:
        """``id, floor``: probes for which an unread vector may reach their k-th best similarity."""
        last_read = self._heads.filter(f"rank = {self._wanted.head_length}").selectExpr(
            "queue", "potential", "id AS last_read_id"
        )
        kth_best = found.filter(f"rank = {self._wanted.k}").selectExpr(
            "id", "sim AS floor", "other_id AS floor_id"
        )
        # Behind a potential of 0 come only larger ids, which lose a tie at 0.
        may_improve = f"""IF(potential > 0,
                             hub_norm * potential >= floor - {_SIM_STEP},
                             floor < 0 OR (floor = 0 AND floor_id > last_read_id))"""
        return (
            join_lookups(self._readers, queue=last_read, id=kth_best)
            .fillna(self._wanted.min_sim, "floor")
            .filter(f"potential IS NOT NULL AND {may_improve}")
            .select("id", "floor")
            .distinct()
        )

    def contenders(self, unsettled: DataFrame) -> DataFrame:
        """Terms without weights for the queued vectors whose hubs alone reach a probe's floor."""
        first_band = F.col("queue") * (N_POTENTIAL_BANDS + 1)
        reach = F.col("floor") - _SIM_STEP
        needed = F.when(reach > 0, F.try_divide(reach, "hub_norm")).otherwise(0)
        bands = F.sequence(first_band + _band(needed), first_band + N_POTENTIAL_BANDS)
        readers = self._readers.join(unsettled, "id").withColumn(
            "band", F.explode(bands)
        )
        members = self._members.select(
            (first_band + _band(F.col("potential"))).alias("band"), *self._profile
        )
        # Around a norm or a filter of all hubs, each renamed hub doubles the constraints that the
        # optimizer derives. So the norms are stored, and the filter is a generator.
        readers = materialize(readers, "readers")
        members = materialize(members, "members")
        met = tiled_join(readers, with_other_prefix(members, "band"), "band")
        once_if_reached = F.when(F.expr(self._hubs.dot) >= reach, F.array(F.lit(True)))
        return met.withColumn("reached", F.explode(once_if_reached)).drop("reached")

    def _per_hub(self, profiles: DataFrame) -> DataFrame:
        """One row per hub of each vector with enough hubs to be matched through them alone."""
        weights = self._hubs.weights
        return (
            profiles.filter(f"bit_count(hub_mask) >= {self._wanted.min_common}")
            .selectExpr(
                "*",
                f"{self._hubs.norm} AS hub_norm",
                f"posexplode(array({', '.join(weights)})) AS (hub, hub_weight)",
            )
            .filter("getbit(hub_mask, hub) = 1")
            .selectExpr("*", "int(signum(hub_weight)) AS sign")
        )
