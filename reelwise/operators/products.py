"""Dot products between sparse vectors that are stored as rows.

A set of vectors is a DataFrame of *entries* ``id, feature, weight, size``, one per vector and
feature, where ``size`` counts the vector's entries. For user similarity a vector is a user and a
feature is a movie; for movie similarity the roles are reversed.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from reelwise.operators.hubs import Hubs
from reelwise.operators.joins import (
    join_lookups,
    hash_join,
    prune_to_requested_keys,
    semi_join,
)
from reelwise.operators.seating import (
    BENCH,
    PARTY,
    LocalityPartitioner,
    colocate_by_bucket,
    get_keys_with_bucket,
)
from reelwise.operators.tiles import (
    IS_SPREAD,
    TiledJoin,
    TiledSelfJoin,
    align_partitioning,
    tiled_join,
)
from reelwise.sizing import fits_broadcast
from reelwise.workspace import materialize, materialize_with_metrics

MAX_ENTRIES_IN_ONE_TASK = 5_000
MAX_TERMS_IN_ONE_TASK = 2_000_000
MAX_ENTRIES_IN_ONE_ROW = 256


def with_other_prefix(df: DataFrame, *kept: str) -> DataFrame:
    """Prefix all columns except ``kept`` with ``other_``, for use as the right side of a pair."""
    return df.toDF(*[name if name in kept else f"other_{name}" for name in df.columns])


def compute_pair_products(
    pairs: DataFrame, vectors: DataFrame, seating: LocalityPartitioner | None = None
) -> DataFrame:
    """Compute the ``product`` per common feature for each ``id, size, other_id, other_size`` pair.

    Two short vectors are packed into arrays and intersected, so only common features become rows.
    Otherwise the shorter vector is looked up in the longer, so the shorter one bounds the cost.
    If each ``id`` has a bounded number of pairs, ``seating`` lets them share the shuffled arrays.
    """
    fits_one_row = F.greatest("size", "other_size") <= MAX_ENTRIES_IN_ONE_ROW
    short_vectors = vectors.filter(f"size <= {MAX_ENTRIES_IN_ONE_ROW}")
    intersected = _compute_products_by_intersection(
        pairs.filter(fits_one_row), short_vectors, seating
    )
    return intersected.union(
        _compute_products_by_lookup(pairs.filter(~fits_one_row), vectors)
    )


def _compute_products_by_intersection(
    pairs: DataFrame, vectors: DataFrame, seating: LocalityPartitioner | None
) -> DataFrame:
    entries = vectors.groupBy("id").agg(
        F.expr("collect_list(struct(feature, weight)) AS entries")
    )
    packed = entries.selectExpr(
        "id", "entries.feature AS features", "entries.weight AS weights"
    )
    packed = materialize(packed, "packed-vectors")
    weight, other_weight = (
        f"{prefix}weights[array_position({prefix}features, feature) - 1]"
        for prefix in ("", "other_")
    )
    if seating is None or fits_broadcast(packed):
        joined = join_lookups(pairs, id=packed, other_id=with_other_prefix(packed))
    else:
        n_tasks = TiledJoin(pairs, packed, "id").n_tasks
        bucketed_pairs = seating.seated(pairs, "id", n_tasks)
        joined = colocate_by_bucket(
            bucketed_pairs,
            n_tasks,
            (packed, ["id"]),
            (with_other_prefix(packed), ["other_id"]),
        )
    common = joined.withColumn(
        "feature", F.explode(F.array_intersect("features", "other_features"))
    )
    return common.selectExpr(
        *pairs.columns, "feature", f"{weight} * {other_weight} AS product"
    )


def _compute_products_by_lookup(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    long_vectors = vectors.filter(f"size > {MAX_ENTRIES_IN_ONE_ROW}")
    oriented_pairs = pairs.selectExpr(
        "*",
        "IF(size <= other_size, id, other_id) AS shorter",
        "IF(size <= other_size, other_id, id) AS longer",
    )
    shorter, longer = (
        entries.selectExpr(f"id AS {side}", "feature", f"weight AS {side}_weight")
        for side, entries in (("shorter", vectors), ("longer", long_vectors))
    )
    joined = hash_join(
        tiled_join(oriented_pairs, shorter, "shorter"), longer, ["longer", "feature"]
    )
    return joined.selectExpr(
        *pairs.columns, "feature", "shorter_weight * longer_weight AS product"
    )


class VectorJoin:
    """Joins each *probe* vector with the *index* vectors that share a feature with it.

    Pairs that share only ``hubs`` are excluded, for the caller to handle in bulk through
    ``probe_profiles`` and ``index_profiles``. Hubs are detected automatically if not given. Results
    for the returned pairs are always exact, hubs included. Joins on the same probes can reuse one
    ``seating`` partitioner. If ``with_sizes`` is false, vector sizes aren't shuffled with the
    entries, and the pairs have no ``n_either`` column.
    """

    def __init__(
        self,
        probes: DataFrame,
        index: DataFrame,
        hubs: Hubs | None = None,
        seating: LocalityPartitioner | None = None,
        with_sizes: bool = True,
    ):
        self._with_sizes = with_sizes
        self._seating = seating or LocalityPartitioner(probes)
        self.popularity = popularity = self._seating.popularity(index)
        self.hubs = hubs = (
            Hubs.find(probes, index, popularity()) if hubs is None else hubs
        )
        self.probe_profiles = self.index_profiles = None
        if hubs:
            is_self_join = probes is index
            partitioner = (
                self._seating if is_self_join and not fits_broadcast(index) else None
            )
            self.index_profiles, index = hubs.split(index, partitioner)
            self.probe_profiles, probes = (
                (self.index_profiles, index) if is_self_join else hubs.split(probes)
            )
        if probes is not index:
            index = prune_to_requested_keys(probes, index, "feature")
        join_cls = TiledSelfJoin if probes is index else TiledJoin
        right = with_other_prefix(index.drop(PARTY), "feature")
        is_hub = hubs.contain("feature")
        self._tiles = join_cls(
            probes, right, "feature", lambda: popularity().filter(~is_hub)
        )

    def products(self, condition: str = "true") -> DataFrame:
        """Apply ``sum_terms`` to overlapping pairs whose ``id, other_id`` satisfy ``condition``."""
        return self.per_probe(lambda terms: self.sum_terms(terms.filter(condition)))

    def per_probe(
        self, transform: Callable[[DataFrame], DataFrame], *extra_joins: TiledJoin
    ) -> DataFrame:
        """Apply ``transform`` to the *terms*: probe entries joined with index entries on feature.

        Terms far outnumber ratings. A probe's terms are produced in one task, so ``transform`` can
        sum and rank them without a shuffle. A probe with very many entries or terms would overload
        a task, so its terms stay distributed. ``extra_joins`` of ``id, size`` rows are unioned with
        the terms.
        """
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        return self.per_probe_apart(
            lambda *dfs: transform(reduce(union_by_name, dfs)), *extra_joins
        )

    def per_probe_apart(
        self,
        transform: Callable[..., DataFrame],
        *extra_joins: TiledJoin,
        spread: DataFrame | None = None,
    ) -> DataFrame:
        """Like ``per_probe``, but pass each join's rows as a separate argument after the terms.

        Rows whose ``id`` is in ``spread`` always stay distributed across tasks.
        """
        joins = [self._tiles, *extra_joins]
        seating = align_partitioning(joins, self._seating)
        optional_id_dfs = [
            spread,
            *(join.prolific("id", MAX_TERMS_IN_ONE_TASK) for join in joins),
        ]
        is_skewed, flag_lookups = f"size > {MAX_ENTRIES_IN_ONE_TASK}", {}
        if skewed_id_dfs := [ids for ids in optional_id_dfs if ids is not None]:
            ids = (
                reduce(DataFrame.union, skewed_id_dfs)
                .distinct()
                .withColumn("prolific", F.lit(True))
            )
            ids, metrics = materialize_with_metrics(ids, "ids", n="count(*)")
            if metrics["n"]:
                is_skewed, flag_lookups = f"{is_skewed} OR prolific IS NOT NULL", {
                    "id": ids
                }

        def flag_skewed(df: DataFrame) -> DataFrame:
            df = (
                join_lookups(df, **flag_lookups)
                .withColumn(IS_SPREAD, F.expr(is_skewed))
                .drop("prolific")
            )
            return df if self._with_sizes else df.drop("size")

        colocated, distributed = zip(
            *[join.parted(flag_skewed(join.left), "id", seating) for join in joins]
        )
        return transform(*colocated).drop(BENCH).unionByName(transform(*distributed))

    def spread_terms(self, ids: DataFrame | None = None) -> DataFrame:
        """Return the terms of all probes, or of those in ``ids``, distributed across tasks.

        Use this when there are too few probes to keep all tasks busy.
        """
        probes = self._tiles.left
        return self._tiles.rows(
            probes if ids is None else semi_join(probes, ids.select("id"))
        )

    def sum_terms(self, terms: DataFrame, **extra_aggs: str) -> DataFrame:
        """Aggregate terms into ``id, other_id, dot, n_common, n_either, hub_dot, hub_common``.

        The last two are the hubs' part of ``dot`` and ``n_common``. ``extra_aggs`` adds further SQL
        aggregates. A term without weights only ensures that its pair appears in the result.
        """
        columns = self._products(F.expr) | {
            name: F.expr(sql) for name, sql in extra_aggs.items()
        }
        return terms.groupBy(get_keys_with_bucket(terms, "id", "other_id")).agg(
            *[value.alias(name) for name, value in columns.items()]
        )

    def with_products(self, df: DataFrame, pair_window: WindowSpec) -> DataFrame:
        """Add the ``sum_terms`` columns, computed over ``pair_window``, to terms and other rows."""
        return df.withColumns(self._products(lambda sql: F.expr(sql).over(pair_window)))

    def _products(self, total: Callable[[str], Column]) -> dict[str, Column]:
        hub_dot = total(f"max({self.hubs.dot})") if self.hubs else F.lit(0.0)
        hub_common = total(f"max({self.hubs.n_common})") if self.hubs else F.lit(0)
        n_common = total("count(weight)") + hub_common
        size_cols = (
            {"n_either": total("max(size + other_size)") - n_common}
            if self._with_sizes
            else {}
        )
        return {
            "dot": F.zeroifnull(total("sum(weight * other_weight)")) + hub_dot,
            "n_common": n_common,
            **size_cols,
            "hub_dot": hub_dot,
            "hub_common": hub_common,
        }
