"""Locality-aware partitioning that colocates similar vectors to shuffle shared rows only once.

A vector needs the rows of each of its features. If sent to every vector separately, those rows are
shuffled once per vector with that feature. Instead, vectors are grouped into *buckets*, a task
processes whole buckets, and each bucket gets one copy. The more a bucket's vectors overlap, the
fewer copies are needed. Bucket assignment affects performance only, never results.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.operators.joins import join_lookups, anti_join
from reelwise.sizing import estimate_sort_tasks
from reelwise.workspace import lazy_table, materialize

BENCH = "_bench"
PARTY = "_party"
BENCHES_PER_TASK = 16
MAX_IDS_SEATED_TOGETHER = 512
# Longer vectors and more frequent features overlap with too many others to help clustering.
MAX_TELLING_ENTRIES = 5_000


class LocalityPartitioner:
    """Lazily computed bucket assignments for the ids of ``id, feature, size`` entries."""

    def __init__(self, entries: DataFrame):
        self._entries = entries
        self._popularity = lazy_table(lambda: _popularity(entries))
        self._parties = lazy_table(
            lambda: _parties(
                _circles(_select_informative_entries(entries, self._popularity()))
            )
        )

    def popularity(self, entries: DataFrame) -> Callable[[], DataFrame]:
        """Return a ``lazy_table`` of ``feature, count``, reused for the partitioner's own entries.

        In a large table a task seldom sees a feature twice, so a count shuffles most of the rows.
        """
        if entries.sameSemantics(self._entries):
            return self._popularity
        return lazy_table(lambda: _popularity(entries))

    def seated(self, df: DataFrame, id_col: str, n_tasks: int) -> DataFrame:
        """Add the bucket (``BENCH``) of the id in ``id_col``. Unknown ids are bucketed by hash."""
        clustered = df if PARTY in df.columns else self.booked(df, id_col)
        bucket = F.pmod(_cluster_id_or_hash(id_col), F.lit(n_tasks * BENCHES_PER_TASK))
        return clustered.withColumn(BENCH, bucket).drop(PARTY)

    def booked(self, df: DataFrame, id_col: str) -> DataFrame:
        """Add the cluster id (``PARTY``), so these and derived rows are bucketed without a join."""
        joined = df.join(self._parties().toDF(id_col, PARTY), id_col, "left")
        return joined.withColumn(PARTY, _cluster_id_or_hash(id_col))

    def with_bookings(self, table: DataFrame) -> DataFrame:
        """Add cluster ids to a lookup table keyed by ``id``, so rows joined to it get them too."""
        return materialize(
            table.join(self._parties().toDF("id", PARTY), "id", "full"), "bookings"
        )


def get_keys_with_bucket(df: DataFrame, *keys: str) -> list[str]:
    """Return ``keys`` with the bucket column, if present, so grouping by them avoids a shuffle."""
    return [BENCH, *keys] if BENCH in df.columns else list(keys)


def colocate_by_bucket(
    bucketed: DataFrame, n_tasks: int, *lookups: tuple[DataFrame, Sequence[str]]
) -> DataFrame:
    """Repartition by bucket and left join lookup tables that have one row per key."""
    df = bucketed.withColumn("_is_seated", F.lit(True))
    for table, keys in lookups:
        required_keys = (
            bucketed.select(BENCH, *keys).repartition(n_tasks, *keys).distinct()
        )
        replicated = required_keys.join(table.hint("merge"), list(keys))
        df = df.unionByName(replicated, allowMissingColumns=True)
    # A join would shuffle by the keys again, whereas a window stays within the bucket's partition.
    df = df.repartition(n_tasks, BENCH)
    for table, keys in lookups:
        key_window = Window.partitionBy(BENCH, *keys)
        value_cols = [name for name in table.columns if name not in keys]
        df = df.withColumns(
            {name: F.first(name, True).over(key_window) for name in value_cols}
        )
    return df.filter("_is_seated").drop("_is_seated")


def _cluster_id_or_hash(id_col: str) -> Column:
    return F.coalesce(PARTY, F.xxhash64(F.col(id_col).cast("bigint")))


def _popularity(entries: DataFrame) -> DataFrame:
    return materialize(entries.groupBy("feature").count(), "popularity")


def _select_informative_entries(entries: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return ``id, feature`` entries to cluster on, excluding long vectors and common features."""
    short_vectors = entries.filter(f"size <= {MAX_TELLING_ENTRIES}").select(
        "id", "feature"
    )
    common_features = popularity.filter(f"count > {MAX_TELLING_ENTRIES}").select(
        "feature"
    )
    return anti_join(short_vectors, materialize(common_features, "common-features"))


def _circles(entries: DataFrame) -> DataFrame:
    """Return each vector's community as ``id, circle`` after one round of label propagation.

    A vector starts with its most common feature as its label. Each feature takes the most frequent
    label of its vectors, and each vector then takes the most frequent label of its features.
    """
    feature_window = "OVER (PARTITION BY feature)"
    id_window = "OVER (PARTITION BY id)"
    n_tasks = estimate_sort_tasks(entries)
    labelled = (
        entries.repartition(n_tasks, "feature")
        .selectExpr("id", "feature", f"count(*) {feature_window} AS n")
        .repartition(n_tasks, "id")
        .selectExpr(
            "id", "feature", f"max_by(feature, struct(n, feature)) {id_window} AS label"
        )
        .repartition(n_tasks, "feature")
        .selectExpr("id", f"mode(label) {feature_window} AS label")
        .repartition(n_tasks, "id")
    )
    return materialize(
        labelled.groupBy("id").agg(F.mode("label").alias("circle")), "circles"
    )


def _parties(communities: DataFrame) -> DataFrame:
    """Return each vector's cluster as ``id, party``, splitting large communities to avoid skew."""
    sizes = materialize(communities.groupBy("circle").count(), "circle-sizes")
    salt = f"pmod(xxhash64(id), ceil(count / {MAX_IDS_SEATED_TOGETHER}))"
    clusters = join_lookups(communities, circle=sizes).selectExpr(
        "id", f"xxhash64(circle, {salt}) AS party"
    )
    return materialize(clusters, "parties")
