"""Skew-aware joins and per-key aggregations."""

from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reelwise.sizing import (
    MAX_WAVES,
    fits_broadcast,
    get_shuffle_partitions,
    estimate_task_count,
    estimate_wave_count,
)

MAX_HOT_KEYS = 1_000
HOT_KEY_SAMPLE_FRACTION = 0.01
MIN_HOT_KEY_SAMPLES = 50
STORED_BYTES_PER_HASH_TABLE = 8 * 2**20
SIEVE_BITS = 2**25

AddTotals = Callable[..., DataFrame]


@lru_cache(maxsize=8)
def _build_hot_key_predicate(rows: DataFrame, *keys: str) -> Column | None:
    """Build a predicate for keys with over 1/MAX_HOT_KEYS of the sampled rows, or None if none do.

    Sampling affects only the plan, never the result. A broadcastable table has no hot keys.
    """
    if fits_broadcast(rows):
        return None
    # Equal ids hash differently as int and bigint, and the predicate must match on both join sides.
    integral_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    ]
    key_hash = F.xxhash64(
        *[F.col(key).cast("bigint") if key in integral_cols else key for key in keys]
    )
    sample = rows.select(key_hash.alias("digest")).sample(
        HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    counts = sample.rollup("digest").count().filter(f"count > {MIN_HOT_KEY_SAMPLES}")
    top_counts = dict(counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS + 1))
    n_sampled = top_counts.pop(None, 0)
    hot_hashes = [
        value for value, count in top_counts.items() if count * MAX_HOT_KEYS > n_sampled
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    *keys: str,
    how: str = "left",
    distributed_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts with a lookup table that has one or a few rows per key.

    Spark broadcasts a table that is below its broadcast threshold, in which case skew is harmless.
    A larger table is shuffled, with the hot keys of the facts salted across all tasks. Hot keys are
    sampled from ``distributed_like`` if given, as a cheaper source of the same key distribution.
    """
    is_hot = (
        None
        if fits_broadcast(lookup)
        else _build_hot_key_predicate(distributed_like or facts, *keys)
    )
    if is_hot is None:
        return facts.join(lookup, list(keys), how)
    n_salts = F.when(is_hot, 2 * get_shuffle_partitions(facts.sparkSession)).otherwise(
        1
    )
    # The partition id spreads duplicate rows across salts and is stable across task retries.
    salt = F.pmod(F.xxhash64(*get_id_columns(facts), F.spark_partition_id()), n_salts)
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        facts.withColumn("_salt", salt)
        .join(salted_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_lookups(facts: DataFrame, **lookups: DataFrame) -> DataFrame:
    """Apply ``lookup_join`` per join key and table: ``join_lookups(ratings, user_id=means)``."""
    joined = facts
    for key, lookup in lookups.items():
        joined = lookup_join(joined, lookup, key, distributed_like=facts)
    return joined


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all its columns, using ``lookup_join``."""
    return lookup_join(rows, keys.distinct(), *keys.columns, how="left_semi").select(
        *rows.columns
    )


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, the complement of ``semi_join``."""
    return lookup_join(rows, keys.distinct(), *keys.columns, how="left_anti").select(
        *rows.columns
    )


def get_id_columns(rows: DataFrame) -> list[str]:
    """Return the bigint columns. Unlike sums of doubles, they hash the same when recomputed."""
    return [name for name, dtype in rows.dtypes if dtype == "bigint"]


def prune_to_requested_keys(
    requests: DataFrame, table: DataFrame, key: str
) -> DataFrame:
    """Filter a large table to the requested keys if ``requests`` is broadcastable; else a no-op."""
    if fits_broadcast(table) or not fits_broadcast(requests):
        return table
    requested_keys = F.broadcast(requests.select(key).distinct())
    return table.join(requested_keys, key, "left_semi").select(*table.columns)


def bitmap_prefilter(table: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Prefilter a large table to the ``key`` values in ``requests``, allowing false positives.

    Broadcasts a bounded-size bitmap of the key hashes to avoid shuffling the table. A broadcastable
    table is returned unchanged.
    """
    return (
        table
        if fits_broadcast(table)
        else _join_bitmap(table, requests, key, "left_semi")
    )


def exclude_ids(table: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join on a single id column, shuffling only the rows that match a bitmap prefilter."""
    if fits_broadcast(table) or fits_broadcast(excluded_ids):
        return anti_join(table, excluded_ids)
    (key,) = excluded_ids.columns
    unmatched = _join_bitmap(table, excluded_ids, key, "left_anti")
    possible_matches = _join_bitmap(table, excluded_ids, key, "left_semi")
    return unmatched.unionByName(anti_join(possible_matches, excluded_ids))


def _join_bitmap(
    table: DataFrame, requests: DataFrame, key: str, how: str
) -> DataFrame:
    bit_index = f"pmod(xxhash64(bigint({key})), {SIEVE_BITS})"
    bitmap = requests.groupBy(F.expr(f"{bit_index} DIV 64 AS _word")).agg(
        F.expr(f"bit_or(shiftleft(1L, int({bit_index} % 64))) AS _bits")
    )
    is_set = F.expr(
        f"{bit_index} DIV 64 = _word AND getbit(_bits, int({bit_index} % 64)) = 1"
    )
    return table.join(F.broadcast(bitmap), is_set, how)


def apply_with_group_totals(
    rows: DataFrame, key: str, transform: Callable[[DataFrame, AddTotals], DataFrame]
) -> DataFrame:
    """Run ``transform(rows, add_totals)``, giving it access to per-group aggregates.

    ``add_totals(rows, name=aggregate, ...)`` adds them as columns. Non-skewed groups are shuffled
    once and then use window functions. The hot groups of a large input are never shuffled into a
    single task: they use partial aggregation, and their few totals are broadcast.
    """

    def add_window_totals(df: DataFrame, **aggs: Column) -> DataFrame:
        window = Window.partitionBy(key)
        return df.withColumns({name: agg.over(window) for name, agg in aggs.items()})

    def add_broadcast_totals(df: DataFrame, **aggs: Column) -> DataFrame:
        totals = df.groupBy(key).agg(*[agg.alias(name) for name, agg in aggs.items()])
        return df.join(F.broadcast(totals), key)

    is_hot = _build_hot_key_predicate(rows, key)
    non_skewed = rows if is_hot is None else rows.filter(~is_hot)
    result = transform(
        non_skewed.repartition(estimate_task_count(rows), key), add_window_totals
    )
    return (
        result
        if is_hot is None
        else result.unionByName(transform(rows.filter(is_hot), add_broadcast_totals))
    )


def hash_join(facts: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join a stored table with unique keys, using a shuffle hash join to avoid sorting.

    A hash table can't spill, so the partition count scales with the table's size on disk. Falls
    back to a sort-merge join if the table would need too many partitions.
    """
    n_tasks = estimate_task_count(facts)
    n_waves = estimate_wave_count(stored, n_tasks, STORED_BYTES_PER_HASH_TABLE)
    if n_waves > MAX_WAVES:
        return facts.join(stored.hint("merge"), list(keys))
    n_tasks *= n_waves
    build_side = stored.repartition(n_tasks, *keys).hint("shuffle_hash")
    return facts.repartition(n_tasks, *keys).join(build_side, list(keys))
