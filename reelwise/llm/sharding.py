"""Shard documents by extendible hashing: oversized buckets split on their next hash bit.

A bucket is a hash prefix, encoded as an integer with a leading 1 before the prefix bits. When rows
are added, only the buckets that overflow split, and every other shard keeps its name and rows.

The directory is a multi-level table that maps each *slot*, a fixed-length hash prefix, to its
bucket. The few oversized slots are resolved in the next level using longer prefixes, so that one
deep split doesn't double the size of the whole directory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm import tasks
from reelwise.operators.joins import lookup_join
from reelwise.operators.ranking import rank_all
from reelwise.sizing import get_shuffle_partitions
from reelwise.sources.sinks import write_output
from reelwise.workspace import materialize_with_metrics

HASH_BITS = 60
BITS_PER_LEVEL = 8
MAX_SHARD_BYTES = 64 * 2**20

_SPARE_BITS = 2


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Return ``doc_id, n_bytes, shard, depth`` and the input ``row`` for each ``doc_id, text`` row.

    Rows are hashed by id, or by text if the id is null. A row's size is the UTF-8 byte length of
    its text, or 0 if the text is null. A shard is named ``h`` followed by its ``depth`` prefix bits
    and holds at most ``max_bytes``, unless it consists of a single oversized row. Rows with the
    same id share a shard as long as they fit. They can't be split by hash, so beyond that limit
    they are spread over overflow pages such as ``h01-2``.
    """
    if max_bytes < 1:
        raise ValueError(f"A shard needs room for at least one byte, not {max_bytes}")
    rows = tasks.with_row_key(docs).selectExpr(
        "doc_id",
        "text_key",
        "bigint(zeroifnull(octet_length(text))) AS n_bytes",
        f"shiftrightunsigned(xxhash64(coalesce(doc_id, text_key)), {64 - HASH_BITS}) AS hash",
        "row",
    )
    levels, has_overflow = _build_shard_directory(
        rows.select("hash", "n_bytes"), max_bytes
    )
    mapped = rows.withColumn("entry", F.lit(None))
    for depth, level in levels:
        # A slot holds about one shard of data, except for heavily skewed ids, which Spark splits.
        joined = mapped.withColumn("slot", _hash_prefix(depth)).join(
            level, "slot", "left"
        )
        mapped = joined.withColumn("entry", F.coalesce("entry", "target")).drop(
            "slot", "target"
        )
    sharded = mapped.select(*rows.columns, "entry.*").withColumn(
        "shard", F.expr("concat('h', substring(bin(bucket), 2))")
    )
    columns = [
        "doc_id",
        "n_bytes",
        "shard",
        F.expr("length(bin(bucket)) - 1 AS depth"),
        "row",
    ]
    if not has_overflow:
        return sharded.select(*columns)
    paginated = _paginate_rows(sharded.filter("rows_per_page IS NOT NULL"))
    return (
        sharded.filter("rows_per_page IS NULL")
        .select(*columns)
        .union(paginated.select(*columns))
    )


def write_shards(
    docs: DataFrame, folder: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write the rows of ``assign_shards`` as one Parquet file per shard, and read them back."""
    assigned = assign_shards(docs, max_bytes)
    # Distribute adjacent shards round-robin; hash partitioning would give some tasks several.
    n_tasks = get_shuffle_partitions(docs.sparkSession)
    bucket = "bigint(conv(replace(split_part(shard, '-', 1), 'h', '1'), 2, 10))"
    page = "zeroifnull(try_cast(split_part(shard, '-', 2) AS bigint))"
    partitioned = assigned.repartitionById(
        n_tasks, F.expr(f"int(({bucket} + {page}) % {n_tasks})")
    )
    ordered = partitioned.sortWithinPartitions("shard", "doc_id")
    with tasks.releasing_shuffles(docs.sparkSession):
        written = write_output(
            ordered, folder, partition_by=["shard"], compression="zstd"
        )
    return written.select(*assigned.columns)


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("hash", HASH_BITS - depth) + F.lit(2**depth).cast("bigint")


def _build_shard_directory(
    hashes: DataFrame, max_bytes: int
) -> tuple[list[tuple[int, DataFrame]], bool]:
    """Return each level's depth and ``slot, target`` table, and whether any bucket overflows."""
    pending, metrics = materialize_with_metrics(
        hashes, "hashes", n_bytes="sum(n_bytes)"
    )
    n_shards = (metrics["n_bytes"] or 0) // max_bytes
    min_depth = 0
    depth = min(n_shards.bit_length() + _SPARE_BITS, HASH_BITS)
    levels, has_overflow = [], False
    while True:
        level, metrics = materialize_with_metrics(
            _build_directory_level(pending, min_depth, depth, max_bytes),
            "shard-directory",
            n_open="count(*) - count(target)",
            n_overflowing="count(target.rows_per_page)",
        )
        levels.append((depth, level))
        has_overflow |= metrics["n_overflowing"] > 0
        if not metrics["n_open"]:
            return levels, has_overflow
        with_slot = pending.withColumn("slot", _hash_prefix(depth))
        pending = lookup_join(
            with_slot, level.filter("target IS NULL"), "slot", how="left_semi"
        )
        min_depth = depth + 1
        depth = min(depth + BITS_PER_LEVEL, HASH_BITS)


def _build_directory_level(
    hashes: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each slot to its shortest prefix that fits or can't be split, or null if none exists."""
    slots = hashes.groupBy(_hash_prefix(depth).alias("slot")).agg(
        F.expr("sum(n_bytes) AS n_bytes"),
        F.expr("count(*) AS n_rows"),
        F.expr("max(n_bytes) AS largest"),
        F.expr("min(hash) AS low"),
        F.expr("max(hash) AS high"),
    )
    prefixes = (
        f"transform(sequence(0, {depth - min_depth}), shift -> shiftright(slot, shift))"
    )
    candidates = slots.withColumn("bucket", F.explode(F.expr(prefixes)))
    fits = f"sum(n_bytes) <= {max_bytes} OR sum(n_rows) = 1"
    buckets = candidates.groupBy("bucket").agg(
        F.expr(f"{fits} OR min(low) = max(high) AS is_final"),
        F.expr(
            f"IF({fits}, NULL, greatest({max_bytes} DIV max(largest), 1)) AS rows_per_page"
        ),
    )
    return (
        candidates.select("slot", "bucket")
        .join(buckets.filter("is_final"), "bucket", "left")
        .groupBy("slot")
        .agg(F.expr("min(IF(is_final, struct(bucket, rows_per_page), NULL)) AS target"))
    )


def _paginate_rows(rows: DataFrame) -> DataFrame:
    """Assign rows to overflow pages in an order that is deterministic across task retries."""
    ordered = rows.sortWithinPartitions("bucket", "text_key")
    numbered = ordered.withColumn("tie", F.monotonically_increasing_id())
    ranked = rank_all(numbered, ["bucket"], ["text_key", "tie"])
    return ranked.withColumn(
        "shard", F.expr("concat(shard, '-', (rank - 1) DIV rows_per_page)")
    )
