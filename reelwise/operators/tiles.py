"""Skew-resistant many-to-many joins, split into tiles of bounded size."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.operators.joins import join_lookups, lookup_join
from reelwise.operators.seating import (
    BENCH,
    PARTY,
    LocalityPartitioner,
    colocate_by_bucket,
)
from reelwise.sizing import (
    MAX_WAVES,
    fits_broadcast,
    get_shuffle_partitions,
    estimate_task_count,
    estimate_wave_count,
)
from reelwise.workspace import materialize, materialize_with_metrics

TILE_ROWS = 1_024
# Join output is dozens of times the input, so small partitions keep its aggregation from spilling.
STORED_BYTES_PER_TASK = 2**20
JOINED_ROWS_PER_TASK = 6_000_000
MAX_GATHERING_WAVES = 64
# Output rows of non-skewed keys are estimated from a sample, which only affects the task count.
KEYS_PER_DRAWN_KEY = 64

IS_SPREAD = "_is_spread"

_PACKED = "_packed_"
_PACKED_LEFT = "_left_packed_"


class TiledJoin:
    """An inner join that distributes skewed keys of any size across the cluster.

    The right side is broadcast if it is within the threshold. Otherwise the rows of a skewed key
    are hashed into blocks of about ``TILE_ROWS`` on each side, and each pair of a left and a right
    block (a *tile*) becomes its own join key. Right blocks are packed into arrays, which are
    several times cheaper to shuffle than the joined rows would be.

    Rows must be distinct on both sides. Both are read repeatedly, so they should be cheap to scan.
    The optional ``right_counts`` returns the right side's keys and their row counts.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        on: str,
        right_counts: Callable[[], DataFrame] | None = None,
    ):
        self.left, self._right, self._on = left, right, on
        self._right_counts = right_counts or (lambda: right.selectExpr(on, "1L"))
        self.is_broadcast = fits_broadcast(right)
        n_tasks = estimate_task_count(left, right)
        n_waves = estimate_wave_count(right, n_tasks, STORED_BYTES_PER_TASK)
        self.n_tasks = n_tasks * min(n_waves, MAX_WAVES)

    def rows(self, left: DataFrame | None = None) -> DataFrame:
        """Return the joined rows for the whole left side, or for its subset ``left``."""
        left = (self.left if left is None else left).drop(PARTY)
        if self.is_broadcast:
            return self._with_broadcast(left.repartition(self.n_tasks, *left.columns))
        return _unpack(self._with_strips(left))

    def gathered(
        self, left: DataFrame, by: str, seating: LocalityPartitioner | None
    ) -> DataFrame:
        """Join the subset ``left``, colocating the output for each id in ``by`` in one partition.

        The result can be grouped and ranked by ``get_keys_with_bucket`` without a shuffle. No id
        should produce too many rows for one task. A block is shuffled once per bucket that needs
        it, not once per left row. ``seating`` may be ``None`` only for a broadcast join.
        """
        if seating is None:
            return self._with_broadcast(
                left.repartition(self.n_tasks, by).sortWithinPartitions(by)
            )
        if self.is_broadcast:
            left = colocate_by_bucket(
                seating.seated(left, by, self.n_tasks), self.n_tasks
            )
            return self._with_broadcast(left.sortWithinPartitions(BENCH, by))
        right, keys = self._right, [self._on]
        if self._large_keys is not None:
            right_block_id = _explode_opposite_tiles().alias("_right_strip")
            left = self._in_strips(left, "left", "right").select(
                *left.columns, right_block_id
            )
            right = self._in_strips(right, "right", "left").drop("_facing")
            keys = [self._on, "_right_strip"]
        blocks = _pack(right.repartition(self.n_tasks, *keys), *keys)
        packed = colocate_by_bucket(
            seating.seated(left, by, self.n_tasks), self.n_tasks, (blocks, keys)
        )
        return _unpack(packed.drop("_right_strip"))

    def parted(
        self, flagged: DataFrame, by: str, seating: LocalityPartitioner | None
    ) -> tuple[DataFrame, DataFrame]:
        """Split the left side on ``IS_SPREAD`` and return its colocated and distributed joins."""
        colocated, distributed = _split(flagged)
        return self.gathered(colocated, by, seating), self.rows(distributed)

    def tasks_to_gather(self) -> int:
        """Estimate how many tasks are needed for each to group its joined rows in memory."""
        n_joined = 0 if self.is_broadcast else self._census[1]
        max_tasks = MAX_GATHERING_WAVES * get_shuffle_partitions(self.left.sparkSession)
        return max(self.n_tasks, min(int(n_joined // JOINED_ROWS_PER_TASK), max_tasks))

    def prolific(self, column: str, max_rows: int) -> DataFrame | None:
        """Return the values of a left column that join to over ``max_rows`` rows via skewed keys.

        Returns ``None`` if no key is skewed, or if the right side is small enough to broadcast,
        which already bounds every value's row count.
        """
        if self.is_broadcast or self._large_keys is None:
            return None
        grouped = lookup_join(
            self.left, self._large_keys, self._on, how="inner"
        ).groupBy(column)
        return (
            grouped.agg(F.sum("n_right").alias("n"))
            .filter(f"n > {max_rows}")
            .select(column)
        )

    def _with_broadcast(self, left: DataFrame) -> DataFrame:
        return left.drop(PARTY).join(F.broadcast(self._right), self._on)

    @property
    def _large_keys(self) -> DataFrame | None:
        """Row counts ``n_left, n_right`` of the keys that need more than one tile, or ``None``."""
        return self._census[0]

    @cached_property
    def _census(self) -> tuple[DataFrame | None, float]:
        """The skewed keys and the join's estimated output row count."""
        is_skewed = f"greatest(n_left, n_right) > {TILE_ROWS}"
        is_sampled = f"pmod(xxhash64({self._on}), {KEYS_PER_DRAWN_KEY}) = 0"
        key_sizes, metrics = materialize_with_metrics(
            self._key_sizes().filter(f"{is_skewed} OR {is_sampled}"),
            "key-sizes",
            n_large=f"count_if({is_skewed})",
            n_joined=f"sum(IF({is_skewed}, 1D, {KEYS_PER_DRAWN_KEY}D) * n_left * n_right)",
        )
        skewed_keys = (
            materialize(key_sizes.filter(is_skewed), "large-keys")
            if metrics["n_large"]
            else None
        )
        return skewed_keys, metrics["n_joined"] or 0

    def _key_sizes(self) -> DataFrame:
        counts = self.left.selectExpr(self._on, "1L AS n_left", "0L AS n_right").union(
            self._right_counts().toDF(self._on, "n").selectExpr(self._on, "0L", "n")
        )
        return counts.groupBy(self._on).agg(
            F.expr("sum(n_left) AS n_left"), F.expr("sum(n_right) AS n_right")
        )

    def _with_strips(self, left: DataFrame) -> DataFrame:
        """Join each left row to every packed right block of its key."""
        if self._large_keys is None:
            blocks = _pack(self._right.repartition(self.n_tasks, self._on), self._on)
            return left.repartition(self.n_tasks, self._on).join(
                blocks.hint("merge"), self._on
            )

        tile_keys = [self._on, "_left_strip", "_right_strip"]
        left_tiles = self._in_strips(left, "left", "right").withColumn(
            "_right_strip", _explode_opposite_tiles()
        )
        right_rows = self._in_strips(self._right, "right", "left")
        blocks = _pack(right_rows, self._on, "_right_strip", "_facing")
        right_tiles = blocks.withColumn("_left_strip", _explode_opposite_tiles()).drop(
            "_facing"
        )
        return (
            left_tiles.repartition(self.n_tasks, *tile_keys)
            .join(
                right_tiles.repartition(self.n_tasks, *tile_keys).hint("merge"),
                tile_keys,
            )
            .drop("_facing", "_left_strip", "_right_strip")
        )

    def _in_strips(self, df: DataFrame, side: str, other_side: str) -> DataFrame:
        """Add each row's block id and its key's block count on the other side (``_facing``)."""
        n_blocks, n_other_blocks = (
            f"greatest(ceil(n_{name} / {TILE_ROWS}), 1)" for name in (side, other_side)
        )
        return join_lookups(df, **{self._on: self._large_keys}).selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), {n_blocks}) AS _{side}_strip",
            f"{n_other_blocks} AS _facing",
        )


class TiledSelfJoin(TiledJoin):
    """A ``TiledJoin`` whose right side is the left side with all non-key columns renamed.

    One shuffle by key serves both sides, and a bucket's left rows are shuffled with their block.
    """

    def parted(
        self, flagged: DataFrame, by: str, seating: LocalityPartitioner | None
    ) -> tuple[DataFrame, DataFrame]:
        if self.is_broadcast:
            return super().parted(flagged, by, seating)
        colocated, distributed = _split(flagged.filter(F.col(self._on).isNotNull()))
        bucketed = seating.seated(colocated, by, self.n_tasks)
        blocks = self._strips_by_bench(
            bucketed.unionByName(distributed, allowMissingColumns=True), by
        )
        has_bucket = F.col(BENCH).isNotNull()
        colocated = colocate_by_bucket(
            blocks.filter(has_bucket), self.n_tasks
        ).sortWithinPartitions(BENCH)
        distributed = blocks.filter(~has_bucket).drop(BENCH)
        return _unpack(_unpack(colocated, _PACKED_LEFT)), _unpack(
            _unpack(distributed, _PACKED_LEFT)
        )

    def _key_sizes(self) -> DataFrame:
        counts = [F.sum("n").alias(name) for name in ("n_left", "n_right")]
        return self._right_counts().toDF(self._on, "n").groupBy(self._on).agg(*counts)

    def _strips_by_bench(self, df: DataFrame, by: str) -> DataFrame:
        """Return one row per tile and bucket, with its packed left rows and packed right block."""
        left_to_right = dict(zip(self.left.drop(PARTY).columns, self._right.columns))
        payload_names = {
            name: left_to_right[name]
            for name in df.drop(self._on, BENCH, PARTY).columns
        }
        df, tile_keys = self._in_tiles(df, by)
        entry_expr = f"struct({BENCH}, {', '.join(payload_names)})"
        block_aggs = [
            F.expr(f"collect_list({entry_expr}) FILTER (WHERE _is_{side}) AS _{side}")
            for side in ("left", "right")
        ]
        return (
            df.repartition(self.n_tasks, *tile_keys)
            .groupBy(*tile_keys)
            .agg(*block_aggs)
            .withColumn("_visited", F.expr(f"explode(array_distinct(_left.{BENCH}))"))
            .withColumn(
                "_left", F.expr(f"filter(_left, entry -> entry.{BENCH} <=> _visited)")
            )
            .selectExpr(
                self._on,
                f"_visited AS {BENCH}",
                *[f"_left.{name} AS {_PACKED_LEFT}{name}" for name in payload_names],
                *[
                    f"_right.{name} AS {_PACKED}{right_name}"
                    for name, right_name in payload_names.items()
                ],
            )
        )

    def _in_tiles(self, df: DataFrame, by: str) -> tuple[DataFrame, list[str]]:
        """Return rows replicated per tile, with ``_is_left, _is_right`` flags, and the tile keys."""
        if self._large_keys is None:
            return df.selectExpr("*", "true AS _is_left", "true AS _is_right"), [
                self._on
            ]
        with_sizes = lookup_join(
            df, self._large_keys, self._on, distributed_like=self.left
        )
        # A bucket's rows share a block, so the bucket receives each of the other blocks only once.
        block_id = f"pmod(xxhash64(coalesce({BENCH}, {by})), _facing)"
        tiles = (
            with_sizes.withColumn(
                "_facing", F.expr(f"greatest(ceil(n_left / {TILE_ROWS}), 1)")
            )
            .select(
                *df.columns,
                F.expr(block_id).alias("_own"),
                _explode_opposite_tiles().alias("_faced"),
            )
            .withColumn(
                "_left_strip", F.expr("explode(array_distinct(array(_own, _faced)))")
            )
            .withColumn("_right_strip", F.expr("_own + _faced - _left_strip"))
            .selectExpr(
                "*",
                "_own = _left_strip AS _is_left",
                "_own = _right_strip AS _is_right",
            )
        )
        return tiles, [self._on, "_left_strip", "_right_strip"]


def tiled_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner join ``left`` and ``right`` using a ``TiledJoin``."""
    return TiledJoin(left, right, on).rows()


def align_partitioning(
    joins: Sequence[TiledJoin], seating: LocalityPartitioner
) -> LocalityPartitioner | None:
    """Give the joins the same task count and return ``seating``, or ``None`` if all broadcast.

    Co-partitioned outputs can be unioned without another shuffle.
    """
    n_tasks = max(join.tasks_to_gather() for join in joins)
    for join in joins:
        join.n_tasks = n_tasks
    return None if all(join.is_broadcast for join in joins) else seating


def _split(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_distributed = F.col(IS_SPREAD)
    return flagged.filter(~is_distributed).drop(IS_SPREAD), flagged.filter(
        is_distributed
    ).drop(IS_SPREAD)


def _explode_opposite_tiles() -> Column:
    return F.expr("explode(sequence(0, _facing - 1))")


def _pack(df: DataFrame, *keys: str) -> DataFrame:
    payload_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.expr(f"collect_list(struct({', '.join(payload_cols)})) AS _rows"))
        .selectExpr(
            *keys, *[f"_rows.{name} AS {_PACKED}{name}" for name in payload_cols]
        )
    )


def _unpack(packed: DataFrame, prefix: str = _PACKED) -> DataFrame:
    passthrough_cols = [name for name in packed.columns if not name.startswith(prefix)]
    first_col, *other_cols = [
        name.removeprefix(prefix)
        for name in packed.columns
        if name not in passthrough_cols
    ]
    exploded = packed.selectExpr(
        "*", f"posexplode({prefix}{first_col}) AS (_place, {first_col})"
    )
    return exploded.selectExpr(
        *passthrough_cols,
        first_col,
        *[f"{prefix}{name}[_place] AS {name}" for name in other_cols],
    )
