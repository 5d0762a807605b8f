"""Deterministic range partitioning: boundaries depend only on the data, so output is reproducible.

Spark's range partitioner samples differently on each run, and balances row counts instead of bytes.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.tasks import ROW_KEY
from reelwise.sizing import get_shuffle_partitions

SAMPLES_PER_RANGE = 50
MIN_RANGE_BYTES = 2**20


@dataclass(frozen=True)
class Ranges:
    """Range partitioner defined by the ascending row keys at which each new range starts."""

    boundaries: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, row_sizes: DataFrame, n_ranges: int | None = None) -> "Ranges":
        """Compute ranges of similar total ``n_bytes`` from a materialized table of keys and sizes.

        Rows are sampled by row key hash with probability proportional to size, giving about
        ``SAMPLES_PER_RANGE`` samples per range. Defaults to one range per shuffle partition, or
        fewer if the ranges would be too small.
        """
        weight = "(n_bytes + 1L)"
        total_weight = row_sizes.selectExpr(f"sum({weight})").first()[0] or 1
        n_ranges = n_ranges or min(
            get_shuffle_partitions(row_sizes.sparkSession),
            total_weight // MIN_RANGE_BYTES + 1,
        )
        sample_key = F.shiftrightunsigned(F.xxhash64(*ROW_KEY), 11) / 2**53
        is_sampled = sample_key < F.expr(weight) * (
            n_ranges * SAMPLES_PER_RANGE / total_weight
        )
        sample = sorted(
            map(
                tuple,
                row_sizes.filter(is_sampled).select(*ROW_KEY).distinct().collect(),
            )
        )
        boundary_indices = {
            len(sample) * range_id // n_ranges for range_id in range(n_ranges)
        } - {0}
        return cls(tuple(sample[index] for index in sorted(boundary_indices)))

    def sort(self, df: DataFrame, *tiebreakers: str) -> DataFrame:
        """Add ``range``, repartition by it, and sort each partition by row key and tiebreakers."""
        n_partitions = len(self.boundaries) + 1
        partitioned_df = df.withColumn("range", self._number()).repartitionById(
            n_partitions, "range"
        )
        return partitioned_df.sortWithinPartitions(*ROW_KEY, *tiebreakers)

    def _number(self) -> Column:
        """Find the range id by binary search: the number of boundaries at or below the row key."""
        boundaries_json = json.dumps(
            [dict(zip(ROW_KEY, boundary)) for boundary in self.boundaries]
        )
        boundaries = F.from_json(
            F.lit(boundaries_json), "array<struct<id: bigint, text_key: bigint>>"
        )
        steps = [2**power for power in range(len(self.boundaries).bit_length(), -1, -1)]

        def advance(index: Column, step: Column) -> Column:
            can_advance = F.try_element_at(boundaries, index + step) <= F.struct(
                *ROW_KEY
            )
            return F.when(can_advance, index + step).otherwise(index)

        return F.aggregate(F.lit(steps), F.lit(0), advance)
