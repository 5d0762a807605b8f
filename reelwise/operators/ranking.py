"""Ranking that never sorts a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.operators.joins import get_id_columns
from reelwise.sizing import get_shuffle_partitions
from reelwise.workspace import materialize

Order = Sequence[Column | str]


def top_n(df: DataFrame, by: Sequence[str], order: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows of each group with their 1-based ``rank``.

    Spark limits every group to ``n`` rows per task before the shuffle, provided that ``n`` is
    within its window group limit threshold. Above it, a salted first pass does the same.
    """
    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(
            F.xxhash64(*by, *get_id_columns(df)), F.lit(get_shuffle_partitions(spark))
        )
        df = _top_n_by_window(df, [*by, salt], order, n).drop("rank")
    return _top_n_by_window(df, by, order, n).withColumn("rank", F.expr("bigint(rank)"))


def _top_n_by_window(df: DataFrame, by: Order, order: Order, n: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).filter(f"rank <= {n}")


def rank_all(
    df: DataFrame, by: Sequence[str], order: Order, **running_sums: Column
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, and any named running sums.

    Rows are range-partitioned and the partitions are numbered in parallel. Each is then offset by
    the totals of the preceding partitions. There is at most one total per partition and group.
    """
    addends = {"rank": F.lit(1), **running_sums}
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    keys = [*by, "_range"]
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partitioned.groupBy(*keys).agg(
        *[
            F.sum(F.sum(addend)).over(offset_window).alias(f"_{name}")
            for name, addend in addends.items()
        ]
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, keys).select(
        *df.columns,
        *[
            (F.zeroifnull(f"_{name}") + F.sum(addend).over(running_window)).alias(name)
            for name, addend in addends.items()
        ],
    )
