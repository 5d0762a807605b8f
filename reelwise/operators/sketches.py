"""Approximate aggregates from fixed-size sketches, which keep shuffles small at any input size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.utc import utc_month
from reelwise.operators.evaluation import absolute_error

PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2^14 registers give distinct counts a standard error of 0.8%.
LOG2_HLL_REGISTERS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A frequent-items count is off by at most 3.5 / counters of all rows: an eighth of the threshold.
COUNTERS_PER_HEAVY_USER = 28
# Per-partition sketches are merged in this many groups first, so that no task reads them all.
N_MERGE_GROUPS = 256


def estimate_monthly_reach(ratings: DataFrame) -> DataFrame:
    """Count ratings and estimate distinct users, movies and cumulative users per UTC month."""
    monthly_sketches = (
        ratings.filter("rated_at IS NOT NULL")
        .groupBy(utc_month("rated_at").alias("month_start"))
        .agg(
            F.count("*").alias("n_ratings"),
            F.hll_sketch_agg("user_id", LOG2_HLL_REGISTERS).alias("users"),
            F.hll_sketch_agg("movie_id", LOG2_HLL_REGISTERS).alias("movies"),
        )
    )
    cumulative_users = F.hll_union_agg("users").over(Window.orderBy("month_start"))
    return monthly_sketches.select(
        "month_start",
        "n_ratings",
        F.hll_sketch_estimate("users").alias("n_users"),
        F.hll_sketch_estimate("movies").alias("n_movies"),
        F.hll_sketch_estimate(cumulative_users).alias("n_users_so_far"),
    )


def estimate_error_quantiles(
    predictions: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate quantiles of the absolute prediction error as ``percentile, n_test, abs_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = predictions.agg(
        F.count("*").alias("n_test"),
        F.lit(list(percentiles)).cast("array<bigint>").alias("percentile"),
        F.percentile_approx(absolute_error(), probabilities, QUANTILE_ACCURACY).alias(
            "abs_error"
        ),
    )
    return summary.selectExpr(
        "n_test", "inline(arrays_zip(percentile, abs_error))"
    ).select("percentile", "n_test", "abs_error")


def find_heavy_raters(ratings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return ``user_id, n_ratings, n_total`` for all users with at least ``min_share`` of the rows.

    Counts are approximate, so users below the threshold may appear too, but none below half of it.
    """
    share_threshold = 0.75 * min_share
    max_users = int(2 / min_share)
    n_counters = int(COUNTERS_PER_HEAVY_USER / min_share)
    grouped = ratings.withColumn("merge_group", F.spark_partition_id() % N_MERGE_GROUPS)
    sketches = grouped.groupBy("merge_group").agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"approx_top_k_accumulate(user_id, {n_counters}) AS sketch"),
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {max_users})"
    return (
        sketches.groupBy(F.lit(True))
        .agg(F.expr("sum(n_rows) AS n_total"), F.expr(f"{top_k_expr} AS leaders"))
        .selectExpr("inline(leaders) AS (user_id, n_ratings)", "n_total")
        .filter(f"n_ratings >= {share_threshold}D * n_total")
    )
