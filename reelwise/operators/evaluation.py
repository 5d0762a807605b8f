"""Evaluate predictions against held-out ratings. A null prediction marks an unpredicted row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.scale import (
    MIN_LIKED_RATING,
    PREDICTION_DECIMALS,
    round_half_away_from_zero,
)
from reelwise.operators.ranking import top_n
from reelwise.operators.shortlists import DEFAULT_TOP_N

# Minimum number of training ratings a user or movie needs for each support band.
SUPPORT_BANDS = {"many": 20, "some": 5, "few": 1}


def absolute_error(prediction_col: str = "prediction") -> Column:
    """Return the absolute difference between a row's rating and its prediction."""
    return F.expr(f"abs(rating - {prediction_col})")


def compare_errors(
    df: DataFrame,
    label_col: str,
    predictions: Mapping[str | int, Column],
    groups: DataFrame | None = None,
) -> DataFrame:
    """Compute error metrics for several predictions of ``rating`` in one pass, one row for each.

    Returns ``<label_col>, n_test, n_predicted, mae, mae_over_test, rmse``. ``mae`` averages over
    the predicted rows and ``mae_over_test`` over all rows; both are null if nothing is predicted.
    If ``groups`` is given, metrics are reported per group, including groups with no test rows.
    """
    keys = [] if groups is None else groups.columns
    error_cols = {key: f"error_{index}" for index, key in enumerate(predictions)}
    errors = df.select(
        *keys,
        *[
            F.abs(F.col("rating") - predictions[key]).alias(error_cols[key])
            for key in error_cols
        ],
    )
    metric_exprs = [
        F.expr(
            f"struct(count({name}) AS n_predicted, avg({name}) AS mae,"
            f" sum({name}) / count(*) AS mae_over_test, sqrt(avg({name} * {name})) AS rmse)"
        ).alias(name)
        for name in error_cols.values()
    ]
    metrics = errors.groupBy(*keys).agg(F.count("*").alias("n_test"), *metric_exprs)
    if groups is not None:
        metrics = groups.join(metrics, keys, "left")
    labelled_metrics = [
        F.struct(label_value(key).alias(label_col), F.col(name).alias("errors"))
        for key, name in error_cols.items()
    ]
    return metrics.select(
        *keys, "n_test", F.inline(F.array(*labelled_metrics))
    ).selectExpr(
        *keys,
        label_col,
        "zeroifnull(n_test) AS n_test",
        "zeroifnull(errors.n_predicted) AS n_predicted",
        "errors.mae",
        "errors.mae_over_test",
        "errors.rmse",
    )


def label_value(key: str | int) -> Column:
    """Return a method name or neighbourhood size as a literal column."""
    return F.lit(key).cast("bigint" if isinstance(key, int) else "string")


def mae_counting_unseen_as_zero() -> Column:
    """Return ``mae_over_test`` from ``compare_errors``, or 0 if there are only unpredicted rows."""
    return F.expr("IF(n_test > 0, zeroifnull(mae_over_test), NULL)")


def compute_error_by_support(predictions: DataFrame) -> DataFrame:
    """Compute MAE by support band of the training counts ``user_ratings`` and ``movie_ratings``."""

    def assign_band(count_col: str) -> Column:
        cases = " ".join(
            f"WHEN {count_col} >= {n} THEN '{name}'"
            for name, n in SUPPORT_BANDS.items()
        )
        return F.expr(f"CASE {cases} ELSE 'cold' END")

    return predictions.groupBy(
        assign_band("user_ratings").alias("user_band"),
        assign_band("movie_ratings").alias("movie_band"),
    ).agg(F.count("*").alias("n_test"), F.avg(absolute_error()).alias("mae"))


def compute_calibration(predictions: DataFrame) -> DataFrame:
    """Compare mean predicted and actual ratings for each half-star prediction band."""
    band = F.floor(round_half_away_from_zero("prediction", PREDICTION_DECIMALS) * 2) / 2
    return predictions.groupBy(band.alias("band")).agg(
        F.count("*").alias("n_test"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg("rating").alias("mean_rating"),
        F.avg(absolute_error()).alias("mae"),
    )


def compute_ranking_quality(
    predictions: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Compute NDCG and the like count for each user's ``n`` highest-predicted test movies."""
    exploded = predictions.selectExpr("*", "explode(array(true, false)) AS is_ideal")
    sort_key = F.when(F.col("is_ideal"), F.col("rating")).otherwise(
        round_half_away_from_zero("prediction", PREDICTION_DECIMALS)
    )
    rankings = top_n(
        exploded, ["user_id", "is_ideal"], [sort_key.desc(), "movie_id"], n
    )
    return (
        rankings.withColumn("gain", F.expr("rating / log2(rank + 1)"))
        .groupBy("user_id")
        .agg(
            F.expr("count_if(NOT is_ideal) AS n_listed"),
            F.expr(
                f"count_if(NOT is_ideal AND rating >= {MIN_LIKED_RATING}) AS n_liked"
            ),
            F.expr("sum(IF(is_ideal, 0, gain)) / sum(IF(is_ideal, gain, 0)) AS ndcg"),
        )
    )


def compute_hit_rates(recs: DataFrame, test: DataFrame) -> DataFrame:
    """Return one row of hit metrics for recommendations against the movies liked in ``test``.

    ``n_users`` counts users with both recommendations and a liked test movie, and ``n_hits`` the
    recommended movies they liked. ``hit_rate`` is the fraction of these users with at least one
    hit, and ``n_movies`` the number of distinct movies recommended to them.
    """
    liked = (
        test.filter(f"rating >= {MIN_LIKED_RATING}")
        .select("user_id", "movie_id")
        .distinct()
    )
    labelled_recs = recs.join(
        liked.select("user_id").distinct(), "user_id", "left_semi"
    ).join(liked.withColumn("is_hit", F.lit(True)), ["user_id", "movie_id"], "left")
    return labelled_recs.selectExpr(
        "count(DISTINCT user_id) AS n_users",
        "count(is_hit) AS n_hits",
        "try_divide(count(DISTINCT IF(is_hit, user_id, NULL)), n_users) AS hit_rate",
        "count(DISTINCT movie_id) AS n_movies",
    )


def fit_least_squares_blend(
    predictions: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Fit a least-squares linear blend of two prediction columns.

    Returns ``n_test, intercept, w_<first_col>, w_<second_col>, rmse``. The normal equations are
    solved from covariances computed in one pass. The weights are null when a prediction is
    constant or the two are collinear; the minimum RMSE is still reported in those cases.
    """
    moments = predictions.selectExpr(
        "count(*) AS n_test",
        f"avg({first_col}) AS mean_a",
        f"avg({second_col}) AS mean_b",
        "avg(rating) AS mean_y",
        f"var_pop({first_col}) AS aa",
        f"var_pop({second_col}) AS bb",
        "var_pop(rating) AS yy",
        f"covar_pop({first_col}, {second_col}) AS ab",
        f"covar_pop({first_col}, rating) AS ay",
        f"covar_pop({second_col}, rating) AS yb",
    )
    is_solvable = "least(aa, bb) > 1e-20 AND aa * bb - ab * ab > 1e-12 * aa * bb"
    weights = moments.selectExpr(
        "*",
        f"IF({is_solvable}, (ay * bb - yb * ab) / (aa * bb - ab * ab), NULL) AS w_a",
        f"IF({is_solvable}, (yb * aa - ay * ab) / (aa * bb - ab * ab), NULL) AS w_b",
    )
    explained_variance = """CASE WHEN w_a IS NOT NULL THEN w_a * ay + w_b * yb
                        WHEN aa > 1e-20 THEN ay * ay / aa
                        WHEN bb > 1e-20 THEN yb * yb / bb
                        ELSE 0 END"""
    return weights.selectExpr(
        "n_test",
        "mean_y - w_a * mean_a - w_b * mean_b AS intercept",
        f"w_a AS w_{first_col}",
        f"w_b AS w_{second_col}",
        f"sqrt(abs(yy - {explained_variance})) AS rmse",
    )
