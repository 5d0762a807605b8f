"""Cross-validation and backtests of the mean-based predictors, with all models fitted at once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.folds import N_FOLDS, fold_number
from reelwise.functions.scale import deviation
from reelwise.functions.utc import utc_quarter
from reelwise.operators.deviations import bounded_mean
from reelwise.operators.evaluation import absolute_error, compare_errors
from reelwise.operators.joins import join_lookups
from reelwise.operators.mean_predictors import baseline_prediction, mean_predictions
from reelwise.workspace import materialize


def cross_validate_means(ratings: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Compute the four mean-based methods' errors on each fold, training on the other folds."""
    with_folds = ratings.select(
        "user_id", "movie_id", "rating", fold_number(n_folds).alias("part")
    )
    other_folds = F.expr(f"array_remove(sequence(0L, {n_folds - 1}), part)")
    global_means = (
        with_folds.withColumn("model", F.explode(other_folds))
        .groupBy("model")
        .agg(F.avg("rating").alias("mean"))
        .select(_collect_map_by_model("mean"))
    )
    predictions = mean_predictions(F.try_element_at(global_means.scalar(), "fold"))
    with_means = _with_held_out_means(with_folds, other_folds).withColumnRenamed(
        "part", "fold"
    )
    folds = ratings.sparkSession.range(n_folds).toDF("fold")
    return compare_errors(with_means, "method", predictions, folds).drop(
        "mae_over_test"
    )


def backtest_baseline_by_quarter(ratings: DataFrame) -> DataFrame:
    """Compute the baseline's error on each UTC quarter, training on all earlier quarters."""
    with_quarters = ratings.filter("rated_at IS NOT NULL").select(
        "user_id", "movie_id", "rating", utc_quarter("rated_at").alias("part")
    )
    # Safe to collect to the driver: there are at most four entries per year.
    quarters = sorted(
        row.part for row in with_quarters.select("part").distinct().collect()
    )
    later_quarters = F.filter(
        F.lit(quarters).cast("array<date>"), lambda quarter: quarter > F.col("part")
    )
    return (
        _with_held_out_means(with_quarters, later_quarters)
        .withColumn("prediction", baseline_prediction())
        .groupBy(F.col("part").alias("quarter_start"))
        .agg(
            F.count("*").alias("n_test"),
            F.count("prediction").alias("n_predicted"),
            F.avg(absolute_error()).alias("mae"),
        )
    )


def _collect_map_by_model(value_col: str) -> Column:
    return F.expr(f"map_from_entries(collect_list(struct(model, {value_col})))").alias(
        f"{value_col}s"
    )


def _with_held_out_means(ratings: DataFrame, trained_models: Column) -> DataFrame:
    """Add ``user_mean, movie_mean, movie_deviation`` from the model tested on each row's ``part``.

    ``trained_models`` lists, given ``part``, the parts whose models train on the row. Each user and
    movie stores its per-model values in a small map, so ratings are joined only once.
    """
    mean = bounded_mean(F.sum("stars") / F.sum("n"), F.min("lowest"), F.max("highest"))
    user_means = materialize(
        ratings.groupBy("user_id", "part")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(rating) AS stars"),
            F.expr("min(rating) AS lowest"),
            F.expr("max(rating) AS highest"),
        )
        .repartition("user_id")
        .withColumn("model", F.explode(trained_models))
        .groupBy("user_id", "model")
        .agg(mean.alias("user_mean"))
        .groupBy("user_id")
        .agg(_collect_map_by_model("user_mean")),
        "user-means",
    )
    movie_means = materialize(
        join_lookups(ratings, user_id=user_means)
        .withColumn("model", F.explode(trained_models))
        .withColumn("user_mean", F.expr("user_means[model]"))
        .groupBy("movie_id", "model")
        .agg(
            F.avg("rating").alias("movie_mean"),
            F.avg(deviation("rating", "user_mean")).alias("movie_deviation"),
        )
        .groupBy("movie_id")
        .agg(
            _collect_map_by_model("movie_mean"),
            _collect_map_by_model("movie_deviation"),
        ),
        "movie-means",
    )
    return join_lookups(ratings, user_id=user_means, movie_id=movie_means).selectExpr(
        *ratings.columns,
        "user_means[part] AS user_mean",
        "movie_means[part] AS movie_mean",
        "movie_deviations[part] AS movie_deviation",
    )
