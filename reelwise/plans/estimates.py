"""Approximate queries for cases where exact computation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.models.comparison import estimate_cosine_error
from reelwise.operators import lookalikes, sketches
from reelwise.operators.deviations import Tastes
from reelwise.operators.probable_nearest import probable_nearest
from reelwise.plans.predictions import predict_baseline
from reelwise.sources.tables import read_fold, read_ratings


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct users and movies, to size the similarity table."""
    return sketches.estimate_monthly_reach(read_ratings(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of the baseline's absolute error, to complement MAE."""
    return sketches.estimate_error_quantiles(predict_baseline(spark, data_dir))


def approx_heavy_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (users with 0.1% of all ratings), who skew means and similarities."""
    return sketches.find_heavy_raters(read_ratings(spark, data_dir))


def approx_jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with nearly identical sets of rated movies, such as duplicate accounts."""
    return lookalikes.find_near_duplicate_users(read_ratings(spark, data_dir))


def approx_top_k_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's ten approximate nearest neighbours, at a cost linear in the rating count."""
    vectors = Tastes.fit(read_ratings(spark, data_dir)).user_vectors()
    return probable_nearest(vectors, k=10).toDF(
        "user_id", "neighbour_id", "sim", "rank"
    )


def approx_cosine_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cosine predictor's MAE without computing all similarities."""
    return estimate_cosine_error(*read_fold(spark, data_dir))
