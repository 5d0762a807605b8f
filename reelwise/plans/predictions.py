"""Queries that fit on the training set and predict the test ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.scale import PREDICTION_DECIMALS, round_half_away_from_zero
from reelwise.models import comparison
from reelwise.models.all_raters import AllRatersModel
from reelwise.models.baseline import BaselineModel
from reelwise.models.neighbours import PREDICTION_K, NeighbourModel
from reelwise.operators import mean_predictors
from reelwise.operators.deviations import Tastes
from reelwise.operators.evaluation import absolute_error
from reelwise.operators.mean_predictors import baseline_prediction, select_predictions
from reelwise.sources.tables import read_fold


def predict_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every test rating with the global mean, the benchmark other methods must beat."""
    return mean_predictors.predict_by_global_mean(*read_fold(spark, data_dir))


def predict_user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict known users' test ratings with each user's mean rating."""
    return mean_predictors.predict_by_user_mean(*read_fold(spark, data_dir))


def predict_movie_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every test rating with the movie mean, or the global mean for unseen movies."""
    return mean_predictors.predict_by_movie_mean(*read_fold(spark, data_dir))


def predict_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict known users' test ratings with the baseline model and add the absolute error."""
    train, test = read_fold(spark, data_dir)
    predictions = select_predictions(
        BaselineModel.fit(train).describe(test), baseline_prediction()
    )
    return predictions.withColumn(
        "abs_error", round_half_away_from_zero(absolute_error(), PREDICTION_DECIMALS)
    )


def predict_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict known users' test ratings with the popularity-adjusted baseline."""
    train, test = read_fold(spark, data_dir)
    model = BaselineModel.fit(train)
    return select_predictions(model.describe(test), model.popularity_prediction())


def _predict_from_all_raters(
    spark: SparkSession, data_dir: str, measure: str
) -> DataFrame:
    train, test = read_fold(spark, data_dir)
    model = AllRatersModel(Tastes.fit(train), [measure])
    return select_predictions(model.predict(test), F.col(measure))


def predict_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict known users' test ratings from all raters, weighted by adjusted cosine similarity."""
    return _predict_from_all_raters(spark, data_dir, "cosine")


def predict_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict known users' test ratings from all raters, weighted by Jaccard similarity."""
    return _predict_from_all_raters(spark, data_dir, "jaccard")


def predict_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict known users' test ratings from their 100 nearest neighbours."""
    train, test = read_fold(spark, data_dir)
    predictions = NeighbourModel.fit(Tastes.fit(train), PREDICTION_K).predict(test)
    return predictions.filter("prediction IS NOT NULL").drop("shift")


def predict_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every test pair with k-NN, falling back to the baseline and then a simple mean."""
    return comparison.predict_with_fallback(*read_fold(spark, data_dir))
