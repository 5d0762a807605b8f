"""The four mean-based rating predictors. Each yields null where it can't make a prediction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.scale import predict_rating
from reelwise.operators.deviations import user_means
from reelwise.operators.joins import join_lookups
from reelwise.operators.statistics import global_mean


def movie_means(deviations: DataFrame) -> DataFrame:
    """Compute ``movie_id, movie_ratings, movie_mean, movie_deviation`` from rating deviations."""
    return deviations.groupBy("movie_id").agg(
        F.expr("count(*) AS movie_ratings"),
        F.expr("avg(rating) AS movie_mean"),
        F.expr("avg(deviation) AS movie_deviation"),
    )


def baseline_prediction(mean: Column | str = "user_mean") -> Column:
    """Return the user's mean, adjusted by ``movie_deviation`` if the movie has one."""
    return predict_rating(mean, "movie_deviation")


def mean_predictions(overall_mean: Column) -> dict[str, Column]:
    """Return all four predictions by name. Requires ``user_mean, movie_mean, movie_deviation``."""
    return {
        "global": overall_mean,
        "user": F.col("user_mean"),
        "movie": F.coalesce("movie_mean", overall_mean),
        "baseline": baseline_prediction(),
    }


def select_predictions(df: DataFrame, prediction: Column) -> DataFrame:
    """Select ``user_id, movie_id, rating, prediction``, dropping null predictions."""
    predictions = df.select(
        "user_id", "movie_id", "rating", prediction.alias("prediction")
    )
    return predictions.filter("prediction IS NOT NULL")


def predict_by_global_mean(train: DataFrame, test: DataFrame) -> DataFrame:
    """Predict the mean of all training ratings for every test row."""
    return select_predictions(test, global_mean(train))


def predict_by_user_mean(train: DataFrame, test: DataFrame) -> DataFrame:
    """Predict each user's training mean, dropping the test rows of unseen users."""
    return select_predictions(
        join_lookups(test, user_id=user_means(train)), F.col("user_mean")
    )


def predict_by_movie_mean(train: DataFrame, test: DataFrame) -> DataFrame:
    """Predict each movie's training mean, falling back to the global mean for unseen movies."""
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    prediction = F.coalesce("movie_mean", global_mean(train))
    return select_predictions(join_lookups(test, movie_id=means), prediction)
