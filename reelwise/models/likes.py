"""Predict the probability that a user likes a movie with logistic regression on rating stats."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.scale import MIN_LIKED_RATING
from reelwise.operators.joins import join_lookups
from reelwise.operators.statistics import SUBJECTS
from reelwise.workspace import materialize, materialize_with_metrics

# Smoothing pseudo-count: shrinks users and movies with few ratings towards the global mean.
PRIOR_RATINGS = 3

_SIGNALS = ("extra_stars", "extra_likes")


def predict_like_probabilities(train: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``user_id, movie_id, probability`` for each distinct requested pair, even if unseen.

    Features are the user's and the movie's mean rating and like rate, centred on the global means.
    Duplicate training pairs are averaged, and training features are computed leave-one-out.
    """
    requests = requests.select("user_id", "movie_id").distinct()
    pairs, global_stats = materialize_with_metrics(
        train.groupBy("user_id", "movie_id")
        .agg(F.avg("rating").alias("rating"))
        .withColumn("label", F.expr(f"double(rating >= {MIN_LIKED_RATING})")),
        "pairs",
        stars="avg(rating)",
        likes="coalesce(avg(label), 0.5D)",
        n_labels="zeroifnull(max(label) - min(label) + 1)",
    )
    if global_stats["n_labels"] < 2:
        return requests.withColumn("probability", F.lit(global_stats["likes"]))

    pairs = pairs.withColumns(
        {
            "extra_stars": F.col("rating") - global_stats["stars"],
            "extra_likes": F.col("label") - global_stats["likes"],
        }
    )
    stats_by_key = {
        f"{entity}_id": _aggregate_rating_stats(pairs, entity) for entity in SUBJECTS
    }
    features = array_to_vector(F.array(*_build_features(leave_out_own=True))).alias(
        "features"
    )
    examples = join_lookups(pairs, **stats_by_key).select("label", features)
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples)
    terms = zip(model.coefficients.tolist(), _build_features(leave_out_own=False))
    log_odds = sum((weight * feature for weight, feature in terms), model.intercept)
    probability = 1 / (1 + F.exp(-log_odds))
    enriched = join_lookups(requests, **stats_by_key)
    return enriched.select("user_id", "movie_id", probability.alias("probability"))


def _aggregate_rating_stats(pairs: DataFrame, entity: str) -> DataFrame:
    sums = [F.sum(signal).alias(f"{entity}_{signal}") for signal in _SIGNALS]
    stats = pairs.groupBy(f"{entity}_id").agg(
        F.count("*").alias(f"{entity}_count"), *sums
    )
    return materialize(stats, f"{entity}-records")


def _build_features(leave_out_own: bool) -> list[Column]:
    smoothed_means = [
        f"({entity}_{signal} - {signal if leave_out_own else 0})"
        f" / ({entity}_count - {int(leave_out_own)} + {PRIOR_RATINGS})"
        for entity in SUBJECTS
        for signal in _SIGNALS
    ]
    return [F.zeroifnull(F.expr(sql)) for sql in smoothed_means]
