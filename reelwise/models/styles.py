"""Cluster users by their rating distribution."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.scale import MAX_RATING, MIN_RATING
from reelwise.workspace import materialize, materialize_with_metrics, run_concurrently

N_STYLES = 5
STARTS_PER_ATTEMPT = 3
MAX_ATTEMPTS = 10


def rating_profiles(ratings: DataFrame) -> DataFrame:
    """Return ``user_id, n_ratings, profile``: each user's rating distribution over whole stars."""
    stars = range(int(MIN_RATING), int(MAX_RATING) + 1)
    fractions_sql = ", ".join(
        f"count_if(floor(rating) = {star}) / count(*)" for star in stars
    )
    return ratings.groupBy("user_id").agg(
        F.expr("count(*) AS n_ratings"), F.expr(f"array({fractions_sql}) AS profile")
    )


def cluster_styles(ratings: DataFrame, n_clusters: int = N_STYLES) -> DataFrame:
    """Return the rating profiles with a zero-based ``cluster_id``. No cluster is empty.

    k-means runs on the distinct profiles, weighted by user count. It can converge to a poor local
    optimum, so the lowest-cost model from several seeds is used.
    """
    users = materialize(rating_profiles(ratings), "rating-profiles")
    profiles = users.groupBy("profile").count()
    profiles, metrics = materialize_with_metrics(profiles, "profiles", n="count(*)")
    if metrics["n"] <= n_clusters:
        cluster_id = F.row_number().over(Window.orderBy("profile")).cast("bigint") - 1
        profile_clusters = F.broadcast(
            profiles.select("profile", cluster_id.alias("cluster_id"))
        )
        return users.join(profile_clusters, "profile").select(
            *users.columns, "cluster_id"
        )

    points = profiles.withColumn("features", array_to_vector("profile"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters, weightCol="count", maxIter=100, tol=1e-3, seed=seed
        ).fit(points)

    for attempt in range(MAX_ATTEMPTS):
        seeds = range(attempt * STARTS_PER_ATTEMPT, (attempt + 1) * STARTS_PER_ATTEMPT)
        models = run_concurrently(users.sparkSession, fit, seeds)
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        if all(best_model.summary.clusterSizes):
            assignments = best_model.transform(
                users.withColumn("features", array_to_vector("profile"))
            )
            return assignments.selectExpr(
                *users.columns, "bigint(prediction) AS cluster_id"
            )
    raise RuntimeError(f"No start of k-means led to {n_clusters} non-empty clusters")
