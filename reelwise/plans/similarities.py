"""User and movie similarities, and their compute and storage costs."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.models.neighbours import (
    PREDICTION_K,
    SERVING_K,
    SWEEP_KS,
    NeighbourModel,
    find_nearest_users,
)
from reelwise.operators import graph, similarity, workload
from reelwise.operators.deviations import Tastes
from reelwise.operators.nearest import TopKQuery
from reelwise.sources.sinks import write_output
from reelwise.sources.tables import read_ratings, read_target_users
from reelwise.workspace import new_folder, output_path

CLOSEST_FOR_COMMUNITIES = TopKQuery(k=3, positive_only=True)


def cosine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each user's training ratings to a unit vector of deviations."""
    tastes = Tastes.fit(read_ratings(spark, data_dir, "train_ratings"))
    return tastes.ratings.select(
        "user_id", "movie_id", "deviation", "user_norm", "score"
    )


def cosine_pairs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return all non-zero adjusted cosine similarities between training users."""
    tastes = Tastes.fit(read_ratings(spark, data_dir, "train_ratings"))
    return write_output(
        similarity.cosine_pairs(tastes), output_path(spark, folder, "cosine_pairs")
    )


def jaccard_pairs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return all overlap counts and Jaccard similarities between training users."""
    pairs = similarity.jaccard_pairs(read_ratings(spark, data_dir, "train_ratings"))
    return write_output(pairs, output_path(spark, folder, "jaccard_pairs"))


def top_k_neighbours(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit and save the neighbour model, and return each training user's top 100 neighbours, ranked."""
    tastes = Tastes.fit(read_ratings(spark, data_dir, "train_ratings"))
    folder = folder or new_folder(spark, "neighbours")
    return NeighbourModel.fit(tastes, PREDICTION_K, folder=folder).neighbours


def neighbour_lists(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export one JSON record per user with their 30 nearest neighbours, for serving."""
    model = NeighbourModel.fit(Tastes.fit(read_ratings(spark, data_dir)), SERVING_K)
    records = graph.build_adjacency_lists(model.tastes.users, model.lists())
    return write_output(records, output_path(spark, folder, "neighbour_lists"), "json")


def target_user_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target user's cosine and Jaccard similarity to users with a co-rated movie."""
    tastes = Tastes.fit(read_ratings(spark, data_dir))
    return similarity.compute_user_similarities(
        tastes, read_target_users(spark, data_dir)
    )


def overlap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training user pairs by number of co-rated movies (the support of each similarity)."""
    return workload.compute_overlap_histogram(
        read_ratings(spark, data_dir, "train_ratings")
    )


def similarity_cost_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by the multiplications they add to a similarity run, most expensive first."""
    return workload.compute_cost_by_movie(
        read_ratings(spark, data_dir, "train_ratings")
    )


def similarity_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training user pair count, multiplications per pair and storage size in bytes."""
    tastes = Tastes.fit(read_ratings(spark, data_dir, "train_ratings"))
    return workload.compute_similarity_sizes(tastes.user_vectors())


def knn_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the storage in bytes and the number of users that fit in memory for each k."""
    return workload.estimate_neighbour_storage(read_ratings(spark, data_dir), SWEEP_KS)


def neighbour_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's in-degree and total incoming weight in the 30-nearest-neighbour graph."""
    model = NeighbourModel.fit(Tastes.fit(read_ratings(spark, data_dir)), SERVING_K)
    return graph.compute_influence(model.tastes.users, model.lists())


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten most similar movies, for 'more like this' recommendations."""
    return similarity.similar_movies(Tastes.fit(read_ratings(spark, data_dir)))


def taste_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into the connected components of the mutual 3-nearest-neighbour graph."""
    tastes = Tastes.fit(read_ratings(spark, data_dir))
    vectors = tastes.user_vectors()
    return graph.find_communities(
        tastes.users, find_nearest_users(vectors, vectors, CLOSEST_FOR_COMMUNITIES)
    )
