"""Six end-to-end jobs that build reports from the raw input lines in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import personal, reports
from reelwise.sources.tables import table_path
from reelwise.workspace import new_folder


def _new_report_path(spark: SparkSession) -> str:
    return f"{new_folder(spark, 'report')}/report.json"


def rating_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the global mean rating and how close the user and movie means are to it."""
    ratings_path = table_path(data_dir, "rating_lines")
    return reports.rating_statistics(spark, ratings_path, _new_report_path(spark))


def mean_predictors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the MAE of the four mean-based predictors using the raw train and test lines."""
    ratings_path = table_path(data_dir, "rating_lines")
    return reports.mean_predictors(
        spark, ratings_path, ratings_path, _new_report_path(spark)
    )


def similarity_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cosine and Jaccard predictor MAE, along with similarity compute and storage costs."""
    ratings_path = table_path(data_dir, "rating_lines")
    return reports.similarity_evaluation(
        spark, ratings_path, ratings_path, _new_report_path(spark)
    )


def knn_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the k-NN predictor's MAE and storage cost for nine neighbourhood sizes."""
    ratings_path = table_path(data_dir, "rating_lines")
    return reports.knn_evaluation(
        spark, ratings_path, ratings_path, _new_report_path(spark)
    )


def baseline_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unrated movies per personal file, with and without popularity adjustment."""
    ratings_path = table_path(data_dir, "rating_lines")
    personal_path = table_path(data_dir, "personal_lines")
    return personal.baseline_recommendations(
        spark, ratings_path, personal_path, new_folder(spark, "lists")
    )


def knn_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unrated movies per personal file using k-NN (k=30 and k=300)."""
    ratings_path = table_path(data_dir, "rating_lines")
    personal_path = table_path(data_dir, "personal_lines")
    return personal.knn_recommendations(
        spark, ratings_path, personal_path, new_folder(spark, "lists")
    )
