"""Single runs of the recurring refresh jobs, applying the latest batch to the stored ratings."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import refresh
from reelwise.sources.tables import table_path
from reelwise.workspace import new_folder


def refresh_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's deviation before and after adding the personal ratings to the model."""
    ratings_path = table_path(data_dir, "ratings")
    personal_path = table_path(data_dir, "personal_lines")
    return refresh.refresh_baseline_model(
        spark, ratings_path, personal_path, new_folder(spark, "refresh")
    )


def refresh_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbours added and dropped per user after ingesting the personal ratings."""
    ratings_path = table_path(data_dir, "ratings")
    personal_path = table_path(data_dir, "personal_lines")
    return refresh.refresh_neighbours(
        spark, ratings_path, personal_path, new_folder(spark, "refresh")
    )


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's popularity-adjusted top five movies after merging the change feed."""
    input_paths = [
        table_path(data_dir, table) for table in ("ratings", "rating_events", "movies")
    ]
    return refresh.refresh_recommendations(
        spark, *input_paths, new_folder(spark, "refresh")
    )
