"""Data ingestion and validation queries."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import loading
from reelwise.operators import quality
from reelwise.sources.personal_files import parse_personal_lines
from reelwise.sources.tables import read_fold, read_table, table_path
from reelwise.workspace import new_folder


def load_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each raw rating line with its status and, if well-formed, its parsed values."""
    ratings_path = table_path(data_dir, "rating_lines")
    return loading.load_rating_files(spark, ratings_path, new_folder(spark, "load"))


def check_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts against the manifest for every received or expected file."""
    ratings_path = table_path(data_dir, "rating_lines")
    manifest_path = table_path(data_dir, "rating_files")
    return loading.check_rating_files(spark, ratings_path, manifest_path)


def load_personal_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the personal files and classify each line as rated, unrated or malformed."""
    personal_path = table_path(data_dir, "personal_lines")
    return loading.load_personal_files(spark, personal_path, new_folder(spark, "load"))


def check_personal_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each user's file has at least 20 rated movies and is not semicolon-delimited."""
    parsed = parse_personal_lines(read_table(spark, data_dir, "personal_lines"))
    return quality.personal_file_checks(parsed, read_table(spark, data_dir, "movies"))


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing ids, invalid ratings, duplicates and unknown movies in each rating table."""
    table_names = ("ratings", "train_ratings", "test_ratings")
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return quality.count_rating_defects(tables, read_table(spark, data_dir, "movies"))


def check_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fold's train and test sizes, leaked pairs and cold-start test rows."""
    return quality.fold_checks(*read_fold(spark, data_dir))


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 80/20 train/test split to rating files and read it back."""
    return loading.split_ratings(
        spark, table_path(data_dir, "ratings"), new_folder(spark, "fold")
    )


def add_personal_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing ratings with the ratings from the personal files appended."""
    ratings_path = table_path(data_dir, "ratings")
    personal_path = table_path(data_dir, "personal_lines")
    return loading.add_personal_ratings(
        spark, ratings_path, personal_path, new_folder(spark, "rating-set")
    )


def merge_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and return the current rating for each user and movie."""
    ratings_path = table_path(data_dir, "ratings")
    events_path = table_path(data_dir, "rating_events")
    return loading.merge_rating_events(
        spark, ratings_path, events_path, new_folder(spark, "merge")
    )
