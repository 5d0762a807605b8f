"""The service's Parquet tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.functions.scale import is_valid_rating

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "train_ratings": RATINGS_SCHEMA,
    "test_ratings": RATINGS_SCHEMA,
    "rating_lines": "line_id bigint, file_id bigint, folder string, line string",
    "rating_files": "file_id bigint, file_name string, expected_lines bigint",
    "personal_lines": "line_id bigint, user_id bigint, line string",
    "movies": "movie_id bigint, title string",
    "rating_events": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, withdrawn boolean,"
        " rated_at timestamp, received_at timestamp"
    ),
    "target_users": "user_id bigint, added_at timestamp",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_with_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema declared for ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all rows of ``table`` from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, table), table)


def read_ratings(
    spark: SparkSession, data_dir: str, table: str = "ratings"
) -> DataFrame:
    """Read a ratings table, keeping only rows with non-null ids and an in-range rating."""
    return read_table(spark, data_dir, table).filter(is_valid_rating())


def read_fold(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the valid ``user_id, movie_id, rating`` rows of the train and test tables."""
    train = read_ratings(spark, data_dir, "train_ratings").drop("rated_at")
    test = read_ratings(spark, data_dir, "test_ratings").drop("rated_at")
    return train, test


def read_target_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct ids of the users selected for detailed analysis."""
    return read_table(spark, data_dir, "target_users").select("user_id").distinct()
