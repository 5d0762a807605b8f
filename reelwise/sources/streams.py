"""Streaming sources for the service's tables."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources import storage
from reelwise.sources.tables import SCHEMAS


def read_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int = 1_000
) -> DataFrame:
    """Stream existing and new Parquet files from ``path`` using the schema of ``table``."""
    if storage.is_file(spark, path):
        # The file source only accepts folders and globs, so wrap a single file name in a glob.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
