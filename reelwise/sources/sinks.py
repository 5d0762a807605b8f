"""Sinks for tables, exports and reports that are fully overwritten on each run."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources import storage

_SPARK_OUTPUT_PREFIXES = ("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary")


def write_output(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a DataFrame that reads the output back.

    Data is staged and moved to ``path`` only after the write completes. Any previous output is
    kept as a hidden sibling. Raises ``FileExistsError`` if ``path`` contains non-Spark files.
    """
    spark = df.sparkSession
    allowed_prefixes = (
        *_SPARK_OUTPUT_PREFIXES,
        *[f"{column}=" for column in partition_by],
    )
    existing_names = storage.list_names(spark, path)
    for name in existing_names:
        if not name.startswith(allowed_prefixes):
            raise FileExistsError(
                f"{path} holds {name}, which is not the output of a job"
            )

    with publishing(spark, path) as staging_path:
        df.write.save(
            staging_path, file_format, "error", list(partition_by) or None, **options
        )
    return spark.read.load(path, file_format, df.schema, **options)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path that replaces ``path`` if the block succeeds."""
    staging_path = storage.new_hidden_sibling_path(path, "new")
    yield staging_path
    if storage.exists(spark, path):
        storage.rename(spark, path, storage.new_hidden_sibling_path(path, "replaced"))
    storage.rename(spark, staging_path, path)


def write_report(spark: SparkSession, report: dict, path: str) -> None:
    """Write a small nested report as one indented JSON file."""
    storage.write_bytes(spark, path, f"{json.dumps(report, indent=2)}\n".encode())
