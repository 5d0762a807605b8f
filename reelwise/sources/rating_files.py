"""Rating files: one ``user<TAB>movie<TAB>rating`` per line, with extra fields ignored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.fields import parse_id, parse_number, trim_padding
from reelwise.functions.scale import MAX_RATING, MIN_RATING
from reelwise.sources.sinks import write_output
from reelwise.sources.tables import read_with_schema

RATING_FIELDS = ("user_id", "movie_id", "rating")


def is_line_table(path: str) -> bool:
    """Return whether ``path`` points to a Parquet table of raw lines rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def read_rating_lines(
    spark: SparkSession, path: str, folder: str | None = None
) -> DataFrame:
    """Read ``line_id, file_id, folder, line`` from text files or a Parquet table of raw lines.

    ``folder`` filters a table to one source folder. For text files, select the folder by ``path``.
    """
    if is_line_table(path):
        lines = read_with_schema(spark, path, "rating_lines")
        return lines if folder is None else lines.filter(F.col("folder") == folder)
    return spark.read.text(path).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "xxhash64(_metadata.file_path) AS file_id",
        "split_part(_metadata.file_path, '/', -2) AS folder",
        "value AS line",
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse batch or streaming lines, adding ``status, user_id, movie_id, rating`` columns.

    The status is 'ok' or the first validation failure: 'too_few_fields', 'bad_id', 'bad_rating' or
    'off_scale'. The three parsed values are null unless the status is 'ok'.
    """
    fields = lines.withColumn(
        "fields", F.split("line", "\t", len(RATING_FIELDS) + 1)
    ).withColumns(
        {
            name: trim_padding(F.get("fields", index))
            for index, name in enumerate(RATING_FIELDS)
        }
    )
    parsed = fields.withColumns(
        {
            "user_id": parse_id(F.col("user_id")),
            "movie_id": parse_id(F.col("movie_id")),
            "rating": parse_number(F.col("rating")),
        }
    )
    status = f"""
        CASE WHEN size(fields) < {len(RATING_FIELDS)} THEN 'too_few_fields'
             WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
             WHEN rating IS NULL THEN 'bad_rating'
             WHEN rating < {MIN_RATING} OR rating > {MAX_RATING} THEN 'off_scale'
             ELSE 'ok' END"""
    return parsed.withColumn("status", F.expr(status)).selectExpr(
        *lines.columns,
        "status",
        *[f"IF(status = 'ok', {name}, NULL) AS {name}" for name in RATING_FIELDS],
    )


def write_rating_files(ratings: DataFrame, folder: str) -> DataFrame:
    """Write ratings to ``folder`` as TSV files and return a DataFrame that reads them back."""
    return write_output(ratings.select(*RATING_FIELDS), folder, "csv", sep="\t")
