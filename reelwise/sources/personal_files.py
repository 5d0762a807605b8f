"""Personal files: one ``movie,title,rating`` per line, with the rating blank if unrated.

Titles can contain unquoted commas, so lines are split on the first and last comma, not read as CSV.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.functions.fields import parse_id, parse_number, trim_padding
from reelwise.functions.scale import MAX_RATING, MIN_RATING
from reelwise.operators.joins import join_lookups
from reelwise.operators.ranking import rank_all
from reelwise.sources.rating_files import RATING_FIELDS, is_line_table
from reelwise.sources.tables import read_with_schema
from reelwise.workspace import materialize


def read_personal_lines(
    spark: SparkSession, path: str, max_user_id: Column | None = None
) -> DataFrame:
    """Read ``line_id, user_id, line`` from text files or a Parquet table of raw lines.

    The user id of a text file is parsed from its name, as in ``1207.csv``. Any other file is
    treated as a new user. New ids are assigned in path order, starting above both ``max_user_id``
    and all ids found in file names. Such files raise an error if ``max_user_id`` is not given.
    """
    if is_line_table(path):
        return read_with_schema(spark, path, "personal_lines")
    raw = spark.read.text(path).selectExpr(
        "value AS line",
        "monotonically_increasing_id() AS read_order",
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
    )
    parsed_id = parse_id(F.substring_index("file_name", ".", 1))
    new_id = F.expr("raise_error(concat('No owner id in the name of ', file_path))")
    # A split has no more lines than bytes, so offset + row number is increasing within a file.
    window = Window.partitionBy("file_path", "file_block_start").orderBy("read_order")
    lines = raw.withColumn(
        "line_id", F.col("file_block_start") + F.row_number().over(window)
    )
    if max_user_id is not None:
        files = materialize(
            raw.select("file_path", parsed_id.alias("owner")).distinct(), "files"
        )
        files_without_id = rank_all(files.filter("owner IS NULL"), [], ["file_path"])
        lines = join_lookups(
            lines, file_path=materialize(files_without_id, "unnamed-files")
        )
        new_id = F.greatest(max_user_id, files.select(F.max("owner")).scalar()) + F.col(
            "rank"
        )
    return lines.select(
        "line_id", F.coalesce(parsed_id, new_id).alias("user_id"), "line"
    )


def parse_personal_lines(lines: DataFrame) -> DataFrame:
    """Add ``status, movie_id, title, rating`` to every line of a batch or a stream.

    The status is 'rated', 'unrated' or 'malformed'; a malformed line has no values. What follows
    the last comma is the rating field if it is blank or a number, and else part of the title.
    """
    fields = lines.withColumns(
        {
            "first_field": trim_padding(F.substring_index("line", ",", 1)),
            "rest": F.get(F.split("line", ",", 2), 1),
            "last_text": F.substring_index("line", ",", -1),
        }
    ).withColumn("last_field", trim_padding(F.col("last_text")))
    has_second_comma = F.col("rest").contains(",")
    parsed = fields.withColumns(
        {
            "movie_id": parse_id(F.col("first_field")),
            "rating": F.when(has_second_comma, parse_number(F.col("last_field"))),
        }
    )
    title = F.when(
        has_second_comma & F.expr("last_field = '' OR rating IS NOT NULL"),
        F.expr("left(rest, length(rest) - length(last_text) - 1)"),
    ).otherwise(F.col("rest"))
    status = f"""
        CASE WHEN rest IS NULL OR movie_id IS NULL THEN 'malformed'
             WHEN rating IS NULL THEN 'unrated'
             WHEN rating < {MIN_RATING} OR rating > {MAX_RATING} THEN 'malformed'
             ELSE 'rated' END"""
    return parsed.withColumns(
        {"status": F.expr(status), "title": trim_padding(title)}
    ).selectExpr(
        *lines.columns,
        "status",
        *[
            f"IF(status = 'malformed', NULL, {name}) AS {name}"
            for name in ("movie_id", "title", "rating")
        ],
    )


def extract_personal_ratings(parsed: DataFrame) -> DataFrame:
    """Return ``user_id, movie_id, rating`` for the lines that have a rating."""
    return parsed.filter("status = 'rated'").select(*RATING_FIELDS)


def listed_movies(parsed: DataFrame) -> DataFrame:
    """Return one ``user_id, movie_id, title`` row per user and movie, keeping the first title."""
    return (
        parsed.filter("status <> 'malformed'")
        .groupBy("user_id", "movie_id")
        .agg(F.min_by("title", "line_id").alias("title"))
    )
