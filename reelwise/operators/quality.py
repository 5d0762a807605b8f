"""Data quality checks on delivered files, tables and folds, to be run before training."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.scale import is_valid_rating
from reelwise.operators.joins import join_lookups

MIN_RATED_MOVIES = 20


def reconcile_file_deliveries(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare line counts with the manifest, giving a ``status`` per delivered or listed file."""
    line_counts = lines.groupBy("file_id").agg(F.count("*").alias("n_lines"))
    status = """
        CASE WHEN is_listed IS NULL THEN 'unlisted'
             WHEN n_lines = expected_lines THEN 'ok'
             WHEN n_lines = 0 THEN 'missing'
             WHEN expected_lines IS NULL THEN 'undeclared'
             WHEN n_lines < expected_lines THEN 'short'
             ELSE 'long' END AS status"""
    return (
        manifest.withColumn("is_listed", F.lit(True))
        .join(line_counts, "file_id", "full")
        .fillna(0, "n_lines")
        .selectExpr("file_id", "file_name", "expected_lines", "n_lines", status)
    )


def personal_file_checks(parsed_lines: DataFrame, movies: DataFrame) -> DataFrame:
    """Check that each user's file rates enough movies and isn't semicolon-delimited."""
    per_movie = parsed_lines.groupBy("user_id", "movie_id").agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(line RLIKE '^[0-9]+;') AS with_semicolon"),
        F.expr("bool_or(status = 'rated') AS is_rated"),
    )
    counts = (
        join_lookups(
            per_movie, movie_id=movies.selectExpr("movie_id", "true AS is_known")
        )
        .groupBy("user_id")
        .agg(
            F.expr("sum(n) AS n_lines"),
            F.expr("sum(IF(movie_id IS NULL, n, 0)) AS n_malformed"),
            F.expr("sum(with_semicolon) AS n_semicolon"),
            F.expr("count(movie_id) AS n_listed"),
            F.expr("count_if(is_rated) AS n_rated"),
            F.expr("count(movie_id) - count(is_known) AS n_unknown"),
        )
    )
    return counts.selectExpr(
        "*", f"n_rated >= {MIN_RATED_MOVIES} AND n_semicolon = 0 AS usable"
    )


def count_rating_defects(
    tables: Mapping[str, DataFrame], movies: DataFrame
) -> DataFrame:
    """Count missing ids, invalid ratings, duplicates and unknown movies for each rating table."""
    reports = [
        _count_table_defects(name, ratings, movies) for name, ratings in tables.items()
    ]
    return reduce(DataFrame.union, reports)


def _count_table_defects(
    table_name: str, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    # Null out the ids of invalid rows so that partial aggregation collapses them before the shuffle.
    pairs = (
        ratings.withColumn("is_valid", is_valid_rating())
        .withColumn("lacks_id", F.expr("user_id IS NULL OR movie_id IS NULL"))
        .groupBy(
            "is_valid",
            "lacks_id",
            F.expr("IF(is_valid, user_id, NULL) AS user_id"),
            F.expr("IF(is_valid, movie_id, NULL) AS movie_id"),
        )
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(rating) < max(rating) AS is_conflict"),
            F.expr("count_if(rated_at IS NULL) AS untimed"),
        )
    )
    metric_exprs = {
        "n_rows": "n",
        "n_missing_id": "IF(lacks_id, n, 0)",
        "n_bad_rating": "IF(is_valid OR lacks_id, 0, n)",
        "n_valid": "IF(is_valid, n, 0)",
        "n_repeats": "IF(is_valid, n - 1, 0)",
        "n_conflicts": "IF(is_valid AND is_conflict, 1, 0)",
        "n_unknown_movie": "IF(is_valid AND is_known IS NULL, n, 0)",
        "n_missing_time": "IF(is_valid, untimed, 0)",
    }
    return join_lookups(
        pairs, movie_id=movies.selectExpr("movie_id", "true AS is_known")
    ).agg(
        F.lit(table_name).alias("table_name"),
        *[
            F.expr(f"zeroifnull(sum({expr})) AS {column}")
            for column, expr in metric_exprs.items()
        ],
    )


def fold_checks(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return one row with a fold's sizes and its counts of leaked and cold-start test rows."""
    users, movies = (
        train.select(key).distinct().withColumn(flag, F.lit(True))
        for key, flag in (("user_id", "user_seen"), ("movie_id", "movie_seen"))
    )
    pairs = (
        train.selectExpr("user_id", "movie_id", "1 AS in_train", "0 AS in_test")
        .union(test.selectExpr("user_id", "movie_id", "0", "1"))
        .groupBy("user_id", "movie_id")
        .agg(F.expr("sum(in_train) AS in_train"), F.expr("sum(in_test) AS in_test"))
    )
    test_row_filters = {
        "n_leaked": "in_train > 0",
        "n_cold_user": "user_seen IS NULL",
        "n_cold_movie": "movie_seen IS NULL",
        "n_cold_both": "user_seen IS NULL AND movie_seen IS NULL",
    }
    counts = join_lookups(pairs, user_id=users, movie_id=movies).selectExpr(
        "zeroifnull(sum(in_train)) AS n_train",
        "zeroifnull(sum(in_test)) AS n_test",
        *[
            f"zeroifnull(sum(in_test) FILTER (WHERE {condition})) AS {column}"
            for column, condition in test_row_filters.items()
        ],
    )
    return counts.select(
        "n_train",
        "n_test",
        F.expr("try_divide(n_test, n_train + n_test) AS test_share"),
        users.select(F.count("*")).scalar().alias("n_train_users"),
        movies.select(F.count("*")).scalar().alias("n_train_movies"),
        *test_row_filters,
    )
