"""Jobs that clean the ratings dataset. Each job publishes its outputs atomically."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.fields import trim_padding
from reelwise.functions.scale import is_valid_rating
from reelwise.models.baseline import BaselineModel
from reelwise.operators.deviations import deduplicate_by_max_rating
from reelwise.operators.joins import join_lookups, semi_join, anti_join
from reelwise.operators.ranking import rank_all
from reelwise.sources.sinks import publishing
from reelwise.sources.tables import read_with_schema, read_table, table_path
from reelwise.workspace import (
    StepCheckpointer,
    materialize,
    materialize_with_metrics,
    run_concurrently,
)

MIN_CORE_RATINGS = {"user_id": 20, "movie_id": 5}

# SQL expression that extracts the user id, for each table that contains personal data.
USER_ID_COLUMNS = {
    **dict.fromkeys(("ratings", "train_ratings", "test_ratings"), "user_id"),
    **dict.fromkeys(("rating_events", "personal_lines"), "user_id"),
    "rating_lines": r"try_cast(regexp_substr(substring_index(line, '\t', 1), '[0-9]+') AS bigint)",
}


def dense_core(
    spark: SparkSession, stored_path: str, movies_path: str, output_dir: str
) -> DataFrame:
    """Export the k-core: the largest subset with at least 20 ratings per user and 5 per movie.

    Users and movies get sequential ids starting at 1. Writes the ``ratings`` files, a blank
    ``personal`` file, and the ``user_numbers`` and ``movie_numbers`` id mappings to ``core``.
    """
    movies = read_with_schema(spark, movies_path, "movies")
    valid_ratings = read_with_schema(spark, stored_path, "ratings").filter(
        is_valid_rating()
    )
    ratings = _filter_k_core(
        deduplicate_by_max_rating(semi_join(valid_ratings, movies.select("movie_id")))
    )
    id_maps = {
        entity: _assign_sequential_ids(ratings, entity) for entity in ("user", "movie")
    }
    core = materialize(
        join_lookups(ratings, user_id=id_maps["user"], movie_id=id_maps["movie"]),
        "core",
    )
    line_expr = (
        r"concat(movie_no, ',', translate(coalesce(title, ''), '\r\n', '  '), ',')"
    )
    with publishing(spark, f"{output_dir}/core") as staging_dir:
        core.select("user_no", "movie_no", "rating").write.csv(
            f"{staging_dir}/ratings", sep="\t"
        )
        core_movies = id_maps["movie"].join(movies, "movie_id").orderBy("movie_no")
        core_movies.selectExpr(line_expr).write.text(f"{staging_dir}/personal")
        for entity, id_map in id_maps.items():
            id_map.write.parquet(f"{staging_dir}/{entity}_numbers")
    return core.select("user_id", "movie_id", "rating", "user_no", "movie_no")


def _filter_k_core(ratings: DataFrame) -> DataFrame:
    """Alternately drop users and movies with too few ratings until the row count converges."""
    checkpointer = StepCheckpointer(ratings.sparkSession)
    row_counts = []
    with checkpointer.next():
        ratings = materialize(ratings, "pairs")
    while len(row_counts) < 2 or row_counts[-1] < row_counts[-2]:
        for key, min_count in MIN_CORE_RATINGS.items():
            with checkpointer.next():
                sparse_keys = materialize(
                    ratings.groupBy(key).count().filter(f"count < {min_count}"),
                    "sparse",
                )
                filtered = anti_join(ratings, sparse_keys.select(key))
                ratings, metrics = materialize_with_metrics(
                    filtered, "pairs", n="count(*)"
                )
            row_counts.append(metrics["n"])
    return ratings


def _assign_sequential_ids(ratings: DataFrame, entity: str) -> DataFrame:
    ranked = rank_all(ratings.select(f"{entity}_id").distinct(), [], [f"{entity}_id"])
    return materialize(ranked.withColumnRenamed("rank", f"{entity}_no"), "numbers")


def merge_duplicate_movies(
    spark: SparkSession, movies_path: str, stored_path: str, output_dir: str
) -> DataFrame:
    """Deduplicate movies by title, ignoring case and padding, and merge into the smallest id.

    Writes the ``movies``, ``ratings`` and ``retired_ids`` tables to ``merged``. Returns
    ``movie_id, title, merged_ids, n_raters, mean_rating`` for each surviving movie.
    """
    normalized_title = F.nullif(F.lower(trim_padding(F.col("title"))), F.lit(""))
    movies = read_with_schema(spark, movies_path, "movies").withColumn(
        "name", normalized_title
    )
    surviving_ids = movies.groupBy("name").agg(F.min("movie_id").alias("surviving_id"))
    retired_ids = join_lookups(movies, name=surviving_ids).filter(
        "movie_id > surviving_id"
    )
    retired_ids = materialize(
        retired_ids.select("movie_id", "surviving_id"), "retired-ids"
    )
    valid_ratings = read_with_schema(spark, stored_path, "ratings").filter(
        is_valid_rating()
    )
    remapped_ratings = join_lookups(valid_ratings, movie_id=retired_ids).withColumn(
        "movie_id", F.coalesce("surviving_id", "movie_id")
    )
    target_dir = f"{output_dir}/merged"
    with publishing(spark, target_dir) as staging_dir:
        deduped_movies = movies.drop("name").join(retired_ids, "movie_id", "left_anti")
        deduped_movies.write.parquet(table_path(staging_dir, "movies"))
        deduplicate_by_max_rating(remapped_ratings).write.parquet(
            table_path(staging_dir, "ratings")
        )
        retired_ids.write.parquet(table_path(staging_dir, "retired_ids"))

    merged_ids = retired_ids.groupBy(F.col("surviving_id").alias("movie_id")).agg(
        F.expr("sort_array(collect_list(movie_id)) AS others")
    )
    by_movie = read_table(spark, target_dir, "ratings").groupBy("movie_id")
    rating_stats = by_movie.agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean_rating")
    )
    enriched_movies = read_table(spark, target_dir, "movies").join(
        merged_ids, "movie_id", "left"
    )
    return enriched_movies.join(rating_stats, "movie_id", "left").selectExpr(
        "movie_id",
        "title",
        "coalesce(others, array()) AS merged_ids",
        "zeroifnull(n) AS n_raters",
        "mean_rating",
    )


def erase_users(
    spark: SparkSession, requests_path: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Copy all rating sources without the users who requested erasure, and retrain the baseline.

    The tables and model are published to ``erased`` after verifying that none contains an erased
    user. Inputs and outputs of earlier runs must be deleted separately by their owner. Returns the
    audit records ``user_id, table_name, n_erased, n_kept``, also saved there as ``receipts``.
    """
    requests = read_with_schema(spark, requests_path, "target_users").selectExpr(
        "user_id AS owner"
    )
    users_to_erase = materialize(requests.distinct(), "requesters")
    target_dir = f"{output_dir}/erased"

    def verify_erased(df: DataFrame, user_id_expr: str, table_name: str) -> None:
        if not semi_join(
            df.selectExpr(f"{user_id_expr} AS owner"), users_to_erase
        ).isEmpty():
            raise RuntimeError(
                f"The new table {table_name} still holds a row of an erased user"
            )

    def erase_from_table(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name).withColumn(
            "owner", F.expr(USER_ID_COLUMNS[table_name])
        )
        anti_join(df, users_to_erase).drop("owner").write.parquet(
            table_path(staging_dir, table_name)
        )
        retained_df = read_table(spark, staging_dir, table_name)
        verify_erased(retained_df, USER_ID_COLUMNS[table_name], table_name)
        erased_counts = semi_join(df, users_to_erase).groupBy("owner").count()
        return users_to_erase.join(erased_counts, "owner", "left").selectExpr(
            "owner AS user_id",
            f"'{table_name}' AS table_name",
            "zeroifnull(count) AS n_erased",
            f"{retained_df.count()}L AS n_kept",
        )

    with publishing(spark, target_dir) as staging_dir:
        audit_records = reduce(
            DataFrame.union, run_concurrently(spark, erase_from_table, USER_ID_COLUMNS)
        )
        retained_ratings = read_table(spark, staging_dir, "ratings").filter(
            is_valid_rating()
        )
        verify_erased(
            BaselineModel.fit(retained_ratings, staging_dir).users,
            "user_id",
            "user_means",
        )
        audit_records.write.parquet(table_path(staging_dir, "receipts"))
    return spark.read.parquet(table_path(target_dir, "receipts"))
