"""Recurring jobs that refresh stored models and recommendations.

Each stage labels its table with the ids of the batches it has processed. After an interruption,
the next run resumes with only the outstanding work.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.scale import SIMILARITY_DECIMALS, round_half_away_from_zero
from reelwise.jobs import loading
from reelwise.jobs.intake import Intake
from reelwise.models.baseline import BaselineModel
from reelwise.models.neighbours import SERVING_K, NeighbourModel
from reelwise.operators.deviations import Tastes
from reelwise.operators.joins import semi_join, bitmap_prefilter
from reelwise.operators.shortlists import RECOMMENDATIONS_SCHEMA
from reelwise.sizing import estimate_sort_tasks
from reelwise.sources.storage import compute_fingerprint
from reelwise.sources.tables import read_with_schema
from reelwise.sources.versioned import VersionedTable
from reelwise.workspace import materialize


def _get_pending_deliveries(
    ratings_table: VersionedTable, model_table: VersionedTable
) -> list[str]:
    """Return the ids of rating batches not yet applied to the model, oldest first."""
    applied_ids = {loading.STORED_SOURCE, *model_table.labels()}
    return [
        batch_id for batch_id in ratings_table.labels() if batch_id not in applied_ids
    ]


def _get_delivery_changes(
    ratings_table: VersionedTable, batch_id: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the users affected by a batch, and all their ratings before and after it."""
    changed_users = ratings_table.keys_changed_by(batch_id).select("user_id")
    old_ratings = ratings_table.read(before=batch_id)
    new_ratings = ratings_table.read(after=batch_id)
    return (
        changed_users,
        semi_join(old_ratings, changed_users),
        semi_join(new_ratings, changed_users),
    )


def refresh_baseline_model(
    spark: SparkSession,
    stored_path: str,
    personal_path: str,
    output_dir: str,
    intake: Intake = Intake(),
) -> DataFrame:
    """Upsert new personal ratings into the baseline model, fitting it first if it doesn't exist.

    Returns ``movie_id, n_added, old_deviation, new_deviation`` for every movie, comparing its
    state before and after the latest batch.
    """
    loading.add_personal_ratings(spark, stored_path, personal_path, output_dir, intake)
    ratings_table = loading.rating_set(spark, stored_path, output_dir)
    _, deviations_table = BaselineModel.tables(spark, output_dir)
    if not deviations_table.labels():
        BaselineModel.fit(ratings_table.written_as(loading.STORED_SOURCE), output_dir)
    for batch_id in _get_pending_deliveries(ratings_table, deviations_table):
        _, old_ratings, new_ratings = _get_delivery_changes(ratings_table, batch_id)
        BaselineModel.take_in(output_dir, old_ratings, new_ratings, batch_id)

    old_deviations = deviations_table.read(
        before=ratings_table.last_label()
    ).selectExpr(
        "movie_id", "movie_ratings AS old_ratings", "movie_deviation AS old_deviation"
    )
    joined = deviations_table.read().join(old_deviations, "movie_id", "left")
    return joined.select(
        "movie_id",
        F.expr("movie_ratings - zeroifnull(old_ratings) AS n_added"),
        round_half_away_from_zero("old_deviation", SIMILARITY_DECIMALS).alias(
            "old_deviation"
        ),
        round_half_away_from_zero("movie_deviation", SIMILARITY_DECIMALS).alias(
            "new_deviation"
        ),
    )


def refresh_neighbours(
    spark: SparkSession,
    stored_path: str,
    personal_path: str,
    output_dir: str,
    intake: Intake = Intake(),
) -> DataFrame:
    """Merge new personal ratings into the neighbour model, fitting it first if it doesn't exist.

    Returns ``user_id, neighbour_id, change, sim`` for every neighbour 'added' or 'dropped' by the
    latest batch.
    """
    loading.add_personal_ratings(spark, stored_path, personal_path, output_dir, intake)
    ratings_table = loading.rating_set(spark, stored_path, output_dir)
    _, neighbours_table = NeighbourModel.tables(spark, output_dir)
    seating = None
    if not neighbours_table.labels():
        user_profiles = Tastes.fit(ratings_table.written_as(loading.STORED_SOURCE))
        NeighbourModel.fit(user_profiles, SERVING_K, folder=output_dir)
        seating = user_profiles.seating
    for batch_id in _get_pending_deliveries(ratings_table, neighbours_table):
        changed_users, _, new_ratings = _get_delivery_changes(ratings_table, batch_id)
        NeighbourModel.take_in(
            output_dir, changed_users, new_ratings, batch_id, seating
        )

    latest_batch_id = ratings_table.last_label()
    new_neighbours = neighbours_table.written_as(latest_batch_id)
    changed_keys = materialize(neighbours_table.keys_changed_by(latest_batch_id), "ids")
    old_neighbours = bitmap_prefilter(
        neighbours_table.read(before=latest_batch_id), changed_keys, "user_id"
    )
    return (
        new_neighbours.withColumn("change", F.lit("added"))
        .unionByName(old_neighbours.withColumn("change", F.lit("dropped")))
        .repartition(estimate_sort_tasks(new_neighbours), "user_id")
        .groupBy("user_id", "neighbour_id")
        .agg(
            F.count("*").alias("n"),
            F.max("change").alias("change"),
            F.max("sim").alias("sim"),
        )
        .filter("n = 1")
        .drop("n")
        .join(changed_keys, "user_id", "left_semi")
    )


def refresh_recommendations(
    spark: SparkSession,
    stored_path: str,
    events_path: str,
    movies_path: str,
    output_dir: str,
) -> DataFrame:
    """Merge the change feed, retrain the baseline and publish popularity-adjusted recommendations.

    Maintains the ``current_ratings``, ``user_means``, ``movie_deviations`` (with per-movie rating
    counts) and ``recommendations`` tables in ``output_dir``. Returns all users' recommendations.
    """
    active_ratings = loading.merge_rating_events(
        spark, stored_path, events_path, output_dir
    )
    latest_batch_id = loading.current_ratings_table(spark, output_dir).last_label()
    version_label = f"{latest_batch_id}.{compute_fingerprint(spark, movies_path)}"
    recs_table = VersionedTable(
        spark, f"{output_dir}/recommendations", RECOMMENDATIONS_SCHEMA
    )
    if recs_table.last_label() == version_label:
        return recs_table.read()

    ratings = materialize(
        active_ratings.select("user_id", "movie_id", "rating"), "current-ratings"
    )
    _, deviations_table = BaselineModel.tables(spark, output_dir)
    if deviations_table.last_label() != latest_batch_id:
        BaselineModel.fit(ratings, output_dir, latest_batch_id)
    catalogue = read_with_schema(spark, movies_path, "movies")
    model = BaselineModel.load(spark, output_dir)
    recs_table.replace(
        model.recommend(catalogue, ratings, by_popularity=True), version_label
    )
    return recs_table.read()
