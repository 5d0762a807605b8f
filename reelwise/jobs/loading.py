"""Jobs that ingest raw files and change feeds into typed tables and create train/test splits."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.folds import fold_number
from reelwise.functions.scale import is_valid_rating
from reelwise.jobs.intake import InputError, Intake
from reelwise.operators import versions
from reelwise.operators.deviations import deduplicate_by_max_rating
from reelwise.operators.joins import semi_join
from reelwise.operators.quality import reconcile_file_deliveries
from reelwise.sources.personal_files import extract_personal_ratings
from reelwise.sources.rating_files import (
    parse_rating_lines,
    read_rating_lines,
    write_rating_files,
)
from reelwise.sources.sinks import write_output
from reelwise.sources.storage import compute_fingerprint
from reelwise.sources.tables import SCHEMAS, read_with_schema
from reelwise.sources.versioned import VersionedTable
from reelwise.workspace import materialize

RATING_SET_SCHEMA = "user_id bigint, movie_id bigint, rating double, source string"
STORED_SOURCE = "stored"

_FILE_KEY = ("user_id", "source")


def _with_default_quarantine_dir(output_dir: str, intake: Intake) -> Intake:
    return replace(
        intake, quarantine_dir=intake.quarantine_dir or f"{output_dir}/quarantine"
    )


def load_rating_files(
    spark: SparkSession, ratings_path: str, output_dir: str, intake: Intake = Intake()
) -> DataFrame:
    """Write the well-formed lines to the ``ratings`` table, partitioned by source folder.

    Returns every line with its status. Reruns overwrite the table, so the load is idempotent.
    """
    parsed = parse_rating_lines(read_rating_lines(spark, ratings_path))
    lines = _with_default_quarantine_dir(output_dir, intake).admit(parsed, "ratings")
    valid_lines = lines.filter("status = 'ok'").drop("status")
    write_output(valid_lines, f"{output_dir}/ratings", partition_by=["folder"])
    return lines


def check_rating_files(
    spark: SparkSession, lines_path: str, manifest_path: str, strict: bool = False
) -> DataFrame:
    """Reconcile received lines against the manifest. In ``strict`` mode, fail on any mismatch."""
    report = reconcile_file_deliveries(
        read_with_schema(spark, lines_path, "rating_lines"),
        read_with_schema(spark, manifest_path, "rating_files"),
    )
    if strict:
        mismatch_counts = dict(
            report.filter("status <> 'ok'").groupBy("status").count().collect()
        )
        if mismatch_counts:
            raise InputError(
                f"Files that don't match the manifest, by status: {mismatch_counts}"
            )
    return report


def load_personal_files(
    spark: SparkSession, personal_path: str, output_dir: str, intake: Intake = Intake()
) -> DataFrame:
    """Write the rated and unrated lines to the ``personal`` table and return all lines."""
    lines = _with_default_quarantine_dir(output_dir, intake).personal(
        spark, personal_path
    )
    write_output(lines.filter("status <> 'malformed'"), f"{output_dir}/personal")
    return lines


def split_ratings(spark: SparkSession, stored_path: str, output_dir: str) -> DataFrame:
    """Write a deterministic 80/20 split as ``train`` and ``test`` rating files and read it back."""
    valid_ratings = read_with_schema(spark, stored_path, "ratings").filter(
        is_valid_rating()
    )
    ratings = materialize(deduplicate_by_max_rating(valid_ratings), "pairs")
    is_test = fold_number() == 0
    train, test = (
        write_rating_files(df, f"{output_dir}/{split}").withColumn(
            "folder", F.lit(split)
        )
        for split, df in (
            ("train", ratings.filter(~is_test)),
            ("test", ratings.filter(is_test)),
        )
    )
    return train.union(test)


def rating_set(
    spark: SparkSession, stored_path: str, output_dir: str
) -> VersionedTable:
    """Open ``rating_set``, seeding it with valid stored ratings. Personal ones are added later."""
    table = VersionedTable(
        spark, f"{output_dir}/rating_set", RATING_SET_SCHEMA, _FILE_KEY
    )
    if not table.labels():
        valid_ratings = read_with_schema(spark, stored_path, "ratings").filter(
            is_valid_rating()
        )
        table.replace(
            valid_ratings.withColumn("source", F.lit(STORED_SOURCE)), STORED_SOURCE
        )
    return table


def _find_changed_files(table: VersionedTable, personal_lines: DataFrame) -> DataFrame:
    """Return the keys of users whose incoming ratings differ from those in the rating set.

    A file with no well-formed lines is ignored, so that user's existing ratings are preserved.
    """
    file_keys = personal_lines.filter("status <> 'malformed'").selectExpr(
        "user_id", "'personal' AS source"
    )
    existing = table.rows_of(file_keys).selectExpr(
        "user_id", "movie_id", "rating", "-1 AS change"
    )
    return (
        extract_personal_ratings(personal_lines)
        .withColumn("change", F.lit(1))
        .union(existing)
        .groupBy("user_id", "movie_id", "rating")
        .agg(F.sum("change").alias("change"))
        .filter("change <> 0")
        .selectExpr("user_id", "'personal' AS source")
        .distinct()
    )


def add_personal_ratings(
    spark: SparkSession,
    stored_path: str,
    personal_path: str,
    output_dir: str,
    intake: Intake = Intake(),
) -> DataFrame:
    """Upsert each user's personal file into the ``rating_set`` table and return its contents.

    Unchanged files are skipped. A changed file replaces that user's previous personal ratings.
    """
    table = rating_set(spark, stored_path, output_dir)
    personal_lines = _with_default_quarantine_dir(output_dir, intake).personal(
        spark, personal_path
    )
    changed_keys = materialize(
        _find_changed_files(table, personal_lines), "changed-files"
    )
    ratings = extract_personal_ratings(personal_lines).withColumn(
        "source", F.lit("personal")
    )
    table.add(
        semi_join(ratings, changed_keys),
        compute_fingerprint(spark, personal_path),
        clearing=changed_keys,
    )
    return table.read()


def current_ratings_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Open ``current_ratings``, which holds the latest rating or tombstone per user and movie."""
    path = f"{output_dir}/current_ratings"
    return VersionedTable(spark, path, versions.VERSION_SCHEMA, versions.RATING_KEY)


def merge_rating_events(
    spark: SparkSession, stored_path: str, events_path: str, output_dir: str
) -> DataFrame:
    """Merge a batch of events into ``current_ratings`` and return the active ratings.

    The table is seeded from the stored ratings, and only keys present in the batch are rewritten.
    Batches may overlap, be replayed or arrive out of order. Invalid events are quarantined.
    """
    table = current_ratings_table(spark, output_dir)
    if not table.labels():
        initial_versions = versions.ratings_to_versions(
            read_with_schema(spark, stored_path, "ratings")
        )
        table.replace(versions.get_latest_versions(initial_versions), STORED_SOURCE)

    events = read_with_schema(spark, events_path, "rating_events")
    batch_id = compute_fingerprint(spark, events_path)
    quarantine_table = VersionedTable(
        spark, f"{output_dir}/quarantine/events", SCHEMAS["rating_events"], ["event_id"]
    )
    quarantine_table.add(
        events.filter(~versions.is_usable_event()).distinct(), batch_id
    )
    incoming = versions.events_to_versions(events)
    existing = table.rows_of(incoming.select(*versions.RATING_KEY))
    table.add(versions.get_latest_versions(incoming.unionByName(existing)), batch_id)
    active_ratings = table.read().filter("NOT withdrawn")
    return active_ratings.select(*versions.RATING_KEY, "rating", "rated_at", "event_id")
