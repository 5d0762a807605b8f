"""Streaming jobs that ingest ratings and maintain their current state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.operators import versions
from reelwise.operators.statistics import by_subject
from reelwise.sources.rating_files import parse_rating_lines
from reelwise.sources.tables import SCHEMAS
from reelwise.streaming.base import StreamJob, add_to_totals, deduplicate_events


class RatingFileLoader(StreamJob):
    """Loads incoming lines into ``ratings`` or ``quarantine`` and tracks per-file load metrics."""

    source = "rating_lines"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ratings = self.table(
            "ratings",
            "line_id bigint, file_id bigint, folder string,"
            " user_id bigint, movie_id bigint, rating double",
        )
        self.quarantine = self.table(
            "quarantine", f"{SCHEMAS['rating_lines']}, status string"
        )
        self.tallies = self.table(
            "tallies",
            "file_id bigint, folder string, n_loaded bigint, n_rejected bigint, stars double",
            "file_id",
            "folder",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_rating_lines(stream)

    def store(self, batch: DataFrame, label: str) -> None:
        self.ratings.add(batch.filter("status = 'ok'"), label)
        self.quarantine.add(batch.filter("status <> 'ok'"), label)
        deltas = batch.selectExpr(
            "file_id",
            "folder",
            "int(status = 'ok') AS n_loaded",
            "int(status <> 'ok') AS n_rejected",
            "rating AS stars",
        )
        add_to_totals(self.tallies, deltas, label)

    def result(self) -> DataFrame:
        return self.tallies.read().selectExpr(
            "* EXCEPT (stars)", "try_divide(stars, n_loaded) AS mean_rating"
        )


class CurrentRatings(StreamJob):
    """Upserts the latest rating or withdrawal for each user and movie into ``current``.

    Events may arrive arbitrarily late.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{versions.VERSION_SCHEMA}, n_events bigint"
        self.current = self.table("current", schema, *versions.RATING_KEY)

    def transform(self, stream: DataFrame) -> DataFrame:
        rating_versions = versions.events_to_versions(deduplicate_events(stream))
        return versions.get_latest_versions(rating_versions, n_events=F.count("*"))

    def store(self, batch: DataFrame, label: str) -> None:
        self.current.add(batch, label)

    def result(self) -> DataFrame:
        return self.current.read()


class RunningMeans(StreamJob):
    """Maintains the count and sum of current ratings per user and per movie in ``means``.

    Each update adds a rating's latest version and retracts the previous one. Sums use decimals to
    avoid accumulating floating-point error. Duplicate events don't change the latest version.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.current = self.table(
            "current", versions.VERSION_SCHEMA, *versions.RATING_KEY
        )
        self.means = self.table(
            "means",
            "subject string, subject_id bigint, n_ratings bigint, stars decimal(38, 16)",
            "subject",
            "subject_id",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return versions.get_latest_versions(versions.events_to_versions(stream))

    def store(self, batch: DataFrame, label: str) -> None:
        prev = self.current.rows_of(batch.select(*versions.RATING_KEY))
        changes = batch.selectExpr("*", "1 AS sign").unionByName(
            prev.selectExpr("*", "-1 AS sign")
        )
        deltas = by_subject(changes.filter("NOT withdrawn")).selectExpr(
            "subject",
            "subject_id",
            "sign AS n_ratings",
            "CAST(sign * rating AS decimal(38, 16)) AS stars",
        )
        # Update the means first, since a replayed batch must still find the previous versions.
        add_to_totals(self.means, deltas, label)
        self.current.add(batch, label)

    def result(self) -> DataFrame:
        totals = self.means.read().filter("n_ratings > 0")
        return totals.selectExpr(
            "* EXCEPT (stars)", "double(stars) / n_ratings AS mean_rating"
        )
