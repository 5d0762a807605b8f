"""Base class and helpers for checkpointed streaming jobs with idempotent micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelwise.functions.scale import is_valid_rating
from reelwise.sources.versioned import VersionedTable
from reelwise.workspace import materialize, short_lived_tables


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under ``folder``.

    On restart, Spark replays the unfinished micro-batch with the same batch id, and each table
    skips a batch it has already committed. This gives exactly-once semantics.
    """

    source = "rating_events"
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""

    @abstractmethod
    def store(self, batch: DataFrame, label: str) -> None:
        """Update the job's tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all data processed so far."""

    def table(self, name: str, schema: str, *key: str) -> VersionedTable:
        """Return the versioned table ``name`` under the job's folder."""
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, key, in_order=True
        )

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job, with a trigger such as ``processingTime="1 minute"``."""
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materializing evaluates the batch once and commits its state even if every table skips it.
        with short_lived_tables(self.spark):
            self.store(materialize(batch, "micro-batch"), f"batch{batch_id}")


def filter_valid_rating_events(events: DataFrame) -> DataFrame:
    """Return valid rating events, excluding withdrawals. Duplicates are not removed."""
    return events.filter(is_valid_rating() & ~F.col("withdrawn"))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_id``.

    By default, ids stay in state indefinitely, so duplicates are caught however late they arrive.
    If the redelivery delay is bounded, set a watermark on the stream to let ids expire.
    """
    if _has_watermark(events):
        return events.dropDuplicatesWithinWatermark(["event_id"])
    return events.dropDuplicates(["event_id"])


def drop_late_events(events: DataFrame) -> DataFrame:
    """Drop the same late events as ``deduplicate_events``.

    Without a watermark this is a no-op, so duplicates may remain.
    """
    return deduplicate_events(events) if _has_watermark(events) else events


def state_expiry_time(events: DataFrame, epoch_seconds: Column) -> Column:
    """Build a ``closes_at`` column. State keys that include it are evicted after that time.

    Eviction requires a watermark on ``received_at``. Without one, state is kept indefinitely.
    """
    watermark_metadata = events.schema["received_at"].metadata
    return F.timestamp_seconds(epoch_seconds).alias(
        "closes_at", metadata=watermark_metadata
    )


def _has_watermark(events: DataFrame) -> bool:
    return any("spark.watermarkDelayMs" in field.metadata for field in events.schema)


def add_to_totals(table: VersionedTable, deltas: DataFrame, label: str) -> None:
    """Add ``deltas`` to the per-key running totals in ``table``."""
    current_totals = table.rows_of(deltas.select(*table.key))
    sums = [F.sum(name).alias(name) for name in deltas.columns if name not in table.key]
    table.add(current_totals.unionByName(deltas).groupBy(*table.key).agg(*sums), label)
