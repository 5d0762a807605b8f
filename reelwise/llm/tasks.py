"""Run Arrow functions over documents in Spark tasks, using size-bounded batches."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from reelwise.llm.arrays import cuts
from reelwise.sizing import get_shuffle_partitions
from reelwise.sources import storage
from reelwise.workspace import new_folder
from reelwise.workspace import releasing_shuffles as releasing_shuffles

SLICE_BYTES = 2**20
BATCH_BYTES = 4 * 2**20
MISSING_ID = 2**63 - 1
ROW_KEY = ("id", "text_key")
ROW_KEY_TYPES = {"id": pa.int64(), "text_key": pa.int64()}

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_ship_lock = threading.Lock()
_shipped_contexts = weakref.WeakSet()


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text``, the input ``row``, and the ``ROW_KEY`` used to join results back.

    The key is never null, and only rows with both the same id and the same text share one.
    """
    doc_id = F.col("doc_id").cast("bigint")
    text = F.col("text").cast("string")
    return docs.select(
        F.coalesce(doc_id, F.lit(MISSING_ID)).alias("id"),
        F.xxhash64(text, text.isNull(), doc_id.isNull()).alias("text_key"),
        doc_id.alias("doc_id"),
        text.alias("text"),
        F.struct("*").alias("row"),
    )


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 bytes in a text column with the Unicode replacement character."""
    return F.make_valid_utf8(F.col(column).cast("string")).alias(column)


def map_batches(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
    """Apply ``func`` to each partition's iterator of record batches."""
    _configure_session(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_slices(
    docs: DataFrame, func: Callable, schema: pa.Schema, n_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Map each slice of about ``n_bytes`` of ``text`` to output columns with ``func``."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches, n_bytes):
            yield pa.record_batch(func(batch), schema=schema)

    return map_batches(docs, process_slices, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable, schema: pa.Schema
) -> DataFrame:
    """Map each group's table to output columns with ``func``. The caller must bound group sizes."""
    _configure_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(func(group), schema=schema), from_arrow_schema(schema)
    )


def map_buckets(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
    """Run ``map_groups`` on the integer ``bucket``, distributing buckets to tasks round-robin."""
    partitioned = df.repartitionById(get_shuffle_partitions(df.sparkSession), "bucket")
    return map_groups(partitioned, ["bucket"], func, schema)


def bucket_count(spark: SparkSession, total: float, per_bucket: int) -> int:
    """Return a bucket count that holds ``total`` and divides evenly across shuffle partitions."""
    n_tasks = get_shuffle_partitions(spark)
    return n_tasks * (int(total) // (n_tasks * per_bucket) + 1)


def make_text_udf(
    spark: SparkSession, func_factory: Callable, return_type: pa.DataType
) -> Callable:
    """Create an Arrow UDF over texts. Each task calls ``func_factory()`` for its array function."""

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for column in columns:
            yield pa.concat_arrays(
                [func(column[chunk]) for chunk in _cuts(column, SLICE_BYTES)]
            )

    _configure_session(spark)
    return F.arrow_udf(apply, from_arrow_type(return_type))


def iter_slices(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``n_bytes`` of ``text`` each, never splitting a text."""
    for batch in batches:
        for chunk in _cuts(batch["text"], n_bytes):
            yield batch[chunk]


def gathered(items: Iterable, get_size: Callable, limit: int) -> Iterator[list]:
    """Batch items into lists, flushing each list once its total size reaches ``limit``."""
    buffer, total = [], 0
    for item in items:
        buffer.append(item)
        total += get_size(item)
        if total >= limit:
            yield buffer
            buffer, total = [], 0
    if buffer:
        yield buffer


def _configure_session(spark: SparkSession) -> None:
    """Ship the library and lower the 64 MB default batch size, as tasks hold several off-heap."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once, unless it was already loaded from an archive."""
    package = Path(__file__).resolve().parents[1]
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        folder = new_folder(spark, "library")
        storage.create_temp_folder(spark, folder)
        path = storage.qualify_path(spark, f"{folder}/{package.name}-sources.zip")
        storage.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def _cuts(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    return cuts(pc.binary_length(texts).fill_null(0).to_numpy(), n_bytes)
