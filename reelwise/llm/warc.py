"""Write deterministic, sharded WARC archives and read them back."""

import io
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm import tasks
from reelwise.llm.files import BUFFER_BYTES, PendingFile, FileSet
from reelwise.llm.ranges import Ranges
from reelwise.llm.warc_records import (
    Capture,
    build_info_record,
    build_page_record,
    parse_pages,
)
from reelwise.operators.joins import lookup_join
from reelwise.workspace import materialize

GZIP_LEVEL = 4

_BYTES_PER_BATCH = 4 * 2**20
_BYTES_PER_HEADER = 512
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "stated_bytes": pa.int64(),
        "stated_sha1": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    max_file_bytes: int = 10**9,
    min_revisit_bytes: int = 1_000,
    n_ranges: int | None = None,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row, sorted by id, and return the manifest.

    The same rows and ``n_ranges`` produce identical file names and contents, regardless of input
    partitioning. Each record is a gzip member, and a file rolls over once it reaches
    ``max_file_bytes``. Payloads of at least ``min_revisit_bytes`` are deduplicated: the largest id
    is written as the response and smaller ids as revisits of it.

    Null html becomes an empty payload, and a null or empty url is written as ``about:invalid``.
    Duplicate rows each get a record, all of the same type. Rows with a null id sort last and are
    always responses. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    key = list(tasks.ROW_KEY)
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        tasks.sanitize_utf8("url"),
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("text"),
    ).selectExpr(
        f"coalesce(page_id, {tasks.MISSING_ID}) AS id",
        "xxhash64(text, url, url IS NULL, page_id IS NULL) AS text_key",
        "*",
        "unhex(sha1(text)) AS sha1",
    )
    metadata = materialize(
        rows.withColumn("n_bytes", F.length("text")).drop("text"), "page-heads"
    )
    # Each revisit marker sorts just before its page, so payloads are shuffled only once.
    markers = _find_revisits(
        metadata.filter(f"n_bytes >= {min_revisit_bytes} AND page_id IS NOT NULL")
    )
    combined = rows.unionByName(
        markers.select(*key, "original"), allowMissingColumns=True
    )
    sorted_rows = Ranges.of(metadata, n_ranges).sort(combined, "sha1")
    write_file = partial(_write_archive, max_file_bytes, date)
    with tasks.releasing_shuffles(spark):
        return FileSet.at(spark, folder).write(
            sorted_rows, _iter_captures, write_file, ".warc.gz"
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per page from the committed archives, failing on a digest mismatch.

    A revisit has a null ``payload``; ``refers_to`` and ``refers_to_record`` identify the original
    page and record. ``stated_bytes`` and ``stated_sha1`` are the full payload's length and digest
    as declared in the headers.
    """
    return FileSet.at(spark, folder).read(spark, _parse_archive, _RECORDS_SCHEMA)


def _find_revisits(metadata: DataFrame) -> DataFrame:
    """Return pages whose payload also appears under a larger id, the largest as ``original``."""
    by_digest = metadata.groupBy("sha1").agg(
        F.expr("max(struct(page_id, url)) AS original"),
        F.expr("min(page_id) AS least_id"),
    )
    originals = materialize(
        by_digest.filter("least_id < original.page_id"), "originals"
    )
    return lookup_join(metadata, originals, "sha1", how="inner").filter(
        "page_id < original.page_id"
    )


def _iter_captures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Capture, bytes, Capture | None]]:
    """Yield ``(page, payload, original)`` tuples, where ``original`` is set only for revisits."""
    current_key, original, occurrence = None, None, 0
    for batch in tasks.iter_slices(batches, _BYTES_PER_BATCH):
        for row in batch.to_pylist():
            if (key := (row["id"], row["text_key"])) != current_key:
                current_key, original, occurrence = key, None, 0
            if row["original"]:
                original = row["original"]
                continue
            page = Capture(row["page_id"], row["url"], row["sha1"], occurrence)
            yield page, row["text"], original and Capture(**original, sha1=page.sha1)
            occurrence += 1


def _write_archive(
    max_bytes: int, date: str, draft: PendingFile, captures: Iterator[tuple]
) -> int:
    def write_member(record: bytes) -> None:
        draft.write(zlib.compress(record, GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS))

    for n_pages, (page, payload, original) in enumerate(captures, start=1):
        if n_pages == 1:
            write_member(build_info_record(page, date))
        write_member(build_page_record(page, payload, original, date))
        if draft.n_bytes >= max_bytes:
            break
    return n_pages


def _parse_archive(file: pa.NativeFile, listing: dict) -> Iterator[pa.RecordBatch]:
    def estimate_size(page: dict) -> int:
        return len(page["payload"] or b"") + _BYTES_PER_HEADER

    stream = io.BufferedReader(pa.CompressedInputStream(file, "gzip"), BUFFER_BYTES)
    pages = (page | {"file": listing["file"]} for page in parse_pages(stream))
    for batch in tasks.gathered(pages, estimate_size, _BYTES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(batch, _RECORDS_SCHEMA)
