"""Streaming reads and writes of binary files, with a manifest-based commit protocol.

Each task writes to a temporary file, then renames it to include a digest of its content. Retries
are idempotent, and runs over different data produce different file names. The manifest is written
last, and readers open only the files it lists, so they always see the output of one complete run,
even after failures or interruptions.
"""

import hashlib
import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.llm import tasks
from reelwise.sizing import get_shuffle_partitions
from reelwise.sources import storage
from reelwise.sources.sinks import write_output

BUFFER_BYTES = 2**20

_LISTING = pa.schema(
    {
        "file": pa.string(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "n_items": pa.int64(),
    }
)


class PendingFile:
    """An uncommitted output file that tracks its size and digest as it is written."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self.digest = hashlib.sha256()
        self.n_bytes = 0

    def write(self, content: bytes) -> None:
        """Append ``content``."""
        self._stream.write(content)
        self.digest.update(content)
        self.n_bytes += len(content)


@dataclass(frozen=True)
class FileSet:
    """A folder on storage shared by all executors. Tasks access it through pyarrow."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "FileSet":
        """Return the file set for ``folder``, resolving the path as Spark does."""
        return cls(storage.qualify_path(spark, folder))

    def write(
        self,
        partitioned_df: DataFrame,
        records: Callable,
        write_records: Callable,
        suffix: str,
    ) -> DataFrame:
        """Write each partition, which is one sorted ``range``, and return the committed manifest.

        ``records(batches)`` converts rows to records. ``write_records(pending_file, records)``
        consumes one file's worth of records and returns the number of items written. The manifest
        has ``file, n_bytes, sha256, n_items, number, first_item``. The last two are global indices
        across all files.
        """

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for first_batch in filter(len, batches):
                stem = f"part-{first_batch['range'][0].as_py():07d}"
                record_iter = iter(records(itertools.chain([first_batch], batches)))
                for file_index, first_record in enumerate(record_iter):
                    remaining_records = itertools.chain([first_record], record_iter)
                    entry = self._commit(
                        f"{stem}-{file_index:06d}",
                        suffix,
                        write_records,
                        remaining_records,
                    )
                    yield pa.RecordBatch.from_pylist([entry], _LISTING)

        manifest = tasks.map_batches(partitioned_df, write_partition, _LISTING)
        index_columns = {
            "number": _sum_before(F.lit(1)),
            "first_item": _sum_before(F.col("n_items")),
        }
        return write_output(manifest.withColumns(index_columns), f"{self.uri}/manifest")

    def read(
        self, spark: SparkSession, parse: Callable, schema: pa.Schema
    ) -> DataFrame:
        """Read all committed files, calling ``parse(file, manifest_entry)`` to produce batches."""

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in itertools.chain.from_iterable(
                batch.to_pylist() for batch in batches
            ):
                with self.open(entry["file"]) as file:
                    if file.size() != entry["n_bytes"]:
                        raise ValueError(
                            f"{entry['file']} doesn't have its manifest's size"
                        )
                    yield from parse(file, entry)

        manifest = spark.read.parquet(f"{self.uri}/manifest")
        n_tasks = max(min(manifest.count(), get_shuffle_partitions(spark)), 1)
        partitioned_manifest = manifest.repartitionById(
            n_tasks, F.col("number").cast("int")
        )
        return tasks.map_batches(partitioned_manifest, read_files, schema)

    def open(self, name: str) -> pa.NativeFile:
        """Open the named file for random-access reads."""
        file_system, folder = self._resolved()
        return file_system.open_input_file(f"{folder}/{name}")

    def _commit(
        self, stem: str, suffix: str, write_records: Callable, records: Iterable
    ) -> dict:
        file_system, folder = self._resolved()
        file_system.create_dir(folder)
        temp_path = f"{folder}/.{stem}-{uuid.uuid4().hex}.open"
        with file_system.open_output_stream(temp_path, None, BUFFER_BYTES) as stream:
            pending_file = PendingFile(stream)
            n_items = write_records(pending_file, records)
        digest = pending_file.digest.hexdigest()
        name = f"{stem}-{digest[:16]}{suffix}"
        if file_system.get_file_info(f"{folder}/{name}").size == pending_file.n_bytes:
            file_system.delete_file(temp_path)
        else:
            file_system.move(temp_path, f"{folder}/{name}")
        return {
            "file": name,
            "n_bytes": pending_file.n_bytes,
            "sha256": digest,
            "n_items": n_items,
        }

    def _resolved(self) -> tuple[fs.FileSystem, str]:
        scheme, _, path = self.uri.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), path
        return fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
        )


def _sum_before(value: Column) -> Column:
    """Sum ``value`` over preceding files by name. The window has a row per file, not per record."""
    preceding_window = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return F.zeroifnull(F.sum(value).over(preceding_window))
