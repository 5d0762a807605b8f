"""Read and write compressed token id files that support random access.

The file layout is ``planes, chunk index, document index, trailer``, all little-endian:

- The ids are split into fixed-size chunks. Each chunk is transposed into bit or byte planes, and
  each plane is one zstandard frame.
- The chunk index stores the offset of every frame and the end of the last, as 64-bit integers.
- The document index stores one ``DOCUMENT_DTYPE`` record per document, in id order.
- The ``TRAILER`` stores bits per plane, planes per chunk, ids per chunk, the id count, the document
  count and ``MAGIC``.
"""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm import arrays, tasks
from reelwise.llm.files import PendingFile, FileSet
from reelwise.llm.planes import BITS_PER_PLANE, from_planes, to_planes
from reelwise.llm.ranges import Ranges
from reelwise.llm.tokens import encoder_for
from reelwise.workspace import materialize

MAGIC = b"RWTOKEN1"
TRAILER = struct.Struct("<HHIQQ8s")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
MAX_DOCUMENTS_PER_FILE = 2**19

_TEXT_BYTES_PER_CALL = 4 * 2**20
_IDS_PER_BATCH = 2**20
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "file": pa.string(),
    }
)


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file settings: ``bit`` or ``byte`` planes, and the ids per chunk and per file.

    The writer closes a file after the document that brings it to at least ``ids_per_file`` ids.
    """

    planes: str = "byte"
    ids_per_chunk: int = 2**17
    ids_per_file: int = 2**29
    compression_level: int = 1

    def __post_init__(self) -> None:
        if self.planes not in BITS_PER_PLANE or self.ids_per_chunk < 1:
            raise ValueError(
                f"{self} needs bit or byte planes and at least one id per chunk"
            )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    layout: TokenFileLayout = TokenFileLayout(),
    n_ranges: int | None = None,
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows, write them in ascending id order, and return the manifest.

    Each document ends with ``end_id``, which is the only token for a null or empty text. Duplicate
    rows are all written. Rows with the same id are ordered by text hash, and rows with a null id
    come last. Empty input produces an empty manifest. ``tokenizer_file`` is read on the driver and
    defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    tokenizer_json = Path(path).read_text("utf-8")
    n_bits = max(encoder_for(tokenizer_json).largest_id, end_id, 1).bit_length()
    rows = tasks.with_row_key(docs).select(
        *tasks.ROW_KEY, "doc_id", tasks.sanitize_utf8()
    )
    sizes = rows.select(
        *tasks.ROW_KEY, F.expr("zeroifnull(octet_length(text)) AS n_bytes")
    )
    sorted_rows = Ranges.of(materialize(sizes, "text-sizes"), n_ranges).sort(rows)
    encode = partial(_encode, spark.sparkContext.broadcast(tokenizer_json))
    write_file = partial(_write_token_file, layout, n_bits, end_id)
    with tasks.releasing_shuffles(spark):
        return FileSet.at(spark, folder).write(
            sorted_rows, encode, write_file, ".tokens"
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids, file`` for each document in the committed files.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, and ``start`` is the
    total number of tokens in all earlier documents.
    """
    return FileSet.at(spark, folder).read(spark, _parse_file, _DOCUMENTS_SCHEMA)


class TokenFile:
    """Random-access reader for a token file. ``documents`` is its document index."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        end = file.size() - TRAILER.size
        *shape, self.n_ids, n_documents, magic = TRAILER.unpack(
            file.read_at(TRAILER.size, end)
        )
        if magic != MAGIC:
            raise ValueError("This is not a token file")
        self._bits_per_plane, self._n_planes, self._ids_per_chunk = shape
        n_offsets = -(-self.n_ids // self._ids_per_chunk) * self._n_planes + 1
        n_bytes = 8 * n_offsets + DOCUMENT_DTYPE.itemsize * n_documents
        index_data = file.read_at(n_bytes, end - n_bytes)
        self._offsets = np.frombuffer(index_data, "<u8", n_offsets).tolist()
        self.documents = np.frombuffer(
            index_data, DOCUMENT_DTYPE, n_documents, 8 * n_offsets
        )
        self._last_chunk = (None, None)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, decompressing only the chunks needed."""
        if not 0 <= start < stop <= self.n_ids:
            raise IndexError(f"{start} to {stop} is no range within {self.n_ids} ids")
        size = self._ids_per_chunk
        chunks = [
            self._chunk(index) for index in range(start // size, (stop - 1) // size + 1)
        ]
        return np.concatenate(chunks)[start % size :][: stop - start]

    def _chunk(self, index: int) -> np.ndarray:
        if self._last_chunk[0] != index:
            offsets = self._offsets[
                index * self._n_planes : (index + 1) * self._n_planes + 1
            ]
            frames = (
                self._file.read_at(end - pos, pos)
                for pos, end in zip(offsets, offsets[1:])
            )
            planes = list(map(self._decompressor.decompress, frames))
            n_ids = min(self._ids_per_chunk, self.n_ids - index * self._ids_per_chunk)
            self._last_chunk = index, from_planes(planes, self._bits_per_plane, n_ids)
        return self._last_chunk[1]


def _encode(
    definition: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int | None, np.ndarray]]:
    encoder = encoder_for(definition.value)
    for batch in tasks.iter_slices(batches, _TEXT_BYTES_PER_CALL):
        yield from zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))


def _write_token_file(
    layout: TokenFileLayout,
    n_bits: int,
    end_id: int,
    draft: PendingFile,
    documents: Iterator,
) -> int:
    bits_per_plane = BITS_PER_PLANE[layout.planes]
    chunk_size = layout.ids_per_chunk
    n_planes = -(-n_bits // bits_per_plane)
    compressor = zstandard.ZstdCompressor(layout.compression_level, write_checksum=True)
    end_token = np.array([end_id], "<u4")
    offsets = [0]

    def write_chunks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), chunk_size):
            for plane in to_planes(
                ids[start : start + chunk_size], bits_per_plane, n_planes
            ):
                draft.write(compressor.compress(plane))
                offsets.append(draft.n_bytes)

    doc_index, buffer, n_ids, n_written = [], [], 0, 0
    for doc_id, ids in documents:
        doc_index.append((doc_id or 0, doc_id is not None, len(ids) + 1))
        buffer += [ids, end_token]
        n_ids += len(ids) + 1
        if n_to_flush := (n_ids - n_written) // chunk_size * chunk_size:
            full_chunks, remainder = np.split(np.concatenate(buffer), [n_to_flush])
            write_chunks(full_chunks)
            buffer = [remainder]
            n_written = n_written + n_to_flush
        if n_ids >= layout.ids_per_file or len(doc_index) == MAX_DOCUMENTS_PER_FILE:
            break
    write_chunks(np.concatenate(buffer))
    draft.write(
        np.array(offsets, "<u8").tobytes()
        + np.array(doc_index, DOCUMENT_DTYPE).tobytes()
    )
    draft.write(
        TRAILER.pack(bits_per_plane, n_planes, chunk_size, n_ids, len(doc_index), MAGIC)
    )
    return n_ids


def _parse_file(file: pa.NativeFile, listing: dict) -> Iterator[pa.RecordBatch]:
    reader = TokenFile(file)
    lengths = reader.documents["n_tokens"].astype(np.int64)
    offsets = arrays.lengths_to_offsets(lengths)
    for rows in arrays.cuts(lengths, _IDS_PER_BATCH):
        docs = reader.documents[rows]
        ids = reader.read(offsets[rows.start], offsets[rows.stop])
        columns = {
            "doc_id": pa.array(docs["doc_id"].copy(), mask=~docs["has_id"]),
            "start": listing["first_item"] + offsets[rows],
            "n_tokens": lengths[rows],
            "ids": arrays.to_binary_array(
                ids.view(np.uint8), ids.itemsize * lengths[rows]
            ),
            "file": pa.repeat(listing["file"], len(docs)),
        }
        yield pa.record_batch(columns, schema=_DOCUMENTS_SCHEMA)
