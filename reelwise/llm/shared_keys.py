"""Count keys across the corpus and find which of each document's keys are duplicated.

There are about as many keys as words, so they are shuffled in packed batches (parcels), and the
texts are never shuffled. Each task processes its documents in *blocks*:

1. A block pre-aggregates its keys and sends one count request per distinct key to that key's
   bucket. Even a hot key found in a third of all documents adds only one entry per block.
2. A bucket sums the counts per key and responds only for keys that occur at least twice.
3. The responses are regrouped by block id, together with the block's *home* (metadata) entry. That
   entry carries the per-document metadata and the entries of keys repeated within the block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelwise.llm import tasks
from reelwise.llm.arrays import (
    lengths_to_offsets,
    is_singleton_run,
    is_run_start,
    find_runs,
)
from reelwise.llm.parcels import PARCELS, Load, Route, block_id, assign_buckets
from reelwise.llm.planes import pack_records, unpack_records

# A block's metadata entry has a count of 0 and stores its payload size in bytes in the row field.
ENTRY_FIELDS = [("key", "<u8"), ("block", "<u8"), ("row", "<u4"), ("count", "<u4")]
ENTRIES_PER_BLOCK = 1_000_000
ENTRIES_PER_BUCKET = 1_000_000

_MAX_COUNT = _HELD_AT_HOME = 2**32 - 1
_ENTRIES_PER_NOTE = 4
# There are about as many blocks as key buckets, and few blocks should share a response bucket.
_HOMES_PER_BUCKET = 8


@dataclass(frozen=True)
class KeyCountSpec:
    """Defines how to extract keys from documents and how to process their counts.

    ``extract(batch)`` returns a record batch with one metadata row per document, and an array of
    ``entry`` records: a uniformly distributed ``key``, its document's ``row``, and any extra
    fields. ``finish(notes, entries)`` receives a block's metadata and entries and returns the
    columns of ``schema``. Keys that occur only once are omitted from its entries, and the rest
    carry their corpus-wide ``count``.
    """

    entry: np.dtype
    keys_per_byte: float
    extract: Callable[[pa.RecordBatch], tuple[pa.RecordBatch, np.ndarray]]
    finish: Callable[[pa.Table, np.ndarray], dict]
    schema: pa.Schema

    def over(self, docs: DataFrame) -> DataFrame:
        """Count keys in documents with a row key and ``text``; return the output of ``finish``."""
        n_bytes = docs.selectExpr("sum(octet_length(text))").first()[0] or 0
        n_keys = n_bytes * self.keys_per_byte
        n_buckets = tasks.bucket_count(docs.sparkSession, n_keys, ENTRIES_PER_BUCKET)
        n_block_buckets = _HOMES_PER_BUCKET * n_buckets
        key_route = self._route("key", n_buckets)
        block_route = self._route("block", n_block_buckets)
        # A retried task must build the same blocks regardless of its input row order.
        ordered = docs.sortWithinPartitions(*tasks.ROW_KEY)
        requests = tasks.map_batches(ordered, partial(self._ask, key_route), PARCELS)
        responses = key_route.receive(
            requests, partial(_send_count_response, block_route), PARCELS
        )
        return block_route.receive(responses, self._bring_home, self.schema)

    def _route(self, field: str, n_buckets: int) -> Route:
        return Route.to(
            n_buckets,
            self.entry,
            buckets=lambda entries: assign_buckets(entries[field], n_buckets),
            lengths=lambda entries: entries["row"].astype(np.int64)
            * (entries["count"] == 0),
        )

    def _ask(
        self, route: Route, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = map(self.extract, tasks.iter_slices(batches, tasks.SLICE_BYTES))
        for block_index, slices in enumerate(
            tasks.gathered(parts, _weight, ENTRIES_PER_BLOCK)
        ):
            block = block_id(block_index)
            packed = route.send(
                _build_count_requests(block, *_build_sorted_block(slices)), block
            )
            yield pa.record_batch(packed, schema=PARCELS)

    def _bring_home(self, load: Load, bucket: int) -> dict:
        results = []
        is_metadata = load.records["count"] == 0
        for block_entry, offset in zip(
            load.records[is_metadata], load.offsets[is_metadata]
        ):
            reader = pa.BufferReader(
                load.data[offset : offset + block_entry["row"]].tobytes()
            )
            doc_metadata = pa.ipc.open_stream(reader).read_all()
            duplicates = unpack_records([reader.read()], self.entry)
            responses = load.records[
                ~is_metadata & (load.records["block"] == block_entry["block"])
            ]
            is_total = responses["row"] == _HELD_AT_HOME
            totals = responses[is_total]
            totals = totals.take(np.argsort(totals["key"]))
            duplicates["count"] = totals["count"][
                np.searchsorted(totals["key"], duplicates["key"])
            ]
            columns = self.finish(
                doc_metadata, np.concatenate([responses[~is_total], duplicates])
            )
            results.append(pa.table(columns, schema=self.schema))
        return dict(zip(self.schema.names, pa.concat_tables(results).columns))


def _weight(part: tuple[pa.RecordBatch, np.ndarray]) -> int:
    doc_metadata, entries = part
    return _ENTRIES_PER_NOTE * len(doc_metadata) + len(entries)


def _build_sorted_block(
    parts: list[tuple[pa.RecordBatch, np.ndarray]],
) -> tuple[pa.Table, np.ndarray]:
    """Merge slices into metadata and key-sorted entries, renumbering rows. Clears ``parts``."""
    batches = [batch for batch, _ in parts]
    for (_, part), row_offset in zip(
        parts, lengths_to_offsets(list(map(len, batches))).tolist()
    ):
        part["row"] += row_offset
    entries = np.concatenate([part for _, part in parts])
    parts.clear()
    return pa.Table.from_batches(batches), entries.take(np.argsort(entries["key"]))


def _build_count_requests(
    block: int, doc_metadata: pa.Table, entries: np.ndarray
) -> Load:
    """Return the block's metadata entry, followed by one count request per distinct key."""
    is_first = is_run_start(entries["key"])
    is_duplicate = ~is_singleton_run(is_first)
    duplicates = entries[is_duplicate]
    records = np.zeros(is_first.sum() + 1, entries.dtype)
    block_entry = records[:1]
    requests = np.compress(is_first, entries, out=records[1:])
    requests["count"] = 1
    requests["count"][is_duplicate[is_first]] = find_runs(duplicates["key"])[1]
    requests["row"][is_duplicate[is_first]] = _HELD_AT_HOME
    payload = _serialize_table(doc_metadata) + pack_records(duplicates)
    records["block"], block_entry["key"], block_entry["row"] = (
        block,
        block,
        len(payload),
    )
    return Load(
        records, np.frombuffer(payload, np.uint8), np.broadcast_to(0, len(records))
    )


def _send_count_response(back: Route, load: Load, bucket: int) -> dict:
    entries = load.records
    order = np.argsort(entries["key"])
    run_starts, run_lengths = find_runs(entries["key"][order])
    counts = entries["count"][order]
    totals = np.minimum(np.add.reduceat(counts, run_starts, dtype=np.int64), _MAX_COUNT)
    entries["count"][order] = np.repeat(totals, run_lengths) * (counts > 0)
    return back.send(load.only(entries["count"] != 1), bucket)


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()
