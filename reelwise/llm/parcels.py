"""Shuffle large numbers of small records as compressed batches, one row per batch.

A task holds a bounded block of records, so with millions of buckets each batch would contain only
a single record. A block is therefore split into at most ``MAX_FAN_OUT`` batches. With more buckets
than that, records are routed through a multi-stage shuffle: each intermediate bucket merges the
batches from many senders for one range of buckets and repartitions them into narrower ranges.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reelwise.llm import arrays, tasks
from reelwise.llm.planes import pack_records, unpack_records

MAX_FAN_OUT = 4_096
PARCELS = pa.schema({"bucket": pa.int32(), "records": pa.binary(), "data": pa.binary()})


class Load(NamedTuple):
    """Fixed-size records with the offsets of their variable-length payloads in ``data``."""

    records: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def only(self, selector: np.ndarray) -> "Load":
        """Select records by index array or boolean mask."""
        return Load(self.records[selector], self.data, self.offsets[selector])


def block_id(number: int) -> int:
    """Hash the task's partition id and the block number into a unique, uniformly distributed id."""
    block_key = np.array([TaskContext.get().partitionId() << 32 | number], np.uint64)
    return int(arrays.mix64(block_key)[0])


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map uniformly distributed 64-bit keys to bucket ids."""
    return (keys >> 32) * n_buckets >> 32


@dataclass(frozen=True)
class Route:
    """Shuffle plan for records of dtype ``kind``.

    ``buckets`` and ``lengths`` return each record's destination bucket and payload size in bytes.
    ``spans`` holds the width of a bucket range after each shuffle stage, and ends with 1.
    """

    kind: np.dtype
    buckets: Callable[[np.ndarray], np.ndarray]
    lengths: Callable[[np.ndarray], np.ndarray]
    spans: tuple[int, ...]

    @classmethod
    def to(
        cls, n_buckets: int, kind: np.dtype, buckets: Callable, lengths: Callable
    ) -> "Route":
        """Build the plan with the fewest shuffle stages, using the same fan-out at each stage."""
        n_shuffles = max(math.ceil(math.log(n_buckets, MAX_FAN_OUT)), 1)
        fan_out = math.ceil(n_buckets ** (1 / n_shuffles))
        return cls(
            kind,
            buckets,
            lengths,
            tuple(fan_out**n for n in reversed(range(n_shuffles))),
        )

    def send(self, block: Load, sender_id: int) -> dict:
        """Serialize a block to ``PARCELS`` columns. Sender ids should be uniformly distributed."""
        return self._split(block, sender_id, self.spans[0])

    def receive(
        self, batches: DataFrame, func: Callable, schema: pa.Schema
    ) -> DataFrame:
        """Shuffle the batches and apply ``func(block, bucket)`` to all records in each bucket."""
        for span in self.spans[1:]:
            repartition = partial(self._opened, partial(self._split, span=span))
            batches = tasks.map_buckets(batches, repartition, PARCELS)
        return tasks.map_buckets(batches, partial(self._opened, func), schema)

    def _split(self, block: Load, sender_id: int, span: int) -> dict:
        range_ids = self.buckets(block.records).astype(np.int32) // span
        order = np.argsort(range_ids, kind="stable")
        starts, counts = arrays.find_runs(range_ids[order])
        records, data = [], []
        for start, count in zip(starts, counts):
            indices = order[start : start + count]
            batch_records = block.records.take(indices)
            lengths = self.lengths(batch_records)
            non_empty = np.flatnonzero(lengths)
            payload = block.data[
                arrays.concat_ranges(
                    block.offsets[indices[non_empty]], lengths[non_empty]
                )
            ]
            records.append(pack_records(batch_records))
            data.append(
                zstandard.compress(payload.tobytes(), 1) if len(payload) else None
            )
        next_buckets = range_ids[order[starts]] * span + sender_id % span
        return {"bucket": next_buckets, "records": records, "data": data}

    def _opened(self, func: Callable, batches: pa.Table) -> dict:
        records = unpack_records(batches["records"].to_pylist(), self.kind)
        data = b"".join(
            map(zstandard.decompress, batches["data"].drop_null().to_pylist())
        )
        offsets = arrays.lengths_to_offsets(self.lengths(records))[:-1]
        block = Load(records, np.frombuffer(data, np.uint8), offsets)
        return func(block, batches["bucket"][0].as_py())
