"""Exact substring deduplication using a depth-limited radix sort of the corpus's suffixes.

Suffixes are compared only up to the window length, so each group of equal suffixes is exactly one
repeated window. The sort is partitioned by *anchors* (minimizers): equal windows have the same
anchor, and adjacent windows usually share one and are shuffled as a single run of bytes.

1. Count the anchors. A suffix whose anchor occurs only once is unique and is not shuffled.
2. Partition the remaining runs into buckets by anchor, and sort each bucket.
3. A skewed (*crowded*) anchor would overload its bucket, so its runs are deduplicated in stages:
   first on the map side, then in buckets keyed by the run's full content, and finally in buckets
   keyed by individual windows. Each stage sorts only what the previous one left.
"""

from collections.abc import Callable, Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm import arrays, tasks
from reelwise.llm.parcels import PARCELS, Load, Route, block_id, assign_buckets
from reelwise.llm.radix import find_anchored_runs, has_earlier_copy
from reelwise.llm.shared_keys import ENTRY_FIELDS, KeyCountSpec
from reelwise.llm.words import Texts
from reelwise.workspace import materialize, materialize_with_metrics

WINDOWS_PER_SORT = 2**20
RUNS_PER_BLOCK = 400_000
CROWDED_RUNS = 1_024

# Anchors are counted by their high bits. A collision only causes unnecessary sorting.
_COUNTED_BITS = 0xFFFF_FFFF_FFFF_0000
_ANCHOR = np.dtype([*ENTRY_FIELDS, ("start", "<u4"), ("n_windows", "u1")])

_PLAIN, _CROWDED, _KNOWN_COPY = range(3)
_RUN = np.dtype(
    {
        "names": ["id", "text_key", "start", "bucket", "n_windows", "state"],
        "formats": ["<i8", "<i8", "<u4", "<u4", "u1", "u1"],
    }
)

_NUMBERS = pa.list_(pa.int64())
_PLACE = {**tasks.ROW_KEY_TYPES, "start": pa.int64(), "n_windows": pa.int64()}
_SUSPECTS = pa.schema(
    {**tasks.ROW_KEY_TYPES, "starts": _NUMBERS, "widths": _NUMBERS, "states": _NUMBERS}
)
_STRETCHES = pa.schema({**_PLACE, "state": pa.int64(), "text": pa.binary()})
_CLEANED = pa.schema(
    {"doc_id": pa.int64(), "kept": pa.binary(), "starts": _NUMBERS, "ends": _NUMBERS}
)


def remove_repeated_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return ``doc_id, kept, removed`` for each ``doc_id, text`` row.

    A UTF-8 byte is removed if it lies in a ``window``-byte substring that also occurs in a document
    with a smaller id. ``kept`` holds the remaining bytes, which may end mid-character, and
    ``removed`` holds the maximal removed spans as ``start, end``. Repeats within one document or
    between rows with the same id are preserved, so duplicate rows get identical results. Rows with
    a null id sort last. Nothing is removed from null, empty or short texts.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one byte, not {window}")
    rows = tasks.with_row_key(docs).drop("row")
    key_cols = list(tasks.ROW_KEY)
    with tasks.releasing_shuffles(docs.sparkSession):
        duplicates = _find_duplicate_windows(rows.drop("doc_id"), window)
    spans = (
        duplicates.repartition(*key_cols)
        .groupBy(*key_cols)
        .agg(F.expr("collect_list(shiftleft(start, 32) | n_windows) AS copies"))
    )
    with_spans = rows.join(spans, key_cols, "left").select("doc_id", "text", "copies")
    cleaned = tasks.map_slices(with_spans, partial(_remove_spans, window), _CLEANED)
    removed = F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end"))
    return cleaned.select("doc_id", "kept", removed.alias("removed"))


def _find_duplicate_windows(rows: DataFrame, window: int) -> DataFrame:
    """Return the row key, ``start`` and ``n_windows`` of runs that repeat an earlier document."""
    anchor = max(2 * window // 3 - 1, 1)
    key_cols = list(tasks.ROW_KEY)
    count_spec = KeyCountSpec(
        entry=_ANCHOR,
        keys_per_byte=_runs_per_byte(window, anchor),
        extract=partial(_extract_anchors, window, anchor),
        finish=partial(_find_candidate_spans, CROWDED_RUNS),
        schema=_SUSPECTS,
    )
    candidates, metrics = materialize_with_metrics(
        count_spec.over(rows).filter("array_size(starts) > 0").dropDuplicates(key_cols),
        "suspect-stretches",
        n="sum(aggregate(widths, 0L, (total, width) -> total + width))",
    )
    anchor_sort = _SuffixSort(rows.sparkSession, window, anchor, metrics["n"])
    classified, metrics = materialize_with_metrics(
        anchor_sort.of_suspects(rows.join(candidates, key_cols)),
        "sorted-stretches",
        n=f"sum(IF(state = {_CROWDED}, n_windows, 0))",
    )
    duplicates = classified.filter(f"state = {_KNOWN_COPY}")
    if metrics["n"]:
        pending = classified.filter(f"state = {_CROWDED}").withColumn(
            "state", F.lit(_PLAIN)
        )
        window_sort = _SuffixSort(rows.sparkSession, window, window, metrics["n"])
        duplicates = duplicates.union(
            materialize(window_sort.of_stretches(pending), "sorted-windows")
        )
    return duplicates.select(*_PLACE)


def _runs_per_byte(window: int, anchor: int) -> float:
    """Return the minimizer density: how often a sliding window's minimum random hash changes."""
    return 2 / (window - anchor + 2)


def _extract_anchors(
    window: int, anchor: int, batch: pa.RecordBatch
) -> tuple[pa.RecordBatch, np.ndarray]:
    texts = Texts.of(batch["text"])
    rows, starts, widths, keys = find_anchored_runs(texts, window, anchor)
    entries = np.zeros(len(rows), _ANCHOR)
    entries["key"], entries["row"] = keys & _COUNTED_BITS, rows
    entries["start"], entries["n_windows"] = starts - texts.bounds[rows], widths
    return (
        pa.record_batch(
            {name: batch[name].to_numpy().copy() for name in tasks.ROW_KEY}
        ),
        entries,
    )


def _find_candidate_spans(
    crowded_runs: int, notes: pa.Table, entries: np.ndarray
) -> dict:
    """Return each document's spans of windows whose anchors occur more than once."""
    entries = entries.take(
        np.argsort(entries["row"].astype(np.int64) << 32 | entries["start"])
    )
    starts = entries["start"].astype(np.int64)
    widths = entries["n_windows"].astype(np.int64)
    states = np.where(entries["count"] > crowded_runs, _CROWDED, _PLAIN)
    # Gaps and islands: the number of skipped windows is constant across contiguous runs.
    first_runs, _ = arrays.find_runs(
        entries["row"], states, starts - arrays.lengths_to_offsets(widths)[:-1]
    )
    n_spans = np.bincount(entries["row"][first_runs], minlength=len(notes))
    return {
        **dict(zip(notes.column_names, notes.columns)),
        "starts": arrays.to_list_array(starts[first_runs], n_spans),
        "widths": arrays.to_list_array(np.add.reduceat(widths, first_runs), n_spans),
        "states": arrays.to_list_array(states[first_runs], n_spans),
    }


class _SuffixSort:
    """A shuffle-and-sort pass that outputs duplicate spans and unresolved skewed spans."""

    def __init__(
        self, spark: SparkSession, window: int, anchor: int, n_windows: int | None
    ):
        self.window, self.anchor = window, anchor
        self.n_buckets = tasks.bucket_count(spark, n_windows or 0, WINDOWS_PER_SORT)

    def of_suspects(self, docs: DataFrame) -> DataFrame:
        return self._sorted(docs, self._stretches)

    def of_stretches(self, spans: DataFrame) -> DataFrame:
        return self._sorted(spans, lambda batch: batch)

    def _sorted(self, rows: DataFrame, to_spans: Callable) -> DataFrame:
        route = Route.to(self.n_buckets, _RUN, itemgetter("bucket"), self._lengths)
        block_bytes = RUNS_PER_BLOCK // _runs_per_byte(self.window, self.anchor)

        def bucket_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            spans = map(to_spans, tasks.iter_slices(batches, tasks.SLICE_BYTES // 2))
            blocks = tasks.gathered(spans, lambda batch: batch.nbytes, block_bytes)
            for block_index, block in enumerate(blocks):
                packed = route.send(
                    self._runs(pa.concat_batches(block)), block_id(block_index)
                )
                yield pa.record_batch(packed, schema=PARCELS)

        return route.receive(
            tasks.map_batches(rows, bucket_runs, PARCELS), self._sort, _STRETCHES
        )

    def _stretches(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts.of(docs["text"])
        starts, n_spans = arrays.flatten_list_array(docs["starts"])
        rows = arrays.lengths_to_segment_ids(n_spans)
        widths = arrays.flatten_list_array(docs["widths"])[0]
        lengths = widths + self.window - 1
        data = texts.data[arrays.concat_ranges(texts.bounds[rows] + starts, lengths)]
        columns = {name: docs[name].take(rows) for name in tasks.ROW_KEY}
        columns |= {
            "start": starts,
            "n_windows": widths,
            "state": docs["states"].flatten(),
        }
        return pa.record_batch(
            columns | {"text": arrays.to_binary_array(data, lengths)}
        )

    def _runs(self, block: pa.RecordBatch) -> Load:
        """Assign a block's runs to buckets, after flagging local duplicates among skewed runs."""
        texts = Texts.of(block["text"])
        rows, offsets, widths, keys = find_anchored_runs(
            texts, self.window, self.anchor
        )
        runs = np.zeros(len(rows), _RUN)
        for name in (*tasks.ROW_KEY, "state"):
            runs[name] = block[name].to_numpy()[rows]
        runs["start"] = block["start"].to_numpy()[rows] + offsets - texts.bounds[rows]
        runs["n_windows"] = widths
        payload = Load(runs, texts.data, offsets)
        for chunk in _split_skewed_runs(runs):
            is_duplicate = self._is_copy(payload.only(chunk))
            n_duplicates = arrays.sum_segments(
                is_duplicate, arrays.lengths_to_offsets(widths[chunk])
            )
            keys[chunk] = arrays.hash_segments(
                texts.data, offsets[chunk], self._lengths(runs[chunk])
            )
            duplicates = chunk[n_duplicates == widths[chunk]]
            runs["state"][duplicates] = _KNOWN_COPY
            keys[duplicates] = arrays.mix64(
                (runs["id"] ^ runs["text_key"])[duplicates].astype(np.uint64)
            )
        runs["bucket"] = assign_buckets(keys, self.n_buckets)
        return payload

    def _sort(self, payload: Load, bucket: int) -> dict:
        duplicates, regular = (
            payload.only(payload.records["state"] == state)
            for state in (_KNOWN_COPY, _PLAIN)
        )
        all_windows = np.ones(duplicates.records["n_windows"].sum(), bool)
        results = [
            self._marked(duplicates, all_windows, _KNOWN_COPY),
            self._marked(regular, self._is_copy(regular), _KNOWN_COPY),
        ]
        for skewed in map(payload.only, _split_skewed_runs(payload.records)):
            is_duplicate = self._is_copy(skewed)
            results.append(self._marked(skewed, is_duplicate, _KNOWN_COPY))
            results.append(self._marked(skewed, ~is_duplicate, _CROWDED))
        return dict(zip(_STRETCHES.names, pa.concat_batches(results).columns))

    def _lengths(self, runs: np.ndarray) -> np.ndarray:
        """Return the number of text bytes shuffled with each run, or 0 for known duplicates."""
        lengths = runs["n_windows"].astype(np.int64) + self.window - 1
        return lengths * (runs["state"] != _KNOWN_COPY)

    def _is_copy(self, payload: Load) -> np.ndarray:
        widths = payload.records["n_windows"].astype(np.int64)
        ids = np.repeat(payload.records["id"], widths)
        return has_earlier_copy(
            payload.data,
            arrays.concat_ranges(payload.offsets, widths),
            ids,
            self.window,
        )

    def _marked(self, payload: Load, mask: np.ndarray, state: int) -> pa.RecordBatch:
        """Return each run's spans of windows selected by ``mask``, tagged with ``state``."""
        runs, data, offsets = payload
        widths = runs["n_windows"].astype(np.int64)
        run_ids = arrays.lengths_to_segment_ids(widths)
        starts, counts = arrays.find_runs(run_ids, mask)
        starts, counts = starts[mask[starts]], counts[mask[starts]]
        run_ids = run_ids[starts]
        shifts = starts - arrays.lengths_to_offsets(widths)[run_ids]
        lengths = (counts + self.window - 1) * (state != _KNOWN_COPY)
        content = arrays.to_binary_array(
            data[arrays.concat_ranges(offsets[run_ids] + shifts, lengths)], lengths
        )
        columns = {name: runs[name][run_ids] for name in tasks.ROW_KEY}
        columns |= {"start": runs["start"][run_ids] + shifts, "n_windows": counts}
        columns |= {"state": np.full(len(counts), state), "text": content}
        return pa.record_batch(columns, schema=_STRETCHES)


def _split_skewed_runs(runs: np.ndarray) -> list[np.ndarray]:
    """Chunk the skewed runs' indices. Any split works, as a later pass compares what remains."""
    skewed = np.flatnonzero(runs["state"] == _CROWDED)
    return [
        skewed[chunk]
        for chunk in arrays.cuts(runs["n_windows"][skewed], WINDOWS_PER_SORT)
    ]


def _remove_spans(window: int, docs: pa.RecordBatch) -> dict:
    texts = Texts.of(docs["text"])
    duplicates, n_duplicates = arrays.flatten_list_array(docs["copies"])
    rows = arrays.lengths_to_segment_ids(n_duplicates)
    order = np.argsort(texts.bounds[rows] + (duplicates >> 32))
    # Pack the row index into the high bits so that spans from different texts never merge.
    starts = (rows << 32 | duplicates >> 32)[order]
    starts, ends = arrays.merge_overlapping_spans(
        starts, starts + (duplicates[order] & 0xFFFFFFFF) + window
    )
    rows, starts, lengths = starts >> 32, starts & 0xFFFFFFFF, ends - 1 - starts
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[arrays.concat_ranges(texts.bounds[rows] + starts, lengths)] = False
    n_spans = np.bincount(rows, minlength=len(docs))
    output_lengths = np.diff(texts.bounds) - arrays.sum_segments(
        lengths, arrays.lengths_to_offsets(n_spans)
    )
    return {
        "doc_id": docs["doc_id"],
        "kept": arrays.to_binary_array(texts.data[keep_mask], output_lengths),
        "starts": arrays.to_list_array(starts, n_spans),
        "ends": arrays.to_list_array(starts + lengths, n_spans),
    }
