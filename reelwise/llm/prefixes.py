"""Adaptive prefix filtering and per-tile comparison of shingle sets ordered by document frequency.

If two sets meet the similarity threshold, their first ``m`` common shingles lie within the first
``size - min_overlap + m`` of each. A longer prefix costs more to probe but yields fewer candidates.
``m`` is chosen per set, following Wang, Li and Feng, "Can We Beat the Prefix Filtering?".
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelwise.llm import arrays
from reelwise.llm.shared_keys import ENTRY_FIELDS, KeyCountSpec
from reelwise.llm.tasks import ROW_KEY_TYPES
from reelwise.llm.words import Words

MAX_MATCHES = 8
CELLS_PER_PRODUCT = 2**22

RANKED_SETS_SCHEMA = pa.schema(
    {
        **ROW_KEY_TYPES,
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "n_matches": pa.int64(),
        "n_probed": pa.int64(),
        "shared": pa.list_(pa.int64()),
    }
)
TILE_LINKS_SCHEMA = pa.schema(
    {"node": pa.int64(), "root": pa.int64(), "n_links": pa.int64()}
)

_ENTRY_DTYPE = np.dtype(ENTRY_FIELDS)
_SHINGLES_PER_BYTE = 1 / 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle sets have at least ``percent`` Jaccard similarity."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"{self} needs a shingle of at least one word and 1 to 100 percent"
            )

    def ranked_sets(self, docs: DataFrame) -> DataFrame:
        """Return one ``RANKED_SETS_SCHEMA`` row per keyed document.

        Shingles unique to a document rank first and cannot match, so they are only counted in
        ``size``. ``shared`` lists the rest, rarest first, and ``n_probed`` of them fall in the
        shortest prefix. If none do, the document has no links and ``shared`` is empty.
        """
        count_spec = KeyCountSpec(
            _ENTRY_DTYPE,
            _SHINGLES_PER_BYTE,
            self._shingles,
            self._ranked,
            RANKED_SETS_SCHEMA,
        )
        return count_spec.over(docs.drop("row"))

    def _shingles(self, batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        words = Words.between_spaces(pc.ascii_lower(batch["text"]))
        positions, keys = words.grams(self.shingle_words, keep_short=True)
        rows = words.rows[positions]
        for start, length in zip(*arrays.find_runs(rows)):
            keys[start : start + length].sort()
        is_first = arrays.is_run_start(rows, keys)
        entries = np.zeros(is_first.sum(), _ENTRY_DTYPE)
        entries["key"], entries["row"] = keys[is_first], rows[is_first]
        sizes = np.bincount(rows[is_first], minlength=len(batch))
        hashes = arrays.mix64(entries["key"])
        bounds = arrays.lengths_to_offsets(sizes)
        digest_halves = [
            arrays.sum_segments(half, bounds) for half in (hashes, arrays.mix64(hashes))
        ]
        digests = [digest.tobytes() for digest in np.column_stack(digest_halves)]
        metadata = {
            name: batch[name].to_pylist() for name in (*ROW_KEY_TYPES, "doc_id")
        }
        metadata |= {"size": sizes, "digest": digests}
        return (
            pa.record_batch(
                metadata, schema=pa.schema(map(RANKED_SETS_SCHEMA.field, metadata))
            ),
            entries,
        )

    def _ranked(self, metadata: pa.Table, entries: np.ndarray) -> dict:
        sizes = metadata["size"].to_numpy()
        min_overlap = np.maximum(-(-sizes * self.percent // 100), 1)
        n_shared = np.bincount(entries["row"], minlength=len(metadata))
        n_shared[n_shared < min_overlap] = 0
        entries = entries[n_shared[entries["row"]] > 0]
        entries = entries.take(
            np.lexsort((entries["key"], entries["count"], entries["row"]))
        )
        n_probed = np.maximum(n_shared - min_overlap + 1, 0)
        return {
            **dict(zip(metadata.column_names, metadata.columns)),
            "n_matches": choose_prefix_match_counts(
                entries["count"], n_shared, n_probed
            ),
            "n_probed": n_probed,
            "shared": arrays.to_list_array(entries["key"].astype(np.int64), n_shared),
        }

    def compare(self, tile: pa.Table) -> dict:
        """Return each linked set's component root and link count as ``TILE_LINKS_SCHEMA`` columns.

        A candidate pair is verified only if it is assigned to this tile, passes the size filter,
        and has a prefix overlap of at least the smaller ``n_matches`` of the two sets.
        """
        nodes, sizes, strips = (
            tile[name].to_numpy() for name in ("node", "size", "strip")
        )
        is_diagonal = tile["low"][0] == tile["high"][0]
        join_sides = nodes if is_diagonal else strips
        pair_mask = join_sides[:, None] != join_sides
        is_large_enough = 100 * sizes[:, None] >= self.percent * sizes
        pair_mask &= is_large_enough & is_large_enough.T
        pair_mask &= count_overlaps(*arrays.flatten_list_array(tile["led_here"])) > 0
        pair_mask &= count_overlaps(*arrays.flatten_list_array(tile["led_before"])) == 0

        shared, lengths = arrays.flatten_list_array(tile["shared"])
        starts = arrays.lengths_to_offsets(lengths)[:-1]
        n_matches = tile["n_matches"].to_numpy()
        prefix_lengths = tile["n_probed"].to_numpy() + n_matches - 1
        prefix_overlaps = count_overlaps(
            shared[arrays.concat_ranges(starts, prefix_lengths)], prefix_lengths
        )
        pair_mask &= prefix_overlaps >= np.minimum.outer(n_matches, n_matches)

        n_verified = lengths * pair_mask.any(axis=1)
        overlaps = count_overlaps(
            shared[arrays.concat_ranges(starts, n_verified)], n_verified
        )
        pair_mask &= 100 * overlaps >= self.percent * (
            np.add.outer(sizes, sizes) - overlaps
        )

        n_links = pair_mask @ tile["n_copies"].to_numpy()
        has_links = n_links > 0
        roots = _label_components(nodes, pair_mask)
        return {
            "node": nodes[has_links],
            "root": roots[has_links],
            "n_links": n_links[has_links],
        }


def choose_prefix_match_counts(
    doc_freqs: np.ndarray, n_shared: np.ndarray, n_probed: np.ndarray
) -> np.ndarray:
    """Choose each set's required prefix match count to minimize probing and verification cost.

    ``doc_freqs`` holds the document frequency of each ranked shingle. A prefix whose shingles occur
    ``hits`` times in other documents has at most ``hits / m`` candidates with ``m`` matches, and
    verifying a candidate costs the length of the set.
    """
    match_counts = np.arange(1, MAX_MATCHES + 1)
    cumulative_hits = arrays.lengths_to_offsets(doc_freqs - 1)
    starts = arrays.lengths_to_offsets(n_shared)[:-1, None]
    prefix_lengths = n_probed[:, None] + match_counts - 1
    is_valid = prefix_lengths <= n_shared[:, None]
    hits = cumulative_hits[starts + prefix_lengths * is_valid] - cumulative_hits[starts]
    costs = np.where(is_valid, hits + hits / match_counts * n_shared[:, None], np.inf)
    return match_counts[costs.argmin(axis=1)]


def count_overlaps(keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets concatenated in ``keys``.

    Only the off-diagonal entries are meaningful.
    """
    n_sets = len(lengths)
    order = np.argsort(keys)
    is_start = arrays.is_run_start(keys[order])
    is_shared = ~arrays.is_singleton_run(is_start)
    set_ids = arrays.lengths_to_segment_ids(lengths)[order[is_shared]]
    columns = np.cumsum(is_start[is_shared]) - 1
    overlaps = np.zeros((n_sets, n_sets), np.int64)
    for start, length in zip(
        *arrays.find_runs(columns // max(CELLS_PER_PRODUCT // n_sets, 1))
    ):
        chunk_columns = columns[start : start + length] - columns[start]
        incidence = np.zeros((n_sets, chunk_columns[-1] + 1), np.float32)
        incidence[set_ids[start : start + length], chunk_columns] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _label_components(labels: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels
