"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset of a byte array as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_segments(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each segment of a byte array."""
    windows = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        chunks = windows[positions] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
        return mix64(mix64(chunks) + n_remaining.astype(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, lengths)
    long_ids = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_ids] - 1) // 8
    segment_ids = np.repeat(long_ids, n_extra)
    offsets = 8 * concat_ranges(np.ones_like(long_ids), n_extra)
    extra_hashes = hash_chunks(
        starts[segment_ids] + offsets, lengths[segment_ids] - offsets
    )
    hashes[long_ids] += sum_segments(extra_hashes, lengths_to_offsets(n_extra))
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of adjacent offsets."""
    return np.diff(np.insert(np.cumsum(values), 0, 0)[offsets])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def is_singleton_run(is_start: np.ndarray) -> np.ndarray:
    """Return a mask marking runs of length one, given a mask of run starts."""
    return is_start & np.roll(is_start, -1)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_first = starts >= np.roll(max_ends, 1)
    is_first[:1] = True
    return starts[is_first], max_ends[np.roll(is_first, -1)]


def cuts(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices that each total at most ``limit``, excluding their last element."""
    starts, lengths = find_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from consecutive segments of ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from consecutive segments of a byte array."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    lengths = list_array.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths
