"""Bit and byte shuffle filters: grouping bits or bytes by position greatly improves compression."""

import numpy as np
import zstandard

BITS_PER_PLANE = {"bit": 1, "byte": 8}


def to_planes(values: np.ndarray, bits_per_plane: int, n_planes: int) -> list[bytes]:
    """Return the lowest ``n_planes`` bit or byte planes of unsigned integers, lowest first."""
    planes = (
        (values >> (index * bits_per_plane)).astype(np.uint8)
        for index in range(n_planes)
    )
    if bits_per_plane == 1:
        return [np.packbits(plane & 1).tobytes() for plane in planes]
    return [plane.tobytes() for plane in planes]


def from_planes(planes: list[bytes], bits_per_plane: int, n_values: int) -> np.ndarray:
    """Reconstruct unsigned 32-bit integers from the output of ``to_planes``."""
    values = np.zeros(n_values, "<u4")
    for index, buffer in enumerate(planes):
        plane = np.frombuffer(buffer, np.uint8)
        if bits_per_plane == 1:
            plane = np.unpackbits(plane, count=n_values)
        values |= plane.astype("<u4") << (index * bits_per_plane)
    return values


def pack_records(records: np.ndarray) -> bytes:
    """Serialize fixed-size records as compressed byte planes, to be shuffled as a single value."""
    record_bytes = records.view(np.uint8).reshape(len(records), records.itemsize)
    return zstandard.compress(record_bytes.T.tobytes(), 1)


def unpack_records(blobs: list[bytes], dtype: np.dtype) -> np.ndarray:
    """Deserialize blobs written by ``pack_records`` into a single array."""
    planes = [np.frombuffer(zstandard.decompress(blob), np.uint8) for blob in blobs]
    counts = np.array([len(chunk) // dtype.itemsize for chunk in planes], np.int64)
    records = np.empty(counts.sum(), dtype)
    record_bytes = records.view(np.uint8).reshape(len(records), dtype.itemsize)
    for chunk, count, end in zip(planes, counts, np.cumsum(counts)):
        record_bytes[end - count : end] = chunk.reshape(dtype.itemsize, count).T
    return records
