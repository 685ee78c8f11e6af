"""NumPy helpers for ragged arrays, intervals and hashing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to uint64 values."""
    mixed = values * GOLDEN_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each list in a flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order, dropping empty ones."""
    is_nonempty = starts < stops
    starts = np.sort(starts[is_nonempty])
    stops = np.sort(stops[is_nonempty])
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1]
    return starts[is_gap[:-1]], stops[is_gap[1:]]


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read each sliding 8-byte window as a big-endian uint64, which sorts like the bytes. Requires at least 8 bytes."""
    return np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(np.uint64)
