"""Minimizer-based text segmentation: identical windows get the same key at any position (Roberts et al., 2004).

A window is a fixed-length substring starting at any byte. Its minimizer is the shorter substring within it that has
the lowest hash, and that hash is the window's key. Adjacent windows usually share a minimizer, and a run of such
windows forms a stretch (also known as a super-k-mer).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyloom.llm.arrays import (
    lengths_to_offsets,
    slice_by_size,
    mix64,
    sliding_uint64_windows,
)
from tallyloom.operators.batches import concatenated_ranges

_BYTES_PER_CHUNK = 1 << 16


class Stretches(NamedTuple):
    """Runs of windows in text ``row`` that start in [start, stop) and share the minimizer at ``start + lead``."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    lead: np.ndarray
    key: np.ndarray


def _find_minimizers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimizer position (leftmost on ties) and the hash of the substring at each position."""
    hashes = mix64(sliding_uint64_windows(data))
    width = 8
    while 6 * width <= length:
        hashes = mix64(hashes[:-width] * np.uint64(width + 1) + hashes[width:])
        width = 2 * width
    # Pack the position into the low bits of each hash so that the minimum also gives the argmin.
    position_mask = np.uint64(2**32 - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    n_candidates = length - width + 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & position_mask).view(np.int64), hashes.view(np.int64)


def extract_stretches(
    texts: list[bytes],
    rows: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    length: int,
) -> Iterator[Stretches]:
    """Yield batches of stretches for the ``length``-byte windows that start in the given ranges of the texts."""
    n_chunks = np.maximum(-((starts - stops) // _BYTES_PER_CHUNK), 0)
    starts = np.repeat(starts, n_chunks) + _BYTES_PER_CHUNK * concatenated_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    rows = np.repeat(rows, n_chunks)
    n_windows = np.minimum(np.repeat(stops, n_chunks) - starts, _BYTES_PER_CHUNK)
    for batch in slice_by_size(n_windows + length - 1, _BYTES_PER_CHUNK):
        row, start, count = rows[batch], starts[batch], n_windows[batch]
        chunks = [
            texts[i][pos : pos + n + length - 1] for i, pos, n in zip(row, start, count)
        ]
        offsets = lengths_to_offsets(count + length - 1)[:-1]
        minimizers, hashes = _find_minimizers(
            np.frombuffer(b"".join(chunks), np.uint8), length
        )

        is_boundary = np.ones(len(minimizers) + 1, bool)
        is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
        is_boundary[offsets] = is_boundary[offsets + count] = True
        boundaries = np.flatnonzero(is_boundary)
        chunk_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_chunk = boundaries[:-1] < (offsets + count)[chunk_ids]
        begin = boundaries[:-1][in_chunk]
        end = boundaries[1:][in_chunk]
        chunk_ids = chunk_ids[in_chunk]
        shift = (start - offsets)[chunk_ids]
        yield Stretches(
            row[chunk_ids],
            begin + shift,
            end + shift,
            minimizers[begin] - begin,
            hashes[minimizers[begin]],
        )
