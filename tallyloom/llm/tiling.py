"""Greedy string tiling with running Karp-Rabin hashes (Wise, 1993)."""

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from tallyloom.llm.arrays import GOLDEN_MULTIPLIER, mix64

_INVERSE_MULTIPLIER = np.uint64(pow(int(GOLDEN_MULTIPLIER), -1, 2**64))


class RollingHash:
    """Karp-Rabin hashes modulo 2^64. After one pass over the values, any range can be hashed in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), GOLDEN_MULTIPLIER)),
            out=self._sums[1:],
        )
        self._shifts = np.cumprod(np.full(len(values), _INVERSE_MULTIPLIER))

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix64((self._sums[stops] - self._sums[starts]) * self._shifts[starts])


class Tile(NamedTuple):
    """A run of ``length`` tokens shared by a test item and a document, with its zero-based start offset in each."""

    item_start: int
    doc_start: int
    length: int


class _TokenSequence:
    """Tokens at ascending positions, with a mask marking those already covered by a tile."""

    def __init__(self, tokens: np.ndarray, positions: np.ndarray):
        self.tokens, self.positions = tokens, positions
        self.marked = np.zeros(len(tokens), bool)
        self._hash = RollingHash(tokens.view(np.uint64))

    def free_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of all runs of ``length`` consecutive unmarked tokens."""
        unmarked = np.flatnonzero(~self.marked)
        last = unmarked[length - 1 :]
        first = unmarked[: len(last)]
        starts = first[self.positions[last] - self.positions[first] == length - 1]
        return starts, self._hash(starts, starts + length)


def _mark_matches(item: _TokenSequence, doc: _TokenSequence, length: int) -> list[Tile]:
    """Mark and return all tiles of ``length`` that overlap no earlier tile, comparing tokens to rule out collisions."""
    (item_starts, item_hashes), (doc_starts, doc_hashes), tiles = (
        item.free_runs(length),
        doc.free_runs(length),
        [],
    )
    has_match = np.isin(item_hashes, doc_hashes)
    for item_start, item_hash in zip(item_starts[has_match], item_hashes[has_match]):
        item_span = slice(item_start, item_start + length)
        if item.marked[item_span].any():
            continue
        for doc_start in doc_starts[doc_hashes == item_hash]:
            doc_span = slice(doc_start, doc_start + length)
            if not doc.marked[doc_span].any() and np.array_equal(
                item.tokens[item_span], doc.tokens[doc_span]
            ):
                item.marked[item_span] = doc.marked[doc_span] = True
                tiles.append(
                    Tile(int(item_start), int(doc.positions[doc_start]), length)
                )
                break
    return tiles


def greedy_string_tiling(
    item_tokens: np.ndarray,
    doc_tokens: np.ndarray,
    doc_positions: np.ndarray,
    min_match: int,
) -> list[Tile]:
    """Cover an item with matching token runs from a document, longest first, using each token at most once.

    Tokens are 64-bit integers. The document may be given as excerpts; tiles never span a gap in ``doc_positions``.
    Ties between matches of equal length are broken by earliest position in the item, then in the document.
    """
    item = _TokenSequence(item_tokens, np.arange(len(item_tokens)))
    doc = _TokenSequence(doc_tokens, doc_positions)

    def has_no_match(length: int) -> bool:
        return not np.isin(item.free_runs(length)[1], doc.free_runs(length)[1]).any()

    tiles = []
    lengths = range(min_match, min(len(item_tokens), len(doc_tokens)) + 1)
    while n_matching := bisect_left(lengths, True, key=has_no_match):
        tiles += _mark_matches(item, doc, lengths[n_matching - 1])
        lengths = lengths[: n_matching - 1]
    return tiles
