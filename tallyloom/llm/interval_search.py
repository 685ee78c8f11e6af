"""Exact top-k retrieval within one index segment, using best-first search over document intervals.

Every posting list has a sparse table (Bender and Farach-Colton, 2000) that returns the maximum impact of any range in
constant time. The sum of these maxima over a query's terms is an upper bound on every score in an interval. The
intervals with the highest bounds are split at their highest-impact document (the pivot), which is scored, until no
bound can beat the k-th result. Queries are processed in batches, so each step is a few vectorized array operations.
"""

from typing import NamedTuple

import numpy as np

from tallyloom.llm.arrays import lengths_to_offsets

# Each step splits the top third of a query's intervals by upper bound, subject to a minimum count.
_SHARE_SPLIT_PER_STEP = 3
_LEAST_SPLIT_PER_STEP = 4


class RangeMaxIndex:
    """Sparse tables for range maximum queries over concatenated lists, ordered by descending length."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        spans = 1 << np.arange(int(lengths[0]).bit_length())
        sizes = (
            lengths_to_offsets(lengths)[np.searchsorted(-lengths, -spans, "right")]
            - spans
            + 1
        )
        self._levels = lengths_to_offsets(sizes)
        self._table = np.empty(self._levels[-1], values.dtype)
        self._table[: len(values)] = values
        for prev_offset, offset, size, half_span in zip(
            self._levels, self._levels[1:], sizes[1:], spans
        ):
            halves = (
                self._table[start : start + size]
                for start in (prev_offset, prev_offset + half_span)
            )
            np.maximum(*halves, out=self._table[offset : offset + size])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the maximum of each range. Ranges must be non-empty and lie within a single list."""
        level = np.frexp(stops - starts)[1] - 1
        offset = self._levels[level]
        return np.maximum(
            self._table[offset + starts], self._table[offset + stops - (1 << level)]
        )


class Intervals(NamedTuple):
    """Document intervals left to search for a ``query``, each starting at ``first`` with scores at most ``bound``.

    Each interval has ``n_ranges`` consecutive ``starts`` and ``stops``: one posting range per query term it contains.
    """

    query: np.ndarray
    first: np.ndarray
    bound: np.ndarray
    pivot: np.ndarray
    n_ranges: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def where(self, mask: np.ndarray) -> "Intervals":
        range_mask = np.repeat(mask, self.n_ranges)
        return Intervals(
            *(column[mask] for column in self[:-2]),
            self.starts[range_mask],
            self.stops[range_mask]
        )

    def are_most_promising(self) -> np.ndarray:
        order = np.lexsort((self.first, -self.bound, self.query))
        counts = np.bincount(self.query)
        ranks = np.empty(len(order), np.int64)
        ranks[order] = (
            np.arange(len(order)) - lengths_to_offsets(counts)[self.query[order]]
        )
        return (
            ranks
            < np.maximum(counts // _SHARE_SPLIT_PER_STEP, _LEAST_SPLIT_PER_STEP)[
                self.query
            ]
        )


class TopKResults:
    """Running top ``k`` results per query. Empty slots hold the minimum score and the sentinel id ``n_documents``."""

    def __init__(self, min_scores: np.ndarray, k: int, n_documents: int):
        self.scores = np.repeat(min_scores[:, None], k, axis=1)
        self.documents = np.full((len(min_scores), k), n_documents)
        self.n_scored = 0

    def admit(
        self, queries: np.ndarray, documents: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return whether each candidate would displace its query's k-th result. Ties go to the lower document id."""
        kth_scores = self.scores[queries, -1]
        return (scores > kth_scores) | (scores == kth_scores) & (
            documents < self.documents[queries, -1]
        )

    def add(
        self, queries: np.ndarray, documents: np.ndarray, scores: np.ndarray
    ) -> None:
        self.n_scored += len(scores)
        is_better = self.admit(queries, documents, scores)
        k = self.scores.shape[1]
        updated_queries = np.unique(queries[is_better])
        queries = np.append(np.repeat(updated_queries, k), queries[is_better])
        documents = np.append(self.documents[updated_queries], documents[is_better])
        scores = np.append(self.scores[updated_queries], scores[is_better])
        order = np.lexsort((documents, -scores, queries))
        top_k = order[
            np.searchsorted(queries[order], updated_queries)[:, None] + np.arange(k)
        ]
        self.documents[updated_queries], self.scores[updated_queries] = (
            documents[top_k],
            scores[top_k],
        )


class PostingLists:
    """Posting lists of ascending zero-based ``documents`` with integer ``impacts``, ordered by descending length."""

    def __init__(
        self,
        lengths: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
        n_documents: int,
    ):
        self._offsets = lengths_to_offsets(lengths)
        self._impacts = impacts
        self._n_documents = n_documents
        self._bits = n_documents.bit_length()
        self._addresses = (
            np.repeat(np.arange(len(lengths)) << self._bits, lengths) | documents
        )
        # Break impact ties randomly so that a run of duplicates is bisected rather than split one document at a time.
        tiebreakers = np.random.default_rng(0).permutation(n_documents)
        self._by_lot, self._maxima = np.argsort(tiebreakers), RangeMaxIndex(
            impacts << self._bits | tiebreakers[documents], lengths
        )

    def search(
        self, n_terms: np.ndarray, list_ids: np.ndarray, min_scores: np.ndarray, k: int
    ) -> TopKResults:
        """Return each query's top ``k`` documents that score at least its ``min_scores`` entry.

        Each query sums impacts over the posting lists given by its ``n_terms`` consecutive entries of ``list_ids``.
        """
        results = TopKResults(min_scores, k, self._n_documents)
        queries = np.arange(len(n_terms))
        frontier = self._bounded(
            queries,
            0 * queries,
            n_terms,
            self._offsets[list_ids],
            self._offsets[list_ids + 1],
        )
        while len(frontier.query):
            is_viable = results.admit(frontier.query, frontier.first, frontier.bound)
            should_split = frontier.are_most_promising()
            parts = self._split(frontier.where(is_viable & should_split), results)
            viable_parts = (
                part.where(results.admit(part.query, part.first, part.bound))
                for part in parts
            )
            frontier = Intervals(
                *map(
                    np.concatenate,
                    zip(frontier.where(is_viable & ~should_split), *viable_parts),
                )
            )
        return results

    def _split(
        self, intervals: Intervals, results: TopKResults
    ) -> tuple[Intervals, Intervals]:
        """Score each interval's pivot and return the subintervals before and after it, with their upper bounds."""
        pivot_addresses = self._addresses[
            intervals.starts
        ] >> self._bits << self._bits | np.repeat(intervals.pivot, intervals.n_ranges)
        positions = np.searchsorted(self._addresses, pivot_addresses)
        has_term = self._addresses.take(positions, mode="clip") == pivot_addresses
        scores = np.add.reduceat(
            self._impacts.take(positions, mode="clip") * has_term,
            lengths_to_offsets(intervals.n_ranges)[:-1],
        )
        results.add(intervals.query, intervals.pivot, scores)
        left = self._bounded(
            intervals.query,
            intervals.first,
            intervals.n_ranges,
            intervals.starts,
            positions,
        )
        return left, self._bounded(
            intervals.query,
            intervals.pivot + 1,
            intervals.n_ranges,
            positions + has_term,
            intervals.stops,
        )

    def _bounded(
        self,
        query: np.ndarray,
        first: np.ndarray,
        n_ranges: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> Intervals:
        """Return the non-empty intervals, each with its score upper bound and its highest-impact document as pivot."""
        is_nonempty = starts < stops
        n_ranges = np.add.reduceat(
            is_nonempty, lengths_to_offsets(n_ranges)[:-1], dtype=np.int64
        )
        query, first, n_ranges = (
            column[n_ranges > 0] for column in (query, first, n_ranges)
        )
        starts = starts[is_nonempty]
        stops = stops[is_nonempty]
        range_offsets = lengths_to_offsets(n_ranges)[:-1]
        maxima = self._maxima(starts, stops)
        pivot = self._by_lot[
            np.maximum.reduceat(maxima, range_offsets) & (1 << self._bits) - 1
        ]
        return Intervals(
            query,
            first,
            np.add.reduceat(maxima >> self._bits, range_offsets),
            pivot,
            n_ranges,
            starts,
            stops,
        )
