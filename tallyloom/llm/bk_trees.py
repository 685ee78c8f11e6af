"""Burkhard-Keller trees over 64-bit fingerprints, stored in flat arrays for vectorized search across many trees."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyloom.operators.batches import concatenated_ranges

# An edge label is parent * _LABELS_PER_NODE + distance. The stride leaves room for a search radius around 0 to 64.
_LABELS_PER_NODE = 256


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between two arrays of signed 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class Forest(NamedTuple):
    """A collection of BK-trees, one per key. Nodes are sorted by key, and the first node of each key is its root.

    ``edges`` holds the sorted edge labels and ``children`` the corresponding child nodes. Every node in the subtree
    below an edge is at exactly that edge's distance from the parent.
    """

    keys: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def grow(cls, keys: np.ndarray, fingerprints: np.ndarray) -> "Forest":
        """Build the trees level by level. The first fingerprint to reach an unused edge becomes its child node."""
        order = np.lexsort((fingerprints, keys))
        keys = keys[order]
        fingerprints = fingerprints[order]
        pending = np.arange(len(keys))
        parents = np.searchsorted(keys, keys)
        edges, children = [pending[:0]], [pending[:0]]
        while (is_pending := pending != parents).any():
            pending = pending[is_pending]
            parents = parents[is_pending]
            labels = parents * _LABELS_PER_NODE + hamming_distance(
                fingerprints[pending], fingerprints[parents]
            )
            unique_labels, first_indices, edge_indices = np.unique(
                labels, return_index=True, return_inverse=True
            )
            edges.append(unique_labels)
            children.append(pending[first_indices])
            parents = pending[first_indices][edge_indices]
        order = np.argsort(np.concatenate(edges))
        return cls(
            keys,
            fingerprints,
            np.concatenate(edges)[order],
            np.concatenate(children)[order],
        )

    def search(
        self, keys: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, for each tree level, the query and node indices of matches with the same key and within ``radius``.

        By the triangle inequality, only edges within ``radius`` of the query-to-node distance can lead to a match.
        """
        queries = np.flatnonzero(np.isin(keys, self.keys))
        nodes = np.searchsorted(self.keys, keys[queries])
        while len(queries):
            distances = hamming_distance(
                fingerprints[queries], self.fingerprints[nodes]
            )
            yield queries[distances <= radius], nodes[distances <= radius]
            center_labels = nodes * _LABELS_PER_NODE + distances
            edge_starts = np.searchsorted(self.edges, center_labels - radius)
            n_edges = (
                np.searchsorted(self.edges, center_labels + radius, "right")
                - edge_starts
            )
            queries = np.repeat(queries, n_edges)
            nodes = self.children[concatenated_ranges(edge_starts, n_edges)]
