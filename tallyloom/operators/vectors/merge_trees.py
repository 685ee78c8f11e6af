"""Agglomerative clustering of the few hundred weighted centroids produced by k-means pre-clustering."""

from typing import NamedTuple

import numpy as np

LINKAGES = ("single", "complete", "average", "ward")


class Merge(NamedTuple):
    """One dendrogram merge. The g input groups are nodes 0 to g - 1, and merge n (zero-based) creates node g + n."""

    left: int
    right: int
    height: float
    size: int


def build_merge_tree(means: np.ndarray, sizes: np.ndarray, linkage: str) -> list[Merge]:
    """Merge the two nearest clusters until one remains, using the Lance-Williams (1967) distance update."""
    sizes = sizes.astype(float)
    nodes = list(range(len(means)))
    merges = []
    dist = np.array([np.linalg.norm(means - mean, axis=1) for mean in means])
    if linkage == "ward":
        dist *= np.sqrt(2 * np.outer(sizes, sizes) / np.add.outer(sizes, sizes))
    np.fill_diagonal(dist, np.inf)

    for node in range(len(means), 2 * len(means) - 1):
        a, b = divmod(dist.argmin(), len(dist))
        merges.append(Merge(nodes[a], nodes[b], dist[a, b], int(sizes[a] + sizes[b])))
        dist[a] = dist[:, a] = _lance_williams_update(dist, sizes, a, b, linkage)
        dist[b] = dist[:, b] = dist[a, a] = np.inf
        nodes[a], sizes[a] = node, sizes[a] + sizes[b]
    return merges


def _lance_williams_update(
    dist: np.ndarray, sizes: np.ndarray, a: int, b: int, linkage: str
) -> np.ndarray:
    match linkage:
        case "single":
            return np.minimum(dist[a], dist[b])
        case "complete":
            return np.maximum(dist[a], dist[b])
        case "average":
            return (sizes[a] * dist[a] + sizes[b] * dist[b]) / (sizes[a] + sizes[b])
        case "ward":
            numerator = (
                (sizes[a] + sizes) * dist[a] ** 2
                + (sizes[b] + sizes) * dist[b] ** 2
                - sizes * dist[a, b] ** 2
            )
            return np.sqrt(numerator / (sizes[a] + sizes[b] + sizes))
    raise ValueError(f"linkage must be one of {LINKAGES}, not {linkage!r}")


def cut_into_two_clusters(merges: list[Merge], reference_group: int) -> list[int]:
    """Cut the dendrogram at its root and label each group: 0 if clustered with ``reference_group``, else 1."""
    n_groups = len(merges) + 1
    labels = [0] * (2 * n_groups - 1)
    for i, merge in reversed(list(enumerate(merges))):
        parent_label = labels[n_groups + i]
        labels[merge.left], labels[merge.right] = (
            (0, 1) if i == len(merges) - 1 else (parent_label, parent_label)
        )
    return [int(label != labels[reference_group]) for label in labels[:n_groups]]
