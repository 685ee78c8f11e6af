"""Cluster validity indices, computed for multiple clusterings in shared passes over the data."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloom.operators.batches import BatchAggregator, to_matrix
from tallyloom.operators.sampling import hash_uniform
from tallyloom.operators.statistics import ROUNDING_TOLERANCE
from tallyloom.operators.vectors.distances import squared_distances
from tallyloom.operators.vectors.kmeans import cluster_totals
from tallyloom.sources.tables import small_table

# Number of randomly sampled points whose silhouette is computed exactly, against all rows. The sample
# mean has a standard error of about 0.003.
SILHOUETTE_SAMPLE_SIZE = 8192
_PROBE_STEPS = 64
_CLUSTERS_PER_PASS = 128

SCORES_SCHEMA = (
    "k int, n bigint, total_inertia double, sizes array<bigint>, inertia double, "
    "calinski_harabasz double, davies_bouldin double, silhouette double"
)


def score_clusterings(
    points: DataFrame, key: str, k_values: Sequence[int], seed: int
) -> DataFrame:
    """Return one row of scores per clustering of the materialized, non-empty ``points`` (key, vector, labels).

    ``labels`` holds a row's zero-based cluster in each clustering, and ``k_values`` the number of clusters
    in each. No cluster may be empty. Distances are Euclidean; an undefined index is null.
    """
    offsets = np.cumsum([0, *k_values])
    aggregate = BatchAggregator(points.select("vector", "labels"))
    sample = (
        points.orderBy(hash_uniform([key], seed), key)
        .limit(SILHOUETTE_SAMPLE_SIZE)
        .toArrow()
    )

    def compute_totals(batch: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(batch["vector"])
        labels = to_matrix(batch["labels"])
        return np.concatenate(
            [
                cluster_totals(vectors, assignments, k)
                for assignments, k in zip(labels.T, k_values)
            ]
        )

    totals = aggregate(compute_totals)
    sizes = totals[:, -1]
    means = totals[:, :-1] / totals[:, -1:]
    global_mean = np.average(means, axis=0, weights=sizes)
    broadcast_sample = points.sparkSession.sparkContext.broadcast(
        to_matrix(sample["vector"]) - global_mean
    )

    def compute_dispersion(batch: pa.RecordBatch) -> np.ndarray:
        """Sum the squared and unsquared distances from each cluster's rows to its centroid."""
        vectors = to_matrix(batch["vector"])
        clusters = to_matrix(batch["labels"]) + offsets[:-1]
        sq_dists = np.column_stack(
            [((vectors - means[ids]) ** 2).sum(axis=1) for ids in clusters.T]
        ).ravel()
        return np.column_stack(
            [
                np.bincount(clusters.ravel(), d, len(means))
                for d in (sq_dists, np.sqrt(sq_dists))
            ]
        )

    def sum_sample_distances(clusters: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        """For each of the given clusters, sum the distances from its rows to each sampled point."""
        mask = (
            (to_matrix(batch["labels"]) + offsets[:-1])[:, :, None] == clusters
        ).any(axis=1)
        centred, mask = (
            to_matrix(batch["vector"])[mask.any(axis=1)] - global_mean,
            mask[mask.any(axis=1)] * 1.0,
        )
        chunks = np.array_split(broadcast_sample.value, _PROBE_STEPS)
        return np.vstack(
            [np.sqrt(squared_distances(chunk, centred)) @ mask for chunk in chunks]
        ).T

    sample_clusters = (to_matrix(sample["labels"]) + offsets[:-1]).T
    intra_dist = np.zeros(sample_clusters.shape)
    nearest_dist = np.full(sample_clusters.shape, np.inf)
    for clusters in np.array_split(
        np.arange(len(means)), len(means) // _CLUSTERS_PER_PASS + 1
    ):
        for cluster, sums in zip(
            clusters, aggregate(partial(sum_sample_distances, clusters))
        ):
            i = np.searchsorted(offsets, cluster, "right") - 1
            is_member = sample_clusters[i] == cluster
            intra_dist[i, is_member] = (
                sums[is_member] / (sizes[cluster] - 1) if sizes[cluster] > 1 else np.nan
            )
            nearest_dist[i, ~is_member] = np.minimum(
                nearest_dist[i], sums / sizes[cluster]
            )[~is_member]

    stats = (
        np.split(array, offsets[1:-1])
        for array in (sizes, means, aggregate(compute_dispersion))
    )
    return small_table(
        points.sparkSession,
        map(_compute_cluster_scores, *stats, intra_dist, nearest_dist),
        SCORES_SCHEMA,
    )


def _compute_cluster_scores(
    sizes: np.ndarray,
    means: np.ndarray,
    spreads: np.ndarray,
    inside: np.ndarray,
    outside: np.ndarray,
) -> tuple:
    """Compute one row of ``SCORES_SCHEMA``.

    For each sampled point, ``inside`` is the mean intra-cluster distance (NaN for a singleton cluster)
    and ``outside`` is the mean distance to the nearest other cluster.
    """
    k = len(sizes)
    n = int(sizes.sum())
    inertia = spreads[:, 0].sum()
    tolerance = ROUNDING_TOLERANCE * np.abs(means).max()
    between_ss = sizes @ ((means - sizes @ means / n) ** 2).sum(axis=1)
    calinski_harabasz = davies_bouldin = silhouette = None
    if k > 1:
        max_dist = np.maximum(inside, outside)
        silhouette = (
            (outside - inside)[max_dist > 0] / max_dist[max_dist > 0]
        ).sum() / len(inside)
        davies_bouldin = _davies_bouldin_index(means, spreads[:, 1] / sizes, tolerance)
        if inertia > n * tolerance**2:
            calinski_harabasz = between_ss / (k - 1) / (inertia / (n - k))
    sorted_sizes = sorted(sizes.astype(int).tolist(), reverse=True)
    return (
        k,
        n,
        inertia + between_ss,
        sorted_sizes,
        inertia,
        calinski_harabasz,
        davies_bouldin,
        silhouette,
    )


def _davies_bouldin_index(
    means: np.ndarray, radii: np.ndarray, tolerance: float
) -> float | None:
    """Return the mean of each cluster's maximum scatter-to-separation ratio, or None if two centroids coincide."""
    max_ratios = np.zeros(len(means))
    for i, mean in enumerate(means):
        distances = np.linalg.norm(means - mean, axis=1)
        distances[i] = np.inf
        if distances.min() <= tolerance:
            return None
        max_ratios[i] = ((radii + radii[i]) / distances).max()
    return max_ratios.mean()
