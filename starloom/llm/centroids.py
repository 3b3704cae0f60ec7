"""The in-memory part of a nearest-neighbour index: balanced centroids and their proximity graph."""

from __future__ import annotations

import math

import numpy as np

from starloom.llm.vectors import squared_distances, squared_norms

_SPLIT_STEPS = 4
_REFINING_STEPS = 4
_MAX_CELLS_PER_BATCH = 1 << 21
_GRAPH_DEGREE = 24
_BEAM_WIDTH = 24


def find_nearest_rows(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each query's ``k`` nearest candidates."""
    k = min(k, len(candidates))
    indices = np.empty((len(queries), k), np.intp)
    distances = np.empty((len(queries), k))
    batch_size = max(_MAX_CELLS_PER_BATCH // len(candidates), 1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(queries), batch_size)
    ):
        dist_matrix = squared_distances(queries[batch], candidates)
        if k == 1:
            top_k = dist_matrix.argmin(axis=1)[:, None]
        else:
            top_k = np.argpartition(dist_matrix, k - 1)[:, :k]
            top_k = np.take_along_axis(
                top_k, np.take_along_axis(dist_matrix, top_k, 1).argsort(), 1
            )
        indices[batch], distances[batch] = top_k, np.take_along_axis(
            dist_matrix, top_k, 1
        )
    return indices, distances


def fit_balanced_centroids(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit up to ``num_clusters`` centroids that split ``sample`` into similarly sized clusters.

    The sample is recursively bisected using 2-means with fixed split sizes. A few k-means
    iterations then refine the clusters; many more would unbalance them.
    """
    centroids = np.array(
        _bisect_clusters(
            sample, min(num_clusters, len(sample)), np.random.default_rng(0)
        )
    )
    for _ in range(_REFINING_STEPS):
        assignments = find_nearest_rows(sample, centroids, 1)[0].ravel()
        sizes = np.unique(assignments, return_counts=True)[1]
        members = sample[np.argsort(assignments, kind="stable")]
        centroids = np.add.reduceat(members, np.cumsum(sizes) - sizes) / sizes[:, None]
    return centroids


def _bisect_clusters(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    if k == 1:
        return [vectors.mean(axis=0)]
    split_index = len(vectors) * (k // 2) // k
    direction = rng.normal(size=vectors.shape[1]).astype(vectors.dtype)
    for _ in range(_SPLIT_STEPS):
        order = np.argpartition(vectors @ direction, split_index)
        left = vectors[order[:split_index]]
        right = vectors[order[split_index:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect_clusters(left, k // 2, rng) + _bisect_clusters(
        right, k - k // 2, rng
    )


class CentroidGraph:
    """Assigns vectors to posting lists and selects the lists to probe for a query."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self._neighbours = find_nearest_rows(centroids, centroids, _GRAPH_DEGREE + 1)[0]
        # Ring edges in bisection order keep centroids with no incoming k-NN edge reachable.
        ring = (np.arange(len(centroids))[:, None] + [-1, 1]) % len(centroids)
        self._neighbours = np.hstack([self._neighbours, ring]).astype(np.int32)
        self._entries = np.arange(0, len(centroids), math.isqrt(len(centroids)))

    def assign(
        self, vectors: np.ndarray, replicas: int, closure: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of vector indices and their assigned posting list IDs.

        Each vector is assigned to its nearest centroid and up to ``replicas - 1`` others at most
        ``closure`` times as far away, so vectors on a cluster boundary are found from either side.
        """
        list_ids, distances = find_nearest_rows(vectors, self.centroids, replicas)
        is_assigned = distances <= closure**2 * distances[:, :1]
        is_assigned[:, 0] = True
        vector_indices, ranks = np.nonzero(is_assigned)
        return vector_indices, list_ids[vector_indices, ranks]

    def search(self, query: np.ndarray, ratio: float, least: int) -> np.ndarray:
        """Return the ``least`` nearest lists and any within ``ratio`` times the last one's distance.

        The nearest centroid alone is a poor distance baseline, as a query may coincide with it. The
        search starts from a few entry points and continues while it finds centroids that meet the
        distance cutoff or fall within the beam.
        """
        candidates = np.empty(0, np.int32)
        distances = np.empty(0)
        expanded = np.empty(0, bool)
        visited = np.zeros(len(self.centroids), bool)
        frontier = self._entries
        while len(frontier):
            visited[frontier] = True
            candidates = np.append(candidates, frontier)
            expanded = np.append(expanded, np.zeros(len(frontier), bool))
            distances = np.append(
                distances, squared_norms(self.centroids[frontier] - query)
            )
            should_expand = distances <= max(
                ratio**2 * _nth_smallest(distances, least),
                _nth_smallest(distances, _BEAM_WIDTH),
            )
            neighbours = np.unique(
                self._neighbours[candidates[should_expand & ~expanded]]
            )
            frontier = neighbours[~visited[neighbours]]
            expanded = expanded | should_expand
        return candidates[distances <= ratio**2 * _nth_smallest(distances, least)]


def _nth_smallest(values: np.ndarray, n: int) -> float:
    """Return the ``n``-th smallest value, or the maximum if there are fewer than ``n``."""
    index = min(n, len(values)) - 1
    return np.partition(values, index)[index]
