"""In-memory components of a vector index: balanced centroids and a proximity graph for searching them.

All vectors are L2-normalized, and all distances are cosine distances (1 - cosine similarity).
"""

from __future__ import annotations

import heapq

import numpy as np

GRAPH_DEGREE = 16

# Number of rows multiplied by the centroid matrix at a time.
BLOCK_ROWS = 512

# Maximum ratio of a cluster's size to the mean cluster size in the sample.
MAX_IMBALANCE = 1.5

_ITERATIONS = 6


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length. Zero rows are left unchanged."""
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=-1, keepdims=True), np.finfo(float).tiny
    )


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each vector's ``k`` nearest centroids, nearest first."""
    k = min(k, len(centroids))
    indices = []
    distances = []
    for start in range(0, len(vectors), BLOCK_ROWS):
        block_distances = np.maximum(
            1 - vectors[start : start + BLOCK_ROWS] @ centroids.T, 0
        )
        top_k = np.argpartition(block_distances, k - 1, axis=1)[:, :k]
        indices.append(
            np.take_along_axis(
                top_k, np.take_along_axis(block_distances, top_k, 1).argsort(axis=1), 1
            )
        )
        distances.append(np.take_along_axis(block_distances, indices[-1], 1))
    return np.concatenate(indices), np.concatenate(distances)


def _bisecting_kmeans(sample: np.ndarray, n_clusters: int) -> list[np.ndarray]:
    """Return the means of ``n_clusters`` similarly sized clusters, found by recursive 2-means.

    Each split allocates clusters to its two sides in proportion to their row counts.
    """
    if n_clusters == 1:
        return [sample.mean(axis=0)]
    min_size, (left_mean, right_mean) = (
        len(sample) // min(n_clusters, 16),
        sample[[0, -1]],
    )
    for _ in range(_ITERATIONS):
        projections = (sample - (left_mean + right_mean) / 2) @ (right_mean - left_mean)
        split_idx = np.clip(
            (projections < 0).sum() + (projections == 0).sum() // 2,
            min_size,
            len(sample) - min_size,
        )
        left, right = np.split(
            sample[np.argpartition(projections, split_idx)], [split_idx]
        )
        left_mean = left.mean(axis=0)
        right_mean = right.mean(axis=0)
    n_left_clusters = np.clip(
        round(n_clusters * split_idx / len(sample)), 1, n_clusters - 1
    )
    return _bisecting_kmeans(left, n_left_clusters) + _bisecting_kmeans(
        right, n_clusters - n_left_clusters
    )


def fit_balanced_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit centroids with roughly equal cluster sizes, then refine them with k-means while they stay balanced."""
    centroids = l2_normalize(
        np.array(_bisecting_kmeans(sample, min(n_clusters, len(sample))))
    )
    labels = find_nearest_centroids(sample, centroids, 1)[0][:, 0]
    max_cluster_size = max(
        np.bincount(labels).max(), MAX_IMBALANCE * len(sample) / len(centroids)
    )
    for _ in range(_ITERATIONS):
        sums = np.column_stack(
            [np.bincount(labels, column, len(centroids)) for column in sample.T]
        )
        refined = np.where(
            sums.any(axis=1, keepdims=True), l2_normalize(sums), centroids
        )
        labels = find_nearest_centroids(sample, refined, 1)[0][:, 0]
        if np.bincount(labels).max() > max_cluster_size:
            break
        centroids = refined
    return centroids


class CentroidGraph:
    """A k-nearest-neighbor graph of centroids. Each node also links to the next index to ensure connectivity."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        adjacency = [{(node + 1) % len(centroids)} for node in range(len(centroids))]
        for node, nearest in enumerate(
            find_nearest_centroids(centroids, centroids, GRAPH_DEGREE + 1)[0].tolist()
        ):
            adjacency[node].update(nearest)
            for neighbor in nearest:
                adjacency[neighbor].add(node)
        self._links = [np.array(sorted(neighbors)) for neighbors in adjacency]
        self._entries = np.unique(
            np.linspace(0, len(centroids) - 1, GRAPH_DEGREE).astype(int)
        )

    def search(
        self, query: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the approximate ``beam_width`` nearest centroids by best-first search.

        Returns their indices and distances, nearest first.
        """
        unvisited = np.ones(len(self.centroids), bool)
        frontier = []
        top_k = []
        candidates = self._entries
        while True:
            candidates = candidates[unvisited[candidates]]
            unvisited[candidates] = False
            for similarity, node in zip(
                (self.centroids[candidates] @ query).tolist(),
                candidates.tolist(),
                strict=True,
            ):
                if len(top_k) < beam_width or similarity > top_k[0][0]:
                    heapq.heappush(frontier, (-similarity, node))
                    (heapq.heappush if len(top_k) < beam_width else heapq.heapreplace)(
                        top_k, (similarity, node)
                    )
            if not frontier or -frontier[0][0] < top_k[0][0]:
                similarities, indices = zip(*sorted(top_k, reverse=True), strict=True)
                return np.array(indices), np.maximum(1 - np.array(similarities), 0)
            candidates = self._links[heapq.heappop(frontier)[1]]
