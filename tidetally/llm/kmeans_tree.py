"""A hierarchical k-means tree over unit vectors, with best-bin-first search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

_LLOYD_STEPS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. Leaf ids are depth-first, so nearby ids are close in space."""

    centres: np.ndarray
    children: dict[int, range]
    leaves: dict[int, int]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_rows: int) -> KMeansTree:
        """Split the sample until each leaf has about `leaf_rows` vectors, or only duplicates."""
        rng = np.random.default_rng(0)
        centroids = [np.zeros(sample.shape[1])]
        children: dict[int, range] = {}
        leaves: dict[int, int] = {}
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            num_clusters = min(branching, math.floor(len(points) / leaf_rows + 0.5))
            clusters = (
                _spherical_kmeans(points, num_clusters, rng) if num_clusters > 1 else []
            )
            if len(clusters) < 2:
                leaves[node] = len(leaves)
                continue
            children[node] = range(len(centroids), len(centroids) + len(clusters))
            centroids += [centroid for centroid, _ in clusters]
            stack += zip(children[node], (members for _, members in clusters))
        return cls(np.array(centroids), children, leaves)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if node in self.leaves:
                leaf_ids[rows] = self.leaves[node]
                continue
            nearest = (vectors[rows] @ self._child_centres(node).T).argmax(axis=1)
            stack += [
                (self.children[node][i], rows[nearest == i]) for i in np.unique(nearest)
            ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaf ids, always expanding the node with the nearest centroid first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            if node in self.leaves:
                yield self.leaves[node]
                continue
            distances = -(self._child_centres(node) @ query)
            for entry in zip(distances.tolist(), self.children[node]):
                heappush(queue, entry)

    def _child_centres(self, node: int) -> np.ndarray:
        return self.centres[self.children[node].start : self.children[node].stop]


def _spherical_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the centroid and members of up to `num_clusters` clusters."""
    unique_points = np.unique(points, axis=0)
    centroids = unique_points[rng.permutation(len(unique_points))[:num_clusters]]
    for _ in range(_LLOYD_STEPS):
        sums = np.eye(len(centroids))[(points @ centroids.T).argmax(axis=1)].T @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    nearest = (points @ centroids.T).argmax(axis=1)
    return [
        (centroids[cluster], points[nearest == cluster])
        for cluster in np.unique(nearest)
    ]
