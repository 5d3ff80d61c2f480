"""A hierarchical k-means tree with best-bin-first traversal, for inner-product search."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A tree stored as each node's centroid and spread (``reach``) and each inner node's children.

    Siblings have consecutive node ids.
    """

    centres: np.ndarray
    reach: np.ndarray
    children: dict[int, range]

    @classmethod
    def fit(
        cls, points: np.ndarray, leaf_points: float, branching: int, seed: int
    ) -> "KMeansTree":
        """Fit a tree to a sample.

        Nodes are split recursively into up to ``branching`` clusters while they have enough points
        for two leaves of size ``leaf_points`` and those points are not all identical.
        """
        rng = np.random.default_rng(seed)
        centres = [points.mean(axis=0)]
        spreads = [0.0]
        children = {}
        stack = [(0, points)]
        while stack:
            node, members = stack.pop()
            clusters = _run_kmeans(
                members, min(branching, int(len(members) / leaf_points)), rng
            )
            if len(clusters) > 1:
                children[node] = range(len(centres), len(centres) + len(clusters))
                stack += zip(children[node], clusters)
                centres += [cluster.mean(axis=0) for cluster in clusters]
                spreads += [_estimate_spread(cluster) for cluster in clusters]
        return cls(np.array(centres), np.array(spreads), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if children := self.children.get(node):
                nearest = _nearest(
                    vectors[rows], self.centres[children.start : children.stop]
                )
                stack += [
                    (children[idx], rows[nearest == idx]) for idx in np.unique(nearest)
                ]
            else:
                leaves[rows] = node
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        A priority queue holds the unexplored branches, keyed by the estimated maximum inner
        product between the query and any of the branch's members.
        """
        direction = query / np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children.get(node):
                child_slice = slice(children.start, children.stop)
                priorities = (
                    self.centres[child_slice] @ direction + self.reach[child_slice]
                )
                for branch in zip((-priorities).tolist(), children):
                    heapq.heappush(queue, branch)
            else:
                yield node


def _estimate_spread(points: np.ndarray) -> float:
    """Estimate the points' maximum offset from their centroid along any single direction."""
    return float(np.sqrt(2 * np.log(len(points)) * points.var(axis=0).mean()))


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centres.T - 0.5 * (centres * centres).sum(axis=1), axis=1)


def _run_kmeans(
    points: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return up to ``max_clusters`` non-empty clusters, using k-means++ and Lloyd's algorithm."""
    centres = [points[rng.integers(len(points))]]
    sq_distances = np.full(len(points), np.inf)
    while len(centres) < max_clusters:
        sq_distances = np.minimum(
            sq_distances, np.square(points - centres[-1]).sum(axis=1)
        )
        if not sq_distances.any():
            break
        centres.append(
            points[rng.choice(len(points), p=sq_distances / sq_distances.sum())]
        )
    if len(centres) == 1:
        return [points]
    for _ in range(_LLOYD_ITERATIONS):
        nearest = _nearest(points, np.asarray(centres))
        membership = np.unique(nearest)[:, None] == nearest
        centres = membership @ points / membership.sum(axis=1, keepdims=True)
    return [points[mask] for mask in membership]
