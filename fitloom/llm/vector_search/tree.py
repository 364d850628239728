"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, TPAMI 2014)."""

from __future__ import annotations

import heapq
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class TreeSetting:
    """Hyperparameters for fitting a k-means tree.

    The training sample is limited to ``max_sample`` vectors and ``max_sample_values`` components.
    Nodes are split into up to ``branching`` children until each has about ``leaf_size`` vectors.
    """

    branching: int = 32
    leaf_size: int = 24
    iterations: int = 10
    max_sample: int = 32_768
    max_sample_values: int = 2**23
    seed: int = 0


class KMeansTree(NamedTuple):
    """A tree stored as arrays indexed by node id, with root 0 and children in ``[first, end)``.

    ``reach`` is the expected maximum offset of a node's vectors from its centroid along any given
    direction. It makes nodes of different depth and variance comparable in one priority queue.
    """

    centres: np.ndarray
    reach: np.ndarray
    first: np.ndarray
    end: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, setting: TreeSetting) -> KMeansTree:
        """Build the tree breadth-first from the deduplicated sample."""
        rng = np.random.default_rng(setting.seed)
        queue = deque([np.unique(sample, axis=0)])
        nodes = []
        while queue:
            points = queue.popleft()
            k = min(setting.branching, round(len(points) / setting.leaf_size))
            clusters = _run_kmeans(points, k, setting.iterations, rng) if k > 1 else []
            first = len(nodes) + 1 + len(queue)
            queue.extend(clusters if len(clusters) > 1 else [])
            reach = math.sqrt(2 * math.log(len(points) + 1) * points.var(axis=0).mean())
            nodes.append(
                (points.mean(axis=0), reach, first, len(nodes) + 1 + len(queue))
            )
        return cls(*map(np.array, zip(*nodes)))

    def leaves(self, node: int = 0) -> list[int]:
        """Return the leaves under ``node`` in depth-first order, keeping nearby leaves together."""
        leaf_ids, stack = [], [node]
        while stack:
            node = stack.pop()
            if self.first[node] == self.end[node]:
                leaf_ids.append(node)
            stack += range(self.first[node], self.end[node])
        return leaf_ids

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest child at each level."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            first, end = self.first[node], self.end[node]
            if first == end:
                leaves[rows] = node
            else:
                nearest = _nearest(vectors[rows], self.centres[first:end])
                stack += [
                    (first + child, rows[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, always expanding the node with the highest estimated inner product."""
        norm, queue = np.linalg.norm(query), [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            first, end = self.first[node], self.end[node]
            if first == end:
                yield node
            else:
                priorities = (
                    self.centres[first:end] @ query + norm * self.reach[first:end]
                )
                for entry in zip((-priorities).tolist(), range(first, end)):
                    heapq.heappush(queue, entry)


def _run_kmeans(
    points: np.ndarray, k: int, iterations: int, rng: np.random.Generator
) -> list:
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(iterations):
        labels = _nearest(points, centroids)
        clusters = [points[labels == label] for label in np.unique(labels)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * (points @ centroids.T)).argmin(axis=1)
