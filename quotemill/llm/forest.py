"""Random projection forest for maximum inner product search.

Vectors are augmented with one extra coordinate that places them on a sphere, where the largest inner product
corresponds to the smallest distance (Bachrach et al., 2014). Each tree level projects onto one random direction, and
each node splits its points at the median. The forest stores only directions and thresholds; the vectors stay in Spark.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from quotemill.llm.vectors import unit_rows

_POINTS_PER_MEDIAN = 8


def _project_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    directions = unit_rows(vectors)
    scaled_norms = np.minimum(
        (directions * vectors).sum(axis=1, keepdims=True) / radius, 1.0
    )
    return np.hstack([directions * scaled_norms, np.sqrt(1 - scaled_norms**2)])


def _compute_group_medians(
    values: np.ndarray, groups: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the median of each group. An empty group takes its value from the neighbouring groups."""
    sorted_values = values[np.lexsort((values, groups))]
    sizes = np.bincount(groups, minlength=num_groups)
    starts = np.cumsum(sizes) - sizes
    return (
        sorted_values.take(starts + (sizes - 1) // 2, mode="clip")
        + sorted_values.take(starts + sizes // 2, mode="clip")
    ) / 2


@dataclass(frozen=True)
class Forest:
    """Random projection trees, with ``directions`` indexed by tree and level, and ``thresholds`` by tree and node.

    Node ``n`` has children ``2n`` and ``2n + 1``.
    """

    directions: np.ndarray
    thresholds: np.ndarray
    radius: float

    @staticmethod
    def fit(sample: np.ndarray, trees: int, depth: int, seed: int) -> "Forest":
        """Fit a forest to a sample. At levels too deep for the sample size, nodes use the median of an ancestor's points."""
        radius = float((unit_rows(sample) * sample).sum(axis=1).max())
        points = _project_to_sphere(sample, radius)
        random_vectors = np.random.default_rng(seed).standard_normal(
            (trees * depth, points.shape[1])
        )
        directions = unit_rows(random_vectors).reshape(trees, depth, -1)
        max_unpooled_level = max(1, len(points) // _POINTS_PER_MEDIAN).bit_length() - 1
        thresholds = np.zeros((trees, 1 << depth), dtype=np.float32)
        for tree in range(trees):
            node_offsets = np.zeros(len(points), dtype=np.int64)
            for level, projections in enumerate(directions[tree] @ points.T):
                pooled_levels = max(0, level - max_unpooled_level)
                medians = _compute_group_medians(
                    projections,
                    node_offsets >> pooled_levels,
                    1 << (level - pooled_levels),
                )
                thresholds[tree, 1 << level : 2 << level] = np.repeat(
                    medians, 1 << pooled_levels
                )
                node_offsets = 2 * node_offsets + (
                    projections > thresholds[tree, (1 << level) + node_offsets]
                )
        return Forest(directions, thresholds, radius)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree. Leaf ids are unique across the forest."""
        tree_ids = np.arange(len(self.thresholds))
        leaves_per_tree = self.thresholds.shape[1]
        points = _project_to_sphere(vectors, self.radius)
        nodes = np.ones((len(vectors), len(tree_ids)), dtype=np.int64)
        for directions in self.directions.swapaxes(0, 1):
            nodes = 2 * nodes + (
                points @ directions.T > self.thresholds[tree_ids, nodes]
            )
        return (nodes + (tree_ids - 1) * leaves_per_tree).astype(np.int32)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order. A single priority queue holds the unexplored branches of all trees,
        ordered by the sum of squared distances to the hyperplanes that the query must cross to reach them.
        """
        leaves_per_tree = self.thresholds.shape[1]
        get_threshold = self.thresholds.item
        projections = (self.directions[:, :, :-1] @ unit_rows(query[None])[0]).tolist()
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                margin = projections[tree][node.bit_length() - 1] - get_threshold(
                    tree, node
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * leaves_per_tree
