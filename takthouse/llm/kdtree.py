"""An array-backed kd-tree with vectorized traversal for batches of points."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """A complete binary tree rooted at node 1. Node `n` has children `2n` and `2n + 1`; leaves partition the space."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: float) -> "KdTree":
        """Build a tree with at least `min_leaves` leaves, splitting at the median of the highest-variance axis."""
        depth = math.ceil(math.log2(max(min_leaves, 1)))
        axes = np.zeros(1 << depth, np.int64)
        thresholds = np.full(1 << depth, np.inf)
        points_by_node = {1: points}
        for node in range(1, 1 << depth):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                thresholds[node] = np.median(node_points[:, axes[node]])
            is_right = node_points[:, axes[node]] > thresholds[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(depth, axes, thresholds)

    @property
    def leaves(self) -> int:
        return 1 << self.depth

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - self.leaves

    def leaves_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find all leaves within each point's radius, returning point indices, leaf indices and squared distances."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        offsets = np.zeros_like(points)
        for _ in range(self.depth):
            split_offset = points[rows, self.axes[nodes]] - self.cuts[nodes]
            near_child = 2 * nodes + (split_offset > 0)
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(rows)), self.axes[nodes]] = split_offset
            visit_far = np.vecdot(far_offsets, far_offsets) <= squared_radii[rows]
            rows = np.concatenate([rows, rows[visit_far]])
            nodes = np.concatenate([near_child, near_child[visit_far] ^ 1])
            offsets = np.concatenate([offsets, far_offsets[visit_far]])
        return rows, nodes - self.leaves, np.vecdot(offsets, offsets)
