"""A kd-tree for batched range queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class KdTree:
    """Recursively splits ``points`` at the median of the widest dimension into leaves of at most ``leaf_size``."""

    def __init__(
        self, points: np.ndarray, leaf_size: int, indices: np.ndarray | None = None
    ):
        self._members = np.arange(len(points)) if indices is None else indices
        node_points = points[self._members]
        self._low = node_points.min(axis=0)
        self._high = node_points.max(axis=0)
        self._children: list[KdTree] = []
        if len(node_points) > leaf_size:
            sorted_indices = self._members[
                np.argsort(
                    node_points[:, np.argmax(self._high - self._low)], kind="stable"
                )
            ]
            self._children = [
                KdTree(points, leaf_size, half)
                for half in np.array_split(sorted_indices, 2)
            ]

    def leaves_within(
        self, centres: np.ndarray, squared_radii: np.ndarray, query_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each leaf within the radius of any query, yield the indices of those queries and of the leaf's points."""
        box_offsets = centres[query_indices] - np.clip(
            centres[query_indices], self._low, self._high
        )
        query_indices = query_indices[
            (box_offsets * box_offsets).sum(axis=1) <= squared_radii[query_indices]
        ]
        if len(query_indices) and not self._children:
            yield query_indices, self._members
        for child in self._children if len(query_indices) else ():
            yield from child.leaves_within(centres, squared_radii, query_indices)
