"""Array-backed binary trees with axis-aligned splits."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

NO_CHILD = -1

ChooseSplit = Callable[[np.ndarray, int], tuple[int, float] | None]


@dataclass(frozen=True, eq=False)
class SplitTree:
    """A binary tree rooted at node 0.

    A point is routed to ``low`` if its ``feature`` value is at most ``threshold``, and to ``high`` otherwise.
    """

    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, choose_split: ChooseSplit
    ) -> tuple["SplitTree", list[np.ndarray]]:
        """Build a tree by splitting each node until ``choose_split(points, depth)`` returns ``None``.

        Returns the tree and the row indices of each node.
        """
        node_rows = [np.arange(len(points))]
        depths = [0]
        nodes = []
        for rows, depth in zip(node_rows, depths):
            split = choose_split(
                points[rows] if depth else np.ascontiguousarray(points), depth
            )
            if split is None:
                nodes.append((0, 0.0, NO_CHILD, NO_CHILD))
                continue
            is_low = points[rows, split[0]] <= split[1]
            nodes.append((*split, len(node_rows), len(node_rows) + 1))
            node_rows += [rows[is_low], rows[~is_low]]
            depths += [depth + 1, depth + 1]
        return cls(*map(np.array, zip(*nodes))), node_rows

    def __len__(self) -> int:
        return len(self.low)

    @property
    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.low == NO_CHILD)

    def levels(self) -> list[np.ndarray]:
        """Return the internal nodes grouped by depth, starting at the root."""
        levels, nodes = [], np.zeros(1, dtype=np.intp)
        while len(nodes := nodes[self.low[nodes] != NO_CHILD]):
            levels.append(nodes)
            nodes = np.concatenate([self.low[nodes], self.high[nodes]])
        return levels

    def depths(self) -> np.ndarray:
        """Return the depth of each node, with the root at depth 0."""
        depths = np.zeros(len(self))
        for depth, nodes in enumerate(self.levels(), start=1):
            depths[self.low[nodes]] = depths[self.high[nodes]] = depth
        return depths

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each point is routed to."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.intp)
        for _ in self.levels():
            is_low = points[rows, self.feature[nodes]] <= self.threshold[nodes]
            children = np.where(is_low, self.low[nodes], self.high[nodes])
            nodes = np.where(children == NO_CHILD, nodes, children)
        return nodes
