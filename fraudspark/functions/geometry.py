"""Task-local nearest neighbour search using a k-d tree with bounding box pruning.

All distances are squared and summed one dimension at a time. This ensures that rounding never makes the distance to a
box exceed the distance to a point inside it, so pruning is exact and duplicate points tie exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fraudspark.functions.trees import NO_CHILD, SplitTree

LEAF_POINTS = 128
QUERIES_PER_BATCH = 256
PROBES_PER_PART = 16
CANDIDATES_PER_ENTRY = 3


class Neighbors(NamedTuple):
    """Flattened search results, where ``counts`` splits ``ids`` and ``squared`` into one list per query.

    ``limits`` holds each query's squared distance bound, beyond which no point can improve the result.
    """

    counts: np.ndarray
    ids: np.ndarray
    squared: np.ndarray
    limits: np.ndarray


def build_kd_tree(
    points: np.ndarray, leaf_size: int
) -> tuple[SplitTree, list[np.ndarray]]:
    """Build a k-d tree with about ``leaf_size`` points per leaf, splitting at the median of the highest-spread axis.

    Each side of a split gets at least a quarter of ``leaf_size`` points, so any single leaf can bound a search.
    """
    min_leaf_size = max(leaf_size // 4, 1)

    def choose_split(node_points: np.ndarray, _depth: int) -> tuple[int, float] | None:
        if len(node_points) <= leaf_size:
            return None
        lower, median, upper = np.sort(node_points, axis=0)[
            [min_leaf_size - 1, len(node_points) // 2, -min_leaf_size]
        ]
        deviations = node_points.clip(lower, upper)
        deviations -= median
        axis = int(np.abs(deviations, out=deviations).sum(axis=0).argmax())
        clipped = node_points[:, axis].clip(lower[axis], upper[axis])
        thresholds = clipped[clipped < upper[axis]]
        return (axis, min(median[axis], thresholds.max())) if len(thresholds) else None

    return SplitTree.grow(points, choose_split)


def spatial_order(points: np.ndarray) -> np.ndarray:
    """Return indices that order points by spatial locality, bisecting all partitions at once on each level."""
    n_levels = max(len(points).bit_length() - 3, 0)
    # Pad with indices that clip to the last point so that all partitions have the same size.
    order = np.arange(len(points) + -len(points) % 2**n_levels)
    columns = np.ascontiguousarray(points.T)
    for level in range(n_levels):
        partitions = order.reshape(2**level, -1)
        samples = columns.take(
            partitions.T[:: max(partitions.shape[1] // PROBES_PER_PART, 1)],
            axis=1,
            mode="clip",
        )
        axes = np.abs(np.diff(samples, axis=1)).sum(axis=1).argmax(axis=0)
        values = columns[axes[:, None], partitions.clip(max=len(points) - 1)]
        order = np.take_along_axis(partitions, values.argsort(axis=1), axis=1).ravel()
    return order[order < len(points)]


def nearest_first(
    query_indices: np.ndarray, squared: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return the indices that sort neighbour entries by query index, then distance, then id.

    The query index, the high bits of the distance and the entry index are packed into one integer key, which sorts
    many times faster than three separate keys. Only entries that tie on the key prefix are compared in full.
    """
    index_bits = len(query_indices).bit_length()
    query_bits = int(query_indices.max(initial=1)).bit_length()
    prefixes = (
        (query_indices << (63 - query_bits)) | (squared.view(np.int64) >> query_bits)
    ) >> index_bits
    keys = np.sort((prefixes << index_bits) | np.arange(len(query_indices)))
    order = keys & (2**index_bits - 1)
    prefixes = keys >> index_bits
    is_tied = np.zeros(len(query_indices), dtype=bool)
    is_tied[1:] = prefixes[1:] == prefixes[:-1]
    is_tied[:-1] |= is_tied[1:]
    tied = order[is_tied]
    order[is_tied] = tied[np.lexsort((ids[tied], squared[tied], query_indices[tied]))]
    return order


def first_k_mask(counts: np.ndarray, k: int) -> np.ndarray:
    """Return a mask selecting the first ``k`` entries of each flattened list, given the list lengths in ``counts``."""
    return np.arange(counts.sum()) < np.repeat(counts.cumsum() - counts + k, counts)


@dataclass(frozen=True, eq=False)
class BoxTree:
    """A split tree with the minimum bounding box of the points under each node."""

    tree: SplitTree
    lower: np.ndarray
    upper: np.ndarray

    @classmethod
    def around(
        cls, tree: SplitTree, leaves: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> "BoxTree":
        """Build all bounding boxes bottom-up from the bounds of the leaves."""
        boxes = cls(
            tree,
            np.full((len(tree), lower.shape[1]), np.inf),
            np.full((len(tree), lower.shape[1]), -np.inf),
        )
        boxes.lower[leaves], boxes.upper[leaves] = lower, upper
        for nodes in reversed(tree.levels()):
            boxes.lower[nodes] = np.minimum(
                boxes.lower[tree.low[nodes]], boxes.lower[tree.high[nodes]]
            )
            boxes.upper[nodes] = np.maximum(
                boxes.upper[tree.low[nodes]], boxes.upper[tree.high[nodes]]
            )
        return boxes

    def leaves_in_reach(
        self, points: np.ndarray, reach: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the ``points`` within squared distance ``reach`` of its bounding box."""
        stack = [(0, np.arange(len(points)), np.ascontiguousarray(points.T))]
        while stack:
            node, rows, coordinates = stack.pop()
            diffs = coordinates - coordinates.clip(
                self.lower[node, :, None], self.upper[node, :, None]
            )
            in_range = sum(diffs * diffs) <= reach[rows]
            if not in_range.any():
                continue
            if self.tree.low[node] == NO_CHILD:
                yield node, rows[in_range]
            else:
                active_queries = rows[in_range], coordinates.compress(in_range, axis=1)
                stack += [
                    (self.tree.low[node], *active_queries),
                    (self.tree.high[node], *active_queries),
                ]


class PointIndex:
    """A k-nearest neighbour index over a block of points. Ties are broken by the smaller id."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int):
        id_order = ids.argsort()
        self._ids = ids[id_order]
        self._points = points[id_order]
        self._k = k
        leaf_size = max(LEAF_POINTS, 4 * k)
        tree, node_rows = build_kd_tree(self._points, leaf_size)
        self._members = {
            leaf: (
                node_rows[leaf]
                if len(node_rows[leaf]) <= leaf_size
                else self._first_copies(node_rows[leaf])
            )
            for leaf in tree.leaves
        }
        lower = np.array(
            [self._points[rows].min(axis=0) for rows in self._members.values()]
        )
        upper = np.array(
            [self._points[rows].max(axis=0) for rows in self._members.values()]
        )
        self._boxes = BoxTree.around(tree, tree.leaves, lower, upper)

    def search(
        self, queries: np.ndarray, limits: np.ndarray, shrink_factor: float = 1.0
    ) -> Neighbors:
        """Return up to ``k`` nearest neighbours within each query's squared distance limit.

        A ``shrink_factor`` below 1 prunes boxes beyond that fraction of the squared search radius.
        """
        k = self._k
        columns = np.ascontiguousarray(queries.T)
        # The bounds only need distances, which are much faster to partition than (distance, id) pairs.
        best_distances = np.repeat(limits[:, None], k, axis=1)
        reach = limits * shrink_factor
        candidates = _NeighborCandidates(best_distances[:, -1], k)

        def search_leaf(leaf: int, query_indices: np.ndarray) -> None:
            point_indices = self._members[leaf]
            for start in range(0, len(query_indices), QUERIES_PER_BATCH):
                rows = query_indices[start : start + QUERIES_PER_BATCH]
                squared = _squared_distances(
                    columns.take(rows, axis=1), self._points[point_indices].T
                )
                merged = np.concatenate([best_distances[rows], squared], axis=1)
                merged.partition(k - 1, axis=1)
                best_distances[rows], reach[rows] = (
                    merged[:, :k],
                    merged[:, k - 1] * shrink_factor,
                )
                candidates.add(rows, point_indices, squared)

        query_leaves = self._boxes.tree.leaf_of(queries)
        leaf_order = query_leaves.argsort()
        leaves, starts = np.unique(query_leaves[leaf_order], return_index=True)
        for leaf, leaf_queries in zip(leaves, np.split(leaf_order, starts[1:])):
            search_leaf(leaf, leaf_queries)
        for leaf, nearby_queries in self._boxes.leaves_in_reach(queries, reach):
            search_leaf(leaf, nearby_queries[query_leaves[nearby_queries] != leaf])

        query_indices, point_indices, squared = candidates.best()
        counts = np.bincount(query_indices, minlength=len(queries))
        return Neighbors(
            counts, self._ids[point_indices], squared, best_distances[:, -1].copy()
        )

    def _first_copies(self, rows: np.ndarray) -> np.ndarray:
        """Keep the first ``k`` duplicates of each point, since later ones can never be nearest neighbours."""
        _, groups, sizes = np.unique(
            self._points[rows], axis=0, return_inverse=True, return_counts=True
        )
        return rows[groups.argsort(stable=True)[first_k_mask(sizes, self._k)]]


class _NeighborCandidates:
    """A buffer of candidate neighbours within the per-query ``bounds``, which the search tightens in place."""

    def __init__(self, bounds: np.ndarray, k: int):
        self._bounds, self._k = bounds, k
        self._parts = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
        self._n_added = 0

    def add(self, queries: np.ndarray, points: np.ndarray, squared: np.ndarray) -> None:
        """Add the entries of a distance matrix that are within the bounds.

        Many points can tie at a bound, so the buffer is pruned to the top ``k`` per query when it grows too large.
        """
        hits = np.flatnonzero(squared <= self._bounds[queries, None])
        rows = hits // len(points)
        self._parts.append(
            (
                queries.take(rows),
                points.take(hits - rows * len(points)),
                squared.take(hits),
            )
        )
        self._n_added += len(hits)
        if self._n_added > CANDIDATES_PER_ENTRY * self._k * len(self._bounds):
            self._parts, self._n_added = [self.best()], 0

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, point index and squared distance of each query's top ``k`` candidates, sorted."""
        queries, points, squared = map(np.concatenate, zip(*self._parts))
        in_range = np.flatnonzero(squared <= self._bounds.take(queries))
        queries = queries.take(in_range)
        points = points.take(in_range)
        squared = squared.take(in_range)
        top_k = nearest_first(queries, squared, points)[
            first_k_mask(np.bincount(queries), self._k)
        ]
        return queries.take(top_k), points.take(top_k), squared.take(top_k)


def _squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances, skipping constant dimensions. Both inputs have one row per dimension."""
    is_varying = (queries != points[:, :1]).any(axis=1) | (points != points[:, :1]).any(
        axis=1
    )
    # The dot product of (q, 1) and (1, -p) is exactly q - p, and matmul is much faster than an outer subtraction.
    left = np.ones((is_varying.sum(), queries.shape[1], 2))
    right = np.ones((is_varying.sum(), 2, points.shape[1]))
    left[:, :, 0], right[:, 1] = queries[is_varying], -points[is_varying]
    total = np.zeros((queries.shape[1], points.shape[1]))
    for query_terms, point_terms in zip(left, right):
        diffs = query_terms @ point_terms
        total += np.square(diffs, out=diffs)
    return total
