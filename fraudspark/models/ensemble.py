"""Array-based tree ensembles and batch inference."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from fraudspark.functions.trees import SplitTree

MAX_TABLE_BYTES = 64 * 2**20
ROWS_PER_BATCH = 128
WORD_BITS = 64


@dataclass(frozen=True, eq=False)
class Tree(SplitTree):
    """A decision tree. ``cover`` is the total training weight at each node and ``value`` is the node's output."""

    cover: np.ndarray
    value: np.ndarray


class Ensemble:
    """An ensemble that averages the outputs of its trees."""

    def __init__(self, trees: Sequence[Tree], n_features: int):
        self.trees = tuple(trees)
        self.n_features = n_features

    def __reduce__(self) -> tuple:
        return Ensemble, (self.trees, self.n_features)

    def mean_value(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's mean leaf value across all trees."""
        if self._table is None:
            return sum(tree.value[tree.leaf_of(inputs)] for tree in self.trees) / len(
                self.trees
            )
        return self._table.total(inputs) / len(self.trees)

    def expected_value(self) -> float:
        """Return the mean output over the training rows."""
        return float(
            np.mean(
                [
                    np.average(t.value[t.leaves], weights=t.cover[t.leaves])
                    for t in self.trees
                ]
            )
        )

    def cuts(self) -> list[np.ndarray]:
        """Return each feature's distinct split thresholds across all trees, in ascending order."""
        features = np.concatenate(
            [np.delete(tree.feature, tree.leaves) for tree in self.trees]
        )
        thresholds = np.concatenate(
            [np.delete(tree.threshold, tree.leaves) for tree in self.trees]
        )
        return [
            np.unique(thresholds[features == feature])
            for feature in range(self.n_features)
        ]

    @cached_property
    def _table(self) -> "_LeafTable | None":
        thresholds = self.cuts()
        n_words = [-(-len(tree.leaves) // WORD_BITS) for tree in self.trees]
        fits_in_memory = sum(map(len, thresholds)) * sum(n_words) * 8 <= MAX_TABLE_BYTES
        return _LeafTable(self.trees, thresholds, n_words) if fits_in_memory else None


class _LeafTable:
    """A lookup table that finds a row's leaf in all trees at once, several times faster than tree traversal.

    Each leaf maps to one bit. For each feature and each bin between its thresholds, the table stores a
    bitmask of the reachable leaves. The bitwise AND of a row's masks has one set bit per tree
    (based on Lucchese et al., SIGIR 2015).
    """

    def __init__(
        self, trees: Sequence[Tree], thresholds: list[np.ndarray], n_words: list[int]
    ):
        offsets = np.cumsum([0, *n_words])
        positions = np.concatenate(
            [
                WORD_BITS * offset + np.arange(len(t.leaves))
                for t, offset in zip(trees, offsets)
            ]
        )
        words, bits = np.divmod(positions, WORD_BITS)
        lower, upper = np.concatenate(
            [_leaf_intervals(tree, len(thresholds)) for tree in trees], axis=1
        )

        # A word with no set bits maps to index 64, whose value is 0.
        self._values = np.zeros((offsets[-1], WORD_BITS + 1))
        self._values[words, bits] = np.concatenate(
            [tree.value[tree.leaves] for tree in trees]
        )
        self._cuts, self._reachable = thresholds, []
        for feature, edges in enumerate(thresholds):
            bit_flips = np.zeros((len(edges) + 2, offsets[-1]), dtype=np.uint64)
            for bins in (
                edges.searchsorted(lower[:, feature], "right"),
                edges.searchsorted(upper[:, feature]) + 1,
            ):
                np.bitwise_xor.at(
                    bit_flips, (bins, words), np.uint64(1) << bits.astype(np.uint64)
                )
            self._reachable.append(np.bitwise_xor.accumulate(bit_flips, axis=0))

    def total(self, inputs: np.ndarray) -> np.ndarray:
        feature_bins = [
            edges.searchsorted(column) for edges, column in zip(self._cuts, inputs.T)
        ]
        word_starts = np.arange(len(self._values)) * (WORD_BITS + 1)
        totals = np.empty(len(inputs))
        for start in range(0, len(inputs), ROWS_PER_BATCH):
            rows = slice(start, start + ROWS_PER_BATCH)
            leaf_masks = self._reachable[0].take(feature_bins[0][rows], axis=0)
            for table, bins in zip(self._reachable[1:], feature_bins[1:]):
                leaf_masks &= table.take(bins[rows], axis=0)
            totals[rows] = self._values.take(
                word_starts + np.bitwise_count(leaf_masks - np.uint64(1))
            ).sum(axis=1)
        return totals


def _leaf_intervals(tree: Tree, n_features: int) -> np.ndarray:
    """Return the exclusive lower and inclusive upper bound of each feature for each leaf."""
    lower, upper = bounds = np.empty((2, len(tree), n_features))
    lower[0], upper[0] = -np.inf, np.inf
    for nodes in tree.levels():
        left = tree.low[nodes]
        right = tree.high[nodes]
        feature = tree.feature[nodes]
        bounds[:, left] = bounds[:, right] = bounds[:, nodes]
        upper[left, feature] = lower[right, feature] = tree.threshold[nodes].clip(
            *bounds[:, nodes, feature]
        )
    return bounds[:, tree.leaves]
