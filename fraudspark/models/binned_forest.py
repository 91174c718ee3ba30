"""Histogram-based random forest training, for tables where per-row state for every tree would not fit in memory.

1. Each feature is discretized into quantile bins, whose edges are the candidate thresholds.
2. Rows with the same bins and label are indistinguishable to a tree, so they are aggregated into counts per *pattern*.
3. Bootstrapping samples each row Poisson(1) times, so a pattern of ``n`` rows is sampled Poisson(``n``) times.
4. All trees grow together, one pass per level: each block of patterns produces histograms for the pending nodes,
   Spark groups them by tree, and only the best splits are collected.

Block assignment and bootstrap draws depend only on the examples and the seed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from fraudspark.functions.blocks import downcast_unsigned, pack, unpacked
from fraudspark.functions.trees import NO_CHILD, SplitTree
from fraudspark.functions.vectors import to_vectors
from fraudspark.models.ensemble import Tree
from fraudspark.models.examples import Examples, iter_blocks
from fraudspark.runtime import materialize, materialize_and_observe

# Approximate number of rows sampled to compute bin edges. The square of max_bins is used if it is larger.
BIN_EDGE_SAMPLE_SIZE = 50_000
BLOCK_PATTERNS = 100_000
# Limit on histogram entries per tree and pass. Nodes that do not fit are deferred to a later pass.
HISTOGRAM_COUNTS = 2**18
# Node membership is tracked with bitsets down to this depth. Deeper levels have too many nodes for that to pay off.
BITSET_LEVELS = 9
CACHED_SPLITS = 2048

_SPLITS_SCHEMA = "tree bigint, splits binary"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True, eq=False)
class _GrowingTree(SplitTree):
    """Training state of a tree whose thresholds are bin indices. ``counts`` holds sampled class counts per node.

    ``waiting`` is the queue of nodes that may still split. ``tried`` holds the candidate features for the nodes at
    the front of that queue, which the next pass evaluates.
    """

    counts: np.ndarray
    waiting: np.ndarray
    tried: np.ndarray


@dataclass(frozen=True)
class BinnedForest:
    """Random forest trainer. ``min_leaf`` and ``min_split`` count sampled rows; ``weights`` are class weights."""

    n_trees: int
    max_depth: int
    features_per_split: int
    min_leaf: int
    min_split: int
    criterion: str
    bootstrap: bool
    weights: tuple[float, float]
    seed: int
    max_bins: int

    def grow(self, examples: Examples) -> tuple[list[Tree], int | None]:
        """Train the forest and return its trees and the smallest sample count of any internal node."""
        context = examples.blocks.sparkSession.sparkContext
        n_features = examples.n_features
        bin_edges = self._borders(examples)
        samples = self._samples(examples, bin_edges)
        root = np.zeros(1, dtype=int)
        root_fields = (
            root,
            root,
            root + NO_CHILD,
            root + NO_CHILD,
            np.zeros((1, 2)),
            root,
        )
        states = {
            tree: _GrowingTree(*root_fields, self._candidates(tree, root, n_features))
            for tree in range(self.n_trees)
        }

        while active := {
            tree: vars(state) for tree, state in states.items() if len(state.waiting)
        }:
            states_bc = context.broadcast(active)
            histograms = samples.mapInArrow(
                partial(self._histograms, states_bc), "tree int, counts binary"
            )
            by_tree = histograms.repartitionById(
                min(context.defaultParallelism, len(active)), "tree"
            ).groupBy("tree")
            best_splits = by_tree.applyInArrow(
                lambda group: self._best_splits(states_bc, group), _SPLITS_SCHEMA
            ).toArrow()
            states_bc.destroy()
            for tree, splits in zip(
                best_splits["tree"].to_pylist(), best_splits["splits"]
            ):
                states[tree] = self._extended(
                    tree, states[tree], n_features, *unpacked(splits)
                )

        trees, sizes = zip(
            *(self._finished(state, bin_edges) for state in states.values())
        )
        return list(trees), min(map(int, np.concatenate(sizes)), default=None)

    def _borders(self, examples: Examples) -> list[np.ndarray]:
        sample_fraction = max(BIN_EDGE_SAMPLE_SIZE, self.max_bins**2) / sum(
            examples.class_sizes
        )

        def sample_features(batches: Batches) -> Batches:
            rng = np.random.default_rng(self.seed)
            for inputs, _ in iter_blocks(batches):
                values = inputs[rng.random(len(inputs)) < sample_fraction].T
                yield pa.record_batch(
                    {"feature": np.arange(len(values)), "values": to_vectors(values)}
                )

        def compute_edges(sample: pa.Table) -> pa.Table:
            values = sample["values"].combine_chunks().flatten().to_numpy()
            return pa.table(
                {
                    "feature": sample["feature"][:1],
                    "values": [_compute_bin_edges(values, self.max_bins)],
                }
            )

        schema = "feature bigint, values array<double>"
        edges_df = (
            examples.blocks.mapInArrow(sample_features, schema)
            .groupBy("feature")
            .applyInArrow(compute_edges, schema)
        )
        return [np.array(values) for _, values in sorted(edges_df.collect())]

    def _samples(self, examples: Examples, bin_edges: list[np.ndarray]) -> DataFrame:
        """Build blocks of ``patterns``, each with the bootstrap ``draws`` for a shard of ``trees``.

        When there are few blocks, they are replicated across shards to use all cores.
        """
        code_type = np.min_scalar_type(self.max_bins - 1)

        def count_patterns(batches: Batches) -> Batches:
            for inputs, labels in iter_blocks(batches):
                bins = [
                    edges.searchsorted(values)
                    for edges, values in zip(bin_edges, inputs.T)
                ]
                codes = np.array([*bins, labels], dtype=code_type).T.copy()
                arrow_type = pa.binary(codes[0].nbytes)
                buffers = [None, pa.py_buffer(codes)]
                counts = (
                    pa.Array.from_buffers(arrow_type, len(codes), buffers)
                    .cast(pa.binary())
                    .value_counts()
                )
                yield pa.record_batch(counts.flatten(), ["pattern", "n_rows"])

        patterns = examples.blocks.mapInArrow(
            count_patterns, "pattern binary, n_rows bigint"
        ).groupBy("pattern")
        patterns, (n_patterns,) = materialize_and_observe(
            patterns.agg(F.sum("n_rows").alias("n_rows")), F.count("*")
        )
        n_blocks = math.ceil(n_patterns / BLOCK_PATTERNS)
        n_shards = min(
            max(patterns.sparkSession.sparkContext.defaultParallelism // n_blocks, 1),
            self.n_trees,
        )

        def sample_block(rows: pa.Table) -> pa.Table:
            rows, block = rows.sort_by("pattern"), rows["block"][0].as_py()
            codes = pack(
                np.frombuffer(b"".join(rows["pattern"].to_pylist()), code_type).reshape(
                    len(rows), -1
                )
            )
            sizes, shards = rows["n_rows"].to_numpy(), []
            for shard, trees in enumerate(
                np.array_split(np.arange(self.n_trees), n_shards)
            ):
                draws = [
                    pack(downcast_unsigned(self._draws(tree, block, sizes)))
                    for tree in trees
                ]
                shards.append(
                    {
                        "task": block * n_shards + shard,
                        "patterns": codes,
                        "trees": trees,
                        "draws": draws,
                    }
                )
            return pa.Table.from_pylist(shards)

        blocks = patterns.withColumn(
            "block", pmod(xxhash64("pattern"), n_blocks).cast("int")
        )
        schema = (
            "task bigint, patterns binary, trees array<bigint>, draws array<binary>"
        )
        samples = (
            blocks.repartitionById(n_blocks, "block")
            .groupBy("block")
            .applyInArrow(sample_block, schema)
        )
        return materialize(
            samples.repartitionById(n_blocks * n_shards, col("task").cast("int"))
        )

    def _draws(self, tree: int, block: int, sizes: np.ndarray) -> np.ndarray:
        return (
            np.random.default_rng([self.seed, tree, block, 1]).poisson(sizes)
            if self.bootstrap
            else sizes
        )

    def _candidates(
        self, tree: int, pending: np.ndarray, n_features: int
    ) -> np.ndarray:
        """Sample candidate features without replacement for each pending node that fits in the next pass."""
        n_candidates = min(self.features_per_split, n_features)
        n_nodes = min(
            len(pending), max(HISTOGRAM_COUNTS // (2 * n_candidates * self.max_bins), 1)
        )
        rng = np.random.default_rng([self.seed, tree, *pending[:1], 2])
        return rng.random((n_nodes, n_features)).argsort(axis=1)[:, :n_candidates]

    def _histograms(self, states_bc: Broadcast, batches: Batches) -> Batches:
        for batch in batches:
            for patterns, trees, draws in zip(
                batch["patterns"], batch["trees"].to_pylist(), batch["draws"]
            ):
                block = _PatternBlock(*unpacked(patterns), self.max_bins)
                for tree, tree_draws in zip(trees, draws.values):
                    if tree in states_bc.value:
                        counts = block.histogram(
                            _GrowingTree(**states_bc.value[tree]), *unpacked(tree_draws)
                        )
                        yield pa.record_batch(
                            {
                                "tree": np.int32([tree]),
                                "counts": [pack(downcast_unsigned(counts))],
                            }
                        )

    def _best_splits(self, states_bc: Broadcast, histograms: pa.Table) -> pa.Table:
        """Merge a tree's partial histograms and find the best split for each evaluated node.

        Per node, return whether it splits, the best feature and bin, and the low-child and total class counts.
        """
        tree = histograms["tree"][0].as_py()
        candidates = states_bc.value[tree]["tried"]
        counts = sum(
            unpacked(histogram)[0].astype(float) for histogram in histograms["counts"]
        )
        by_node = counts.reshape(-1, len(candidates), self.max_bins, 2).swapaxes(0, 1)
        low_counts = by_node.cumsum(axis=2).reshape(len(candidates), -1, 2)
        totals = low_counts[:, -1:]
        gains = (
            self._impurity(totals)
            - self._impurity(low_counts)
            - self._impurity(totals - low_counts)
        )
        sizes = low_counts.sum(axis=2)
        meets_min_leaf = np.minimum(sizes, sizes[:, -1:] - sizes) >= self.min_leaf
        # Children with the same class ratio have zero gain, regardless of floating-point error.
        gains[
            ~meets_min_leaf
            | (
                low_counts[..., 0] * totals[..., 1]
                == low_counts[..., 1] * totals[..., 0]
            )
        ] = 0
        nodes = np.arange(len(candidates))
        best = gains.argmax(axis=1)
        candidate_idx, bins = np.divmod(best, self.max_bins)
        splits = pack(
            gains[nodes, best] > 0,
            candidates[nodes, candidate_idx],
            bins,
            low_counts[nodes, best],
            totals[:, 0],
        )
        return pa.table({"tree": [tree], "splits": [splits]})

    def _impurity(self, counts: np.ndarray) -> np.ndarray:
        """Return the impurity of the weighted class counts, scaled by their total weight."""
        normal, fraud = (
            counts[..., label] * weight for label, weight in enumerate(self.weights)
        )
        total = np.where(normal + fraud > 0, normal + fraud, 1)
        if self.criterion == "gini":
            return 2 * normal * fraud / total
        return -sum(
            count * np.log2(np.where(count > 0, count / total, 1))
            for count in (normal, fraud)
        )

    def _extended(
        self, tree: int, state: _GrowingTree, n_features: int, *splits: np.ndarray
    ) -> _GrowingTree:
        is_split, features, bins, low_counts, totals = splits
        evaluated, deferred = np.split(state.waiting, [len(is_split)])
        parents = evaluated[is_split]
        children = len(state) + np.arange(2 * is_split.sum())
        feature, threshold = (
            np.pad(values, (0, len(children)))
            for values in (state.feature, state.threshold)
        )
        low, high = (
            np.append(side, np.full(len(children), NO_CHILD))
            for side in (state.low, state.high)
        )
        feature[parents], threshold[parents] = features[is_split], bins[is_split]
        low[parents], high[parents] = children[::2], children[1::2]
        counts = np.concatenate(
            [
                state.counts,
                np.stack([low_counts, totals - low_counts], axis=1)[is_split].reshape(
                    -1, 2
                ),
            ]
        )
        counts[evaluated] = totals

        below_max_depth = np.repeat(state.depths()[parents] + 1 < self.max_depth, 2)
        pending = np.append(
            deferred, children[below_max_depth & counts[children].all(axis=1)]
        )
        return _GrowingTree(
            feature,
            threshold,
            low,
            high,
            counts,
            pending,
            self._candidates(tree, pending, n_features),
        )

    def _finished(
        self, state: _GrowingTree, bin_edges: list[np.ndarray]
    ) -> tuple[Tree, np.ndarray]:
        """Return the pruned tree and the sample counts of its internal nodes.

        As with an MLlib tree, sibling leaves with the same prediction are merged, and then nodes smaller than
        ``min_split`` are collapsed into leaves.
        """
        weighted = state.counts * self.weights
        low = state.low.copy()
        high = state.high.copy()
        predictions = weighted.argmax(axis=1)
        for nodes in reversed(state.levels()):
            has_leaf_children = (low[low[nodes]] == NO_CHILD) & (
                low[high[nodes]] == NO_CHILD
            )
            redundant = nodes[
                has_leaf_children
                & (predictions[low[nodes]] == predictions[high[nodes]])
            ]
            low[redundant] = high[redundant] = NO_CHILD
        below_min_split = state.counts.sum(axis=1) < self.min_split
        low[below_min_split] = high[below_min_split] = NO_CHILD

        retained = np.setdiff1d([0, *low, *high], [NO_CHILD])
        is_split = low[retained] != NO_CHILD
        cover = weighted[retained].sum(axis=1)
        feature = state.feature[retained] * is_split
        threshold = np.zeros(len(retained))
        threshold[is_split] = [
            bin_edges[state.feature[node]][state.threshold[node]]
            for node in retained[is_split]
        ]
        children = (
            np.where(is_split, retained.searchsorted(side[retained]), NO_CHILD)
            for side in (low, high)
        )
        tree = Tree(
            feature,
            threshold,
            *children,
            cover,
            weighted[retained, 1] / np.where(cover > 0, cover, 1),
        )
        return tree, state.counts[retained[is_split]].sum(axis=1)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values as bin edges.

    With more than ``n_bins`` distinct values, keep only the midpoints nearest to evenly spaced quantiles.
    """
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    ranks = counts.cumsum()[:-1]
    if len(distinct) <= n_bins:
        return midpoints
    target_ranks = np.arange(1, n_bins) * len(values) / n_bins
    return midpoints[
        np.unique(((ranks[:-1] + ranks[1:]) / 2).searchsorted(target_ranks))
    ]


class _PatternBlock:
    """A block of patterns. Split results are cached as bitsets (eight patterns per byte) and shared across trees."""

    def __init__(self, codes: np.ndarray, n_bins: int):
        self._size, self._n_bins = len(codes), n_bins
        # Offset into a node's histogram for each feature and pattern: 2 * bin + label.
        self._places = (
            2 * codes[:, :-1].astype(np.min_scalar_type(2 * n_bins - 1)) + codes[:, -1:]
        ).ravel(order="F")
        self._above = lru_cache(CACHED_SPLITS)(
            lambda feature, threshold: np.packbits(codes[:, feature] > threshold)
        )

    def histogram(self, state: _GrowingTree, draws: np.ndarray) -> np.ndarray:
        """Return a flat array of sample counts by candidate feature, evaluated node, bin and label."""
        n_nodes, node_idx = len(state.tried), np.full(len(state), -1)
        node_idx[state.waiting[:n_nodes]] = np.arange(n_nodes)
        node_idx = node_idx.take(self.leaves_in(state))
        rows = np.flatnonzero((node_idx >= 0) & (draws > 0))
        node_idx, weights, stride = (
            node_idx.take(rows),
            draws.take(rows).astype(float),
            2 * self._n_bins,
        )
        offsets = (
            self._places.take(feature_starts.take(node_idx) + rows)
            for feature_starts in state.tried.T * self._size
        )
        starts = node_idx * stride
        return np.concatenate(
            [
                np.bincount(starts + row_offsets, weights, n_nodes * stride)
                for row_offsets in offsets
            ]
        )

    def leaves_in(self, tree: SplitTree) -> np.ndarray:
        """Return the leaf that each pattern reaches in a tree whose thresholds are bin indices."""
        levels = tree.levels()
        paths = np.zeros(self._size, dtype=np.min_scalar_type(2**BITSET_LEVELS - 1))
        # Both child pointers of a leaf point back to the leaf itself.
        children = np.where(
            tree.low == NO_CHILD, np.arange(len(tree)), [tree.low, tree.high]
        ).T
        bitsets = {0: np.packbits(paths == 0)}
        path_to_node = np.zeros(1, dtype=np.intp)
        for nodes in levels[:BITSET_LEVELS]:
            routed_high = np.zeros(math.ceil(self._size / 8), dtype=np.uint8)
            splits = np.column_stack(
                [nodes, tree.feature[nodes], tree.threshold[nodes], children[nodes]]
            )
            for node, feature, threshold, low, high in splits.tolist():
                bitsets[high] = bitsets[node] & self._above(feature, threshold)
                bitsets[low] = bitsets.pop(node) ^ bitsets[high]
                routed_high |= bitsets[high]
            paths = 2 * paths + np.unpackbits(routed_high, count=self._size)
            path_to_node = children[path_to_node].ravel()

        node_ids = path_to_node.take(paths)
        for _ in levels[BITSET_LEVELS:]:
            rows = np.flatnonzero(tree.low.take(node_ids) != NO_CHILD)
            nodes = node_ids.take(rows)
            bins = self._places.take(tree.feature.take(nodes) * self._size + rows) // 2
            node_ids[rows] = children.take(
                2 * nodes + (bins > tree.threshold.take(nodes))
            )
        return node_ids
