"""Test that patterns are routed through trees during training using bitsets shared by all trees."""

import numpy as np
import pytest

from fraudspark.functions.trees import SplitTree
from fraudspark.models.binned_forest import _PatternBlock

CODES = (
    np.random.default_rng(0)
    .integers([200, 200, 200, 2], size=(3001, 4))
    .astype(np.uint8)
)


def make_unbalanced_tree(max_depth: int) -> SplitTree:
    def choose_split(codes, depth):
        return (
            (depth % 3, int(np.quantile(codes[:, depth % 3], 0.3)))
            if depth < max_depth and len(codes) > 9
            else None
        )

    tree, _ = SplitTree.grow(CODES, choose_split)
    return SplitTree(tree.feature, tree.threshold.astype(int), tree.low, tree.high)


@pytest.mark.parametrize("depth", [0, 1, 9, 14])
def test_bitset_routing_matches_tree_traversal(depth):
    tree = make_unbalanced_tree(depth)
    np.testing.assert_array_equal(
        _PatternBlock(CODES, 200).leaves_in(tree), tree.leaf_of(CODES)
    )


def test_split_evaluations_are_cached_across_trees():
    patterns = _PatternBlock(CODES, 200)
    patterns.leaves_in(make_unbalanced_tree(6))
    n_cache_misses = patterns._above.cache_info().misses
    patterns.leaves_in(make_unbalanced_tree(5))
    assert patterns._above.cache_info().misses == n_cache_misses
