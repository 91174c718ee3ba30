"""Test that cell planning needs little memory beyond the sample, the largest input a search sends to one worker."""

import tracemalloc

import numpy as np

from fraudspark.functions.geometry import build_kd_tree


def test_kd_tree_build_allocates_less_than_twice_the_sample_size():
    sample = np.random.default_rng(0).normal(size=(32_000, 14))
    tracemalloc.start()
    try:
        tree, members = build_kd_tree(sample, 1300)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * sample.nbytes
    assert all(990 < len(members[leaf]) < 1010 for leaf in tree.leaves)
