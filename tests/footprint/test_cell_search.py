"""Test that the search within a cell sorts only its results and keeps few candidates, even when all distances tie."""

import numpy as np

from fraudspark.functions import geometry
from fraudspark.functions.geometry import PointIndex
from tests import brute_force
from tests.footprint.support import record_calls


def test_sorts_only_final_results(monkeypatch):
    sort_calls = record_calls(monkeypatch, geometry, "nearest_first")
    points = np.random.default_rng(0).lognormal(10, 3, (2000, 4)) * [1, 0, 1, 0] + [
        0,
        0,
        0,
        7,
    ]
    actual = PointIndex(np.arange(2000), points, 9).search(
        points, np.full(2000, np.inf)
    )
    expected_ids, expected_distances = brute_force.nearest(points, points, 9)
    np.testing.assert_array_equal(actual.ids, expected_ids.ravel())
    np.testing.assert_array_equal(np.sqrt(actual.squared), expected_distances.ravel())
    assert [len(query_indices) for query_indices, *_ in sort_calls] == [9 * 2000]


def test_candidate_count_is_bounded_when_distances_tie(monkeypatch):
    sort_calls = record_calls(monkeypatch, geometry, "nearest_first")
    points = np.random.default_rng(0).random((5000, 2))
    far_queries = np.full((40, 2), 1e30)
    actual = PointIndex(np.arange(5000), points, 3).search(
        far_queries, np.full(40, np.inf)
    )
    assert actual.ids.tolist() == [0, 1, 2] * 40
    assert (
        max(len(query_indices) for query_indices, *_ in sort_calls)
        < 2 * 40 * geometry.LEAF_POINTS
    )
