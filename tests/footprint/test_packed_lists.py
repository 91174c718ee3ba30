"""Test that neighbour lists are packed losslessly into less than one byte per entry."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from fraudspark.functions.geometry import nearest_first, spatial_order
from fraudspark.functions.neighborhoods import Neighborhood
from fraudspark.models import local_outliers
from fraudspark.operators import lookups
from fraudspark.operators.cells import SearchSizes
from fraudspark.operators.neighbors import NeighborIndex
from tests import brute_force
from tests.support import to_sorted_pandas, make_points_df


def test_packed_lists_use_less_than_one_byte_per_entry(spark):
    df = make_points_df(spark, np.random.default_rng(0).normal(size=(4000, 3)))
    (n_bytes,) = (
        NeighborIndex(df, 36)
        .neighborhoods()
        .rows.selectExpr("sum(length(lists))")
        .first()
    )
    assert n_bytes < 0.75 * 36 * 4000


@pytest.mark.parametrize("n_points", [1, 300, 70_000])
def test_packing_round_trip_preserves_lists_and_farthest_neighbors(n_points):
    rng = np.random.default_rng(0)
    ids = rng.permutation(n_points)
    points = rng.random((n_points, 2))
    counts = rng.integers(1, 9, 500)
    query_indices, neighbor_indices = (
        rng.integers(n_points, size=size) for size in (500, counts.sum())
    )
    original = Neighborhood(
        ids, points, ids % 3, query_indices, counts, neighbor_indices
    )
    (unpacked,) = Neighborhood.all_in(pa.Table.from_pylist([original.packed()]))
    np.testing.assert_array_equal(unpacked.ordered(), original.ordered())
    np.testing.assert_array_equal(unpacked.limits(1), original.limits(1))
    np.testing.assert_array_equal(np.sort(spatial_order(points)), np.arange(n_points))


def test_neighbors_are_sorted_by_full_precision_distance():
    rng = np.random.default_rng(0)
    query_indices = rng.integers(50, size=5000)
    ids = rng.permutation(5000) - 100
    sq_distances = rng.choice(
        [0, 5e-324, 1, np.nextafter(1, 2), 1e308, np.inf, *rng.random(90)], 5000
    )
    np.testing.assert_array_equal(
        nearest_first(query_indices, sq_distances, ids),
        np.lexsort((ids, sq_distances, query_indices)),
    )


def test_cell_with_many_requests_processes_them_in_batches(spark, monkeypatch):
    sizes = SearchSizes(cell_rows=150, slice_rows=100)
    monkeypatch.setattr(
        local_outliers, "NeighborIndex", partial(NeighborIndex, sizes=sizes)
    )
    monkeypatch.setattr(local_outliers, "REQUESTS_AT_ONCE", 3)
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 10_000)
    points = np.random.default_rng(0).normal(size=(700, 2)).round(1)
    df = make_points_df(spark, points)
    actual = to_sorted_pandas(
        local_outliers.compute_novelty_factors_within(df, df.txn_id < 500, 9), "txn_id"
    )
    np.testing.assert_allclose(
        actual.lof, brute_force.outlier_factors(points[:500], 9, points).lof, rtol=1e-9
    )
