"""Test that scoring new rows reuses the cells materialized during fitting."""

import numpy as np

from fraudspark.models.local_outliers import compute_novelty_factors
from fraudspark.operators import neighbors
from tests import brute_force
from tests.footprint.support import record_calls
from tests.support import to_sorted_pandas, make_points_df


def test_training_rows_are_partitioned_into_cells_once(spark, monkeypatch):
    partition_calls = record_calls(monkeypatch, neighbors, "by_unit")
    train_points, query_points = np.split(
        np.random.default_rng(0).normal(size=(400, 2)), [300]
    )
    actual = to_sorted_pandas(
        compute_novelty_factors(
            make_points_df(spark, query_points), make_points_df(spark, train_points)
        ),
        "txn_id",
    )
    np.testing.assert_allclose(
        actual.lof,
        brute_force.outlier_factors(train_points, 35, query_points).lof,
        rtol=1e-9,
    )
    assert len(partition_calls) == 1
