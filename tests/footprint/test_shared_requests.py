"""Density and outlier factor computations reuse the same lookup requests and neighbor list shuffle."""

import re
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import expr

from fraudspark.models import local_outliers
from fraudspark.models.local_outliers import compute_novelty_factors, outlier_factors
from fraudspark.operators import cells, lookups
from fraudspark.operators.cells import SearchSizes
from fraudspark.operators.neighbors import NeighborIndex
from fraudspark.operators.raw_features import with_raw_inputs
from tests import brute_force
from tests.footprint.support import record_calls, random_transactions
from tests.support import to_sorted_pandas, get_physical_plan, make_points_df

POINTS = np.random.default_rng(0).normal(size=(900, 3)).round(1)


@pytest.fixture(autouse=True)
def too_many_rows_to_broadcast(monkeypatch):
    sizes = SearchSizes(cell_rows=200, sample_per_part=40, slice_rows=300)
    monkeypatch.setattr(
        local_outliers, "NeighborIndex", partial(NeighborIndex, sizes=sizes)
    )
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 15_000)


@pytest.mark.parametrize(
    ("n_copies", "at_once"), [(0, 128), (400, 2)], ids=["even", "crowded"]
)
def test_materializes_requests_once_and_reuses_neighbor_list_shuffle(
    spark, monkeypatch, n_copies, at_once
):
    monkeypatch.setattr(local_outliers, "REQUESTS_AT_ONCE", at_once)
    materialize_calls = record_calls(monkeypatch, cells, "materialize")
    points = np.concatenate([POINTS, np.zeros((n_copies, 3))])
    factors_df = outlier_factors(make_points_df(spark, points), 9)
    actual = [values for _, *values in sorted(factors_df.collect())]
    np.testing.assert_allclose(
        actual, brute_force.outlier_factors(points, 9), rtol=1e-9
    )
    assert sum("wanted" in df.columns for (df,) in materialize_calls) == 1
    assert re.search(r"ReusedExchange \[[^\]]*lists#", get_physical_plan(factors_df))


@pytest.mark.parametrize(("broadcast_bytes", "n_stored"), [(15_000, 0), (0, 1)])
def test_materializes_densities_only_when_read_twice(
    spark, monkeypatch, broadcast_bytes, n_stored
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    materialize_calls = record_calls(monkeypatch, local_outliers, "materialize")
    actual = to_sorted_pandas(
        outlier_factors(make_points_df(spark, POINTS), 9), "txn_id"
    )
    np.testing.assert_allclose(
        actual.lof, brute_force.outlier_factors(POINTS, 9).lof, rtol=1e-9
    )
    assert len(materialize_calls) == n_stored


def test_handles_nulls_duplicate_rows_and_empty_input(spark):
    null_exprs = {
        "step": expr("IF(txn_id % 7 = 0, NULL, step)"),
        "type": expr("IF(txn_id % 5 = 0, NULL, type)"),
    }
    transactions_df = random_transactions(spark, 600).withColumns(null_exprs)
    ids, points = (
        values.repeat(2, axis=0)
        for values in brute_force.raw_points(
            to_sorted_pandas(transactions_df, "txn_id")
        )
    )
    features_df = with_raw_inputs(transactions_df.union(transactions_df))
    actual = to_sorted_pandas(outlier_factors(features_df), "txn_id")
    np.testing.assert_array_equal(actual.pop("txn_id"), ids)
    np.testing.assert_allclose(
        actual, brute_force.outlier_factors(points, 35), rtol=1e-9
    )
    assert compute_novelty_factors(
        features_df.where("txn_id < 0"), features_df
    ).isEmpty()
