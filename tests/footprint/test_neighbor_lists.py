"""Test that neighbour lists use little storage and give exact results."""

from functools import partial

import numpy as np

from fraudspark.functions.geometry import PointIndex
from fraudspark.models import local_outliers
from fraudspark.operators import lookups
from fraudspark.operators.cells import SearchSizes
from fraudspark.operators.neighbors import NeighborIndex
from tests import brute_force
from tests.footprint.support import measure_checkpoint_bytes
from tests.support import to_sorted_pandas, make_points_df

POINTS = np.random.default_rng(0).normal(size=(3000, 3)).round(1)
# Size of a single copy of 36 ids and distances per point.
UNCOMPRESSED_LIST_BYTES = len(POINTS) * 36 * 16


def assert_exact_within_storage_limit(
    spark, monkeypatch, compute_factors, expected
) -> None:
    monkeypatch.setattr(
        local_outliers,
        "NeighborIndex",
        partial(NeighborIndex, sizes=SearchSizes(cell_rows=700)),
    )
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 20_000)

    def assert_factors_match():
        np.testing.assert_allclose(
            to_sorted_pandas(
                compute_factors(make_points_df(spark, POINTS)), "txn_id"
            ).lof,
            expected.lof,
            rtol=1e-9,
        )

    assert (
        0
        < measure_checkpoint_bytes(spark, assert_factors_match)
        < 0.6 * UNCOMPRESSED_LIST_BYTES
    )


def test_point_index_drops_excess_duplicates():
    index = PointIndex(np.arange(5000), np.ones((5000, 2)), 3)
    assert [members.tolist() for members in index._members.values()] == [[0, 1, 2]]


def test_outlier_factors_for_training_rows(spark, monkeypatch):
    assert_exact_within_storage_limit(
        spark,
        monkeypatch,
        local_outliers.outlier_factors,
        brute_force.outlier_factors(POINTS, 35),
    )


def test_novelty_factors_for_all_rows_against_training_subset(spark, monkeypatch):
    def compute_factors(df):
        return local_outliers.compute_novelty_factors_within(df, df.txn_id < 2100)

    assert_exact_within_storage_limit(
        spark,
        monkeypatch,
        compute_factors,
        brute_force.outlier_factors(POINTS[:2100], 35, POINTS),
    )


def test_novelty_factors_for_new_rows_that_reuse_training_ids(spark, monkeypatch):
    def compute_factors(df):
        return local_outliers.compute_novelty_factors(
            make_points_df(spark, POINTS[2100:]), df.where("txn_id < 2100")
        )

    assert_exact_within_storage_limit(
        spark,
        monkeypatch,
        compute_factors,
        brute_force.outlier_factors(POINTS[:2100], 35, POINTS[2100:]),
    )


def test_outlier_factors_are_exact_with_negligible_slack(spark, monkeypatch):
    points = np.random.default_rng(1).normal(size=POINTS.shape)

    def compute_factors(_df):
        return local_outliers.outlier_factors(
            make_points_df(spark, points[:, :2]), slack=1e-9
        )

    assert_exact_within_storage_limit(
        spark,
        monkeypatch,
        compute_factors,
        brute_force.outlier_factors(points[:, :2], 35),
    )
