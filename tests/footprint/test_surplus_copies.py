"""Neighbor search with slack excludes excess duplicates from the candidates without copying the corpus."""

import numpy as np

from fraudspark.operators.cells import SearchSizes
from fraudspark.operators.neighbors import NeighborIndex
from tests.footprint.support import measure_checkpoint_bytes
from tests.support import to_sorted_pandas, make_points_df

DISTINCT_POINTS = np.random.default_rng(0).normal(size=(3000, 4))


def test_checkpoint_size_with_slack_is_close_to_exact_search(spark):
    points_df = make_points_df(
        spark, np.concatenate([DISTINCT_POINTS, DISTINCT_POINTS[:3].repeat(20, axis=0)])
    )
    exact_search_bytes = measure_checkpoint_bytes(
        spark, lambda: NeighborIndex(points_df, 6).neighborhoods()
    )
    assert (
        measure_checkpoint_bytes(
            spark, lambda: NeighborIndex(points_df, 6, slack=1).neighborhoods()
        )
        < 1.3 * exact_search_bytes
    )


def test_excess_duplicates_are_queried_but_not_returned_as_neighbors(spark):
    points_df = make_points_df(
        spark, np.concatenate([DISTINCT_POINTS, np.tile(DISTINCT_POINTS[:9], (60, 1))])
    )
    capped_df = points_df.where(points_df.txn_id < 3000 + 5 * 9)
    sizes = SearchSizes(cell_rows=800)
    actual = to_sorted_pandas(NeighborIndex(points_df, 6, 2, sizes).search(), "txn_id")
    expected = to_sorted_pandas(
        NeighborIndex(capped_df, 6, 2, sizes).search(points_df), "txn_id"
    )
    np.testing.assert_array_equal(np.stack(actual.ids), np.stack(expected.ids))


def test_work_unit_size_is_bounded_with_many_small_duplicate_groups(spark):
    points_df = make_points_df(spark, DISTINCT_POINTS[:20].repeat(100, axis=0))
    neighborhoods = NeighborIndex(
        points_df, 3, 1, SearchSizes(cell_rows=400, slice_rows=400)
    ).neighborhoods()
    assert (
        neighborhoods.n_queries == 2000
        and neighborhoods.rows.selectExpr("max(n_queries)").first()[0] < 500
    )
