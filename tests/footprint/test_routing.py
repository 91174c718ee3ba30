"""Test that routing uses one Python worker and bounded batch sizes, regardless of cell nesting depth."""

import numpy as np
import pyarrow as pa

from fraudspark.operators import cells
from fraudspark.operators.cells import CellIndex, SearchSizes
from fraudspark.operators.neighbors import find_nearest_neighbors
from tests import brute_force
from tests.support import to_sorted_pandas, get_physical_plan, make_points_df

POINTS = np.random.default_rng(0).random((1000, 2))
NESTED_SEARCH_SIZES = SearchSizes(cell_rows=60, parts_per_split=4)


def test_all_levels_share_one_worker_and_replicate_rows_in_bounded_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "ROUTED_ROWS", 200)
    df = make_points_df(spark, POINTS)
    cell_index = CellIndex(df, NESTED_SEARCH_SIZES)
    assert get_physical_plan(cell_index.homes(df)).count("MapInArrow") == 1

    unbounded_queries = cells.Chain.of(
        df.coalesce(1).selectExpr("*", "0L AS cell", "9D AS reach")
    )
    batch_sizes = cell_index.in_reach(unbounded_queries).then(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    total_rows, max_batch_size = (
        batch_sizes.table().selectExpr("sum(n)", "max(n)").first()
    )
    assert (
        total_rows == 1000 * cell_index.rows.select("cell").distinct().count() > 4000
        and max_batch_size < 400
    )


def test_neighbor_search_in_nested_cells_matches_brute_force(spark):
    df = make_points_df(spark, POINTS)
    actual = to_sorted_pandas(
        find_nearest_neighbors(df, df, 5, sizes=NESTED_SEARCH_SIZES), "txn_id", "place"
    )
    np.testing.assert_array_equal(
        actual.neighbor_id,
        brute_force.nearest_neighbors_excluding_self(POINTS, 5)[0].ravel(),
    )
