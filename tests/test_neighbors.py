"""Tests for nearest-neighbour search and Local Outlier Factor (LOF) against brute-force references."""

from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudspark.functions.geometry import PointIndex
from fraudspark.models import local_outliers
from fraudspark.models.local_outliers import compute_novelty_factors, outlier_factors
from fraudspark.operators import lookups, neighbors
from fraudspark.operators.cells import CellIndex, SearchSizes, meet_in_cells
from fraudspark.operators.neighbors import (
    DEFAULT_SLACK,
    NeighborIndex,
    find_nearest_neighbors,
)
from fraudspark.queries import anomalies
from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_sorted_pandas,
    make_points_df,
    override_spark_conf,
)

MANY_CELLS = SearchSizes(cell_rows=40, sample_per_part=8)
NESTED_CELLS = SearchSizes(cell_rows=90, parts_per_split=4, slice_rows=150)


def make_skewed_grid_points(n_rows: int, seed: int = 0, n_dims: int = 3) -> np.ndarray:
    """Generate points with many distance ties, a few extreme outliers, and one point repeated in about a third of rows."""
    rng = np.random.default_rng(seed)
    points = np.round(rng.standard_cauchy((n_rows, n_dims)) * 2)
    points[rng.random(n_rows) < 1 / 3] = 1.0
    return points


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.integers(0, 10**6), st.integers(1, 1500), st.integers(1, 40), st.integers(1, 12)
)
def test_point_index_search_matches_brute_force(seed, n_rows, k, n_dims):
    points = make_skewed_grid_points(n_rows, seed, n_dims) / 10
    queries = make_skewed_grid_points(50, seed + 1, n_dims) / 10
    shuffled_ids = np.random.default_rng(seed).permutation(n_rows)
    actual = PointIndex(shuffled_ids, points[shuffled_ids], k).search(
        queries, np.full(50, np.inf)
    )

    ids, distances = brute_force.nearest(queries, points, min(k, n_rows))
    np.testing.assert_array_equal(actual.ids, ids.ravel())
    np.testing.assert_array_equal(np.sqrt(actual.squared), distances.ravel())


@pytest.mark.parametrize(
    ("sizes", "broadcast_bytes"),
    [(SearchSizes(), 2**20), (MANY_CELLS, 2**20), (NESTED_CELLS, 0)],
    ids=["one cell", "many cells", "nested cells without broadcasts"],
)
def test_search_is_exact_across_cell_configurations(
    spark, monkeypatch, sizes, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    points = make_skewed_grid_points(1200)
    df = make_points_df(spark, points)
    actual = to_sorted_pandas(
        find_nearest_neighbors(df, df, 7, sizes=sizes), "txn_id", "place"
    )

    ids, distances = brute_force.nearest_neighbors_excluding_self(points, 7)
    np.testing.assert_array_equal(actual.place, np.tile(np.arange(1, 8), 1200))
    np.testing.assert_array_equal(actual.neighbor_id, ids.ravel())
    np.testing.assert_array_equal(actual.distance, distances.ravel())


def test_search_scales_to_a_thousand_cells(spark):
    points = np.random.default_rng(1).normal(size=(4096, 2))
    df = make_points_df(spark, points)
    sizes = SearchSizes(cell_rows=4)
    actual = to_sorted_pandas(find_nearest_neighbors(df, df, 1, sizes=sizes), "txn_id")
    np.testing.assert_array_equal(
        actual.neighbor_id,
        brute_force.nearest_neighbors_excluding_self(points, 1)[0].ravel(),
    )


def test_cell_size_is_bounded_and_probe_count_scales_linearly(spark, monkeypatch):
    probe_counts = []

    def meet_in_cells_spy(probes_df, *args):
        probe_counts[-1] += probes_df.count()
        return meet_in_cells(probes_df, *args)

    monkeypatch.setattr(neighbors, "meet_in_cells", meet_in_cells_spy)
    sizes = SearchSizes(cell_rows=100, parts_per_split=16)
    for n_rows in (1500, 12_000):
        df = make_points_df(spark, np.random.default_rng(3).random((n_rows, 2)))
        probe_counts.append(0)
        NeighborIndex(df, 3, sizes=sizes).search(df)
    assert probe_counts[1] < 1.2 * 8 * probe_counts[0] and probe_counts[1] < 2 * 12_000
    assert (
        max(
            size
            for _, size in CellIndex(df, sizes).rows.groupBy("cell").count().collect()
        )
        <= 200
    )


@pytest.mark.parametrize("query", [anomalies.lof_approx])
def test_approximate_results_are_independent_of_shuffle_partitions(
    spark, larger_tables, query
):
    results = []
    for n_partitions in ("4", "16"):
        with override_spark_conf(spark, "spark.sql.shuffle.partitions", n_partitions):
            results.append(query(spark, larger_tables.path).toArrow())
    assert_same_rows(*results, tolerance=0)


def test_nested_cell_search_is_independent_of_partitioning(spark):
    df = make_points_df(spark, np.random.default_rng(4).normal(size=(1500, 6)))
    results = []
    for n_partitions in (3, 16):
        with override_spark_conf(
            spark, "spark.sql.shuffle.partitions", str(n_partitions)
        ):
            results.append(
                find_nearest_neighbors(
                    df, df.repartition(n_partitions), 5, slack=2, sizes=NESTED_CELLS
                ).toArrow()
            )
    assert_same_rows(*results, tolerance=0)


def test_slack_bounds_relative_distance_error(spark):
    points = np.random.default_rng(2).normal(size=(1500, 4))
    df = make_points_df(spark, points)
    actual = to_sorted_pandas(
        find_nearest_neighbors(df, df, 5, slack=DEFAULT_SLACK, sizes=MANY_CELLS),
        "txn_id",
        "place",
    )
    assert (
        actual.distance
        <= (1 + DEFAULT_SLACK)
        * brute_force.nearest_neighbors_excluding_self(points, 5)[1].ravel()
    ).all()


def test_search_handles_fewer_than_k_rows_and_empty_inputs(spark):
    df = make_points_df(spark, [[0], [3]])
    assert sorted(find_nearest_neighbors(df, df, 5).collect()) == [
        (0, 1, 1, 3.0),
        (1, 1, 0, 3.0),
    ]
    assert find_nearest_neighbors(df, df.limit(0), 5).isEmpty()
    assert find_nearest_neighbors(df.limit(0), df, 5, sizes=MANY_CELLS).isEmpty()


def test_lof_matches_hand_computed_values(spark):
    train_df = make_points_df(spark, [[0], [1], [3], [7]])
    train_scores = to_sorted_pandas(outlier_factors(train_df, n_neighbors=2), "txn_id")
    assert train_scores.k_distance.tolist() == [3, 2, 3, 6]
    assert train_scores.lof.tolist() == pytest.approx([11 / 12, 1.2, 11 / 12, 11 / 6])

    novelty_scores = to_sorted_pandas(
        compute_novelty_factors(
            make_points_df(spark, [[20], [1]]), train_df, n_neighbors=2
        ),
        "txn_id",
    )
    assert novelty_scores.lof.tolist() == pytest.approx([4.5, 11 / 12])


def test_lof_is_exact_across_cell_boundaries(spark, monkeypatch):
    monkeypatch.setattr(
        local_outliers, "NeighborIndex", partial(NeighborIndex, sizes=MANY_CELLS)
    )
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    points = make_skewed_grid_points(1200)
    actual = to_sorted_pandas(
        outlier_factors(make_points_df(spark, points), 9), "txn_id"
    ).drop(columns="txn_id")
    np.testing.assert_allclose(
        actual, brute_force.outlier_factors(points, 9), rtol=1e-9
    )


def test_lof_caps_n_neighbors_for_small_training_sets(spark):
    train_points = np.array([[0.0], [1.0], [5.0]])
    query_points = np.array([[9.0]])
    actual = compute_novelty_factors(
        make_points_df(spark, query_points), make_points_df(spark, train_points)
    ).first()
    assert actual.lof == pytest.approx(
        brute_force.outlier_factors(train_points, 2, query_points).lof[0]
    )
    assert compute_novelty_factors(
        make_points_df(spark, query_points), make_points_df(spark, train_points[:1])
    ).isEmpty()
    assert outlier_factors(make_points_df(spark, train_points[:0])).isEmpty()


def test_lof_fit_matches_brute_force_on_historical_transactions(spark, tables):
    ids, points = brute_force.raw_points(tables.pandas("transactions"))
    actual = to_sorted_pandas(anomalies.lof_fit(spark, tables.path), "txn_id")
    np.testing.assert_array_equal(actual.pop("txn_id"), ids)
    np.testing.assert_allclose(
        actual, brute_force.outlier_factors(points, 35), rtol=1e-9
    )


def test_lof_score_matches_brute_force_on_new_transactions(spark, tables):
    _, train_points = brute_force.raw_points(tables.pandas("transactions"))
    ids, query_points = brute_force.raw_points(tables.pandas("new_transactions"))
    actual = to_sorted_pandas(anomalies.lof_score(spark, tables.path), "txn_id")
    np.testing.assert_array_equal(actual.txn_id, ids)
    np.testing.assert_allclose(
        actual.lof_score,
        brute_force.outlier_factors(train_points, 35, query_points).lof,
        rtol=1e-9,
    )


def test_lof_approx_is_close_to_exact_lof(spark, larger_tables):
    ids, points = brute_force.raw_points(larger_tables.pandas("transactions"))
    exact_lof = brute_force.outlier_factors(points, 35).lof
    actual = to_sorted_pandas(anomalies.lof_approx(spark, larger_tables.path), "txn_id")

    np.testing.assert_array_equal(actual.txn_id, ids)
    assert np.isclose(actual.lof, exact_lof, rtol=0.1).mean() >= 0.99
    n_top = len(ids) // 20
    assert (
        actual.lof.nlargest(n_top).index.isin(exact_lof.nlargest(n_top).index).mean()
        >= 0.9
    )
