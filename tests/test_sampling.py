"""Tests for train/test splitting and class rebalancing: sample sizes, sampling bias and synthetic row interpolation."""

import math

import numpy as np
import pandas as pd
import pytest
from fraudspark.operators.sampling import (
    class_sizes,
    allocate_train_counts,
    undersample,
    with_stable_split,
    with_split,
)
from fraudspark.queries import features_sql
from fraudspark.queries.common_sql import FEATURES
from fraudspark.sources.tables import DataFolder
from tests import brute_force
from tests.support import assert_same_rows, make_points_df

FEATURE_COLUMNS = list(FEATURES)


@pytest.fixture(scope="module")
def prepared(tables) -> pd.DataFrame:
    return (
        tables.sql(features_sql.PREPROCESS_FIT)
        .to_pandas()
        .set_index("txn_id")
        .sort_index()
    )


def make_labelled_df(spark, n_normal: int, n_fraud: int):
    points = np.random.default_rng(0).normal(size=(n_normal + n_fraud, 2))
    return make_points_df(spark, points, [0] * n_normal + [1] * n_fraud)


def assert_unbiased_sample(pdf: pd.DataFrame, is_sampled: pd.Series) -> None:
    fraction = is_sampled.mean()
    for strata in (
        pd.qcut(pdf.txn_id, 8),
        pdf.step // 100,
        pdf.type,
        pd.qcut(pdf.amount, 8),
    ):
        for _, group in is_sampled.groupby(strata, observed=True):
            if len(group) >= 500:
                assert abs(group.mean() - fraction) < 4 * math.sqrt(
                    fraction * (1 - fraction) / len(group)
                )


def assert_between_minority_neighbours(
    oversampled: pd.DataFrame, original: pd.DataFrame
) -> None:
    real = oversampled[oversampled.copy_no == 0]
    synthetic = oversampled[oversampled.copy_no > 0]
    pd.testing.assert_frame_equal(
        real.set_index("txn_id")[original.columns], original, rtol=1e-9
    )
    assert real.neighbor_id.isna().all() and real.gap.isna().all()

    frauds = original[original.isfraud == 1][FEATURE_COLUMNS]
    candidate_ids = frauds.index.to_numpy()[
        brute_force.nearest_neighbors_excluding_self(frauds.to_numpy(), 5)[0]
    ]
    is_selected = (
        candidate_ids[frauds.index.get_indexer(synthetic.txn_id)]
        == synthetic.neighbor_id.to_numpy()[:, None]
    )
    assert is_selected.any(axis=1).all() and is_selected.mean(axis=0) == pytest.approx(
        0.2, abs=0.05
    )
    assert synthetic.gap.between(
        0, 1, inclusive="left"
    ).all() and synthetic.gap.mean() == pytest.approx(0.5, abs=0.04)
    assert (synthetic.isfraud == 1).all() and (
        synthetic.groupby("txn_id").cumcount() + 1 == synthetic.copy_no
    ).all()

    parents = frauds.loc[synthetic.txn_id].to_numpy()
    neighbors = frauds.loc[synthetic.neighbor_id].to_numpy()
    np.testing.assert_allclose(
        synthetic[FEATURE_COLUMNS],
        parents + synthetic.gap.to_numpy()[:, None] * (neighbors - parents),
        atol=1e-9,
    )


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ([978, 22], [685, 15]),
        ([97_607, 2393], [68_325, 1675]),
        ([5, 5], [4, 3]),
        ([10, 0], [7, 0]),
        ([0, 0], [0, 0]),
    ],
)
def test_allocates_train_counts_by_largest_remainder(sizes, quotas):
    assert allocate_train_counts(sizes) == quotas


def test_split_respects_parameters_and_is_independent_of_partitioning(spark, tables):
    history_df = DataFolder(spark, tables.path).history().select("txn_id", "isfraud")
    split_df = with_split(history_df)
    assert_same_rows(with_split(history_df.repartition(7)), split_df)
    assert not with_split(history_df, seed=1).exceptAll(split_df).isEmpty()
    assert (
        with_split(make_labelled_df(spark, 90, 11), 0.1, stratify=False)
        .where("split = 'test'")
        .count()
        == 11
    )


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    small_df, large_df = (
        with_stable_split(make_labelled_df(spark, size, 0), 0.3).select(
            "txn_id", "split"
        )
        for size in (200, 900)
    )
    assert small_df.exceptAll(large_df).isEmpty()
    assert large_df.where("split = 'test'").count() == pytest.approx(270, abs=55)


@pytest.mark.parametrize(
    ("sizes", "target", "kept"),
    [
        ((9, 0), 1, [0, 0]),
        ((4, 4), 1, [4, 4]),
        ((3, 20), 0.5, [3, 6]),
        ((20, 3), {0: 7}, [7, 3]),
    ],
)
def test_undersample_handles_class_size_edge_cases(spark, sizes, target, kept):
    assert class_sizes(undersample(make_labelled_df(spark, *sizes), target)) == kept


def find_tomek_links(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    nearest = brute_force.nearest_neighbors_excluding_self(
        pdf[FEATURE_COLUMNS].to_numpy(), 1
    )[0][:, 0]
    labels = pdf.isfraud.to_numpy()
    return (nearest[nearest] == np.arange(len(pdf))) & (
        labels != labels[nearest]
    ), nearest
