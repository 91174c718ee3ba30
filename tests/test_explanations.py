"""Tests that compare model explanations with brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from fraudspark.explain import permutation
from fraudspark.models.base import FraudModel
from fraudspark.models.logistic import LogisticModel
from fraudspark.queries import explanations
from fraudspark.queries.common_sql import FEATURES, FEED
from tests import brute_force
from tests.support import assert_same_rows, to_sorted_pandas, make_points_df

COALITIONS = brute_force.all_coalitions(len(FEATURES))


@pytest.fixture(scope="module")
def feed_inputs(tables) -> pd.DataFrame:
    return brute_force.model_inputs(tables, FEED)


@pytest.fixture(scope="module")
def forest_shap(spark, tables) -> tuple[pd.DataFrame, float]:
    return pivot_shap_values(explanations.shap_tree(spark, tables.path))


def pivot_shap_values(shap_df) -> tuple[pd.DataFrame, float]:
    shap_pdf = to_sorted_pandas(shap_df, "txn_id")
    (base_value,) = shap_pdf.base_value.unique()
    return (
        shap_pdf.pivot(index="txn_id", columns="feature", values="shap_value")[
            [*FEATURES]
        ],
        base_value,
    )


def test_isolation_forest_shap_explains_path_lengths_of_anomalies(
    spark, tables, feed_inputs
):
    trees = brute_force.saved_trees(tables, "isolation_forest")
    path_lengths = pd.Series(
        brute_force.predict_forest(trees, feed_inputs.to_numpy()), feed_inputs.index
    )
    shap_values, base_value = pivot_shap_values(
        explanations.shap_isolation_forest(spark, tables.path)
    )

    pd.testing.assert_series_equal(
        shap_values.sum(axis=1) + base_value,
        path_lengths[path_lengths < brute_force.average_path_length(256)],
    )
    coalition_values = brute_force.predict_forest(
        trees, feed_inputs.loc[path_lengths.idxmin()].to_numpy(), COALITIONS
    )
    np.testing.assert_allclose(
        shap_values.loc[path_lengths.idxmin()],
        brute_force.shapley_values(coalition_values),
        atol=1e-11,
    )


def test_batch_explain_returns_top_ten_features_by_mean_abs_shap(
    spark, tables, forest_shap
):
    expected = forest_shap[0].abs().mean().nlargest(10)
    actual = to_sorted_pandas(explanations.batch_explain(spark, tables.path), "place")
    assert (
        actual.feature.tolist() == expected.index.tolist()
        and actual.place.tolist() == [*range(1, 11)]
    )
    np.testing.assert_allclose(actual.mean_abs_shap, expected)
    assert (actual.n_rows == len(forest_shap[0])).all()


def test_kernel_estimates_are_close_to_exact_shapley_values(spark, tables, feed_inputs):
    log_odds = brute_force.saved_log_odds(tables)
    background = np.stack(tables.pandas("saved_background").inputs)

    def predict_proba(inputs):
        return np.exp(-np.logaddexp(0, -log_odds(inputs)))

    scores = pd.Series(predict_proba(feed_inputs.to_numpy()), feed_inputs.index)
    shap_values, base_value = pivot_shap_values(
        explanations.shap_kernel(spark, tables.path)
    )
    pd.testing.assert_series_equal(
        shap_values.sum(axis=1) + base_value, scores[scores >= 0.5], atol=1e-9
    )
    assert base_value == pytest.approx(predict_proba(background).mean())
    for txn_id in shap_values.abs().sum(axis=1).nlargest(12).index:
        row = feed_inputs.loc[txn_id].to_numpy()
        coalition_values = np.mean(
            [
                predict_proba(np.where(COALITIONS, row, background_row))
                for background_row in background
            ],
            axis=0,
        )
        np.testing.assert_allclose(
            shap_values.loc[txn_id],
            brute_force.shapley_values(coalition_values),
            atol=0.025,
        )


@pytest.mark.parametrize("background_scale", [1, 1e6])
def test_logistic_mean_mixed_scores_match_base_implementation(background_scale):
    rng = np.random.default_rng(0)
    model = LogisticModel((2.0, -1.0, 0.5), -1.0)
    inputs = rng.standard_cauchy((50, 3)) ** 5
    background = rng.normal(size=(4, 3)) * background_scale
    args = inputs, background, brute_force.all_coalitions(3)
    expected = FraudModel.mean_mixed_scores(model, *args)
    np.testing.assert_allclose(model.mean_mixed_scores(*args), expected, atol=1e-12)


@pytest.mark.parametrize("scoring", ["roc_auc", "average_precision"])
def test_permutation_importance_is_partition_invariant_and_zero_for_unused_feature(
    spark, monkeypatch, scoring
):
    points = np.random.default_rng(3).integers(20, size=(600, 2))
    labels = points.sum(axis=1) > 28
    points_df = make_points_df(spark, points, labels)
    monkeypatch.setattr(permutation, "RING_ROWS", 100)

    def compute_importance(df):
        return permutation.permutation_importance(
            df, lambda inputs: inputs[:, 1], ["ignored", "used"], scoring
        )

    single_range_df = compute_importance(points_df)
    monkeypatch.setattr(permutation, "RANGE_ROWS", 70)
    assert_same_rows(compute_importance(points_df.repartition(5)), single_range_df)
    used, ignored = single_range_df.orderBy("place").collect()
    assert used.baseline == pytest.approx(
        getattr(brute_force, scoring)(labels, points[:, 1]), rel=1e-12
    )
    assert used.importance_mean > 0.2 and (
        ignored.importance_mean,
        ignored.importance_std,
    ) == (0, 0)


def test_average_precision_importance_is_zero_without_fraud(spark, empty_tables):
    actual = to_sorted_pandas(
        explanations.permutation_importance_ap(spark, empty_tables.path), "place"
    )
    assert actual.values.tolist() == [
        [feature, 0, 0, 0, rank] for rank, feature in enumerate(FEATURES, 1)
    ]
