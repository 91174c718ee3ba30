"""Tests for the random forest, logistic regression and isolation forest models."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array

from fraudspark.models import ensemble
from fraudspark.models.ensemble import Ensemble, Tree
from fraudspark.models.examples import Examples
from fraudspark.models.isolation_forest import (
    IsolationForestTrainer,
    expected_path_length,
)
from fraudspark.models.logistic import LogisticTrainer
from fraudspark.models.random_forest import RandomForestTrainer, export_forest
from fraudspark.queries import anomalies, features_sql
from fraudspark.queries.common_sql import FEATURES
from tests import brute_force
from tests.support import to_sorted_pandas, make_points_df


@pytest.fixture(scope="module")
def noisy_classes() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(800, 4))
    return points, points[:, 0] * points[:, 1] + rng.normal(size=800) > 0.8


def assert_minimises_log_loss(
    points, labels, sample_weights, coefficients, objective, loss_weight=1.0
) -> None:
    """Assert that the objective matches and its gradient is zero, which implies a global minimum by convexity."""
    design_matrix = np.column_stack([points, np.ones(len(points))])
    log_odds = design_matrix @ coefficients
    penalised_coefs = np.append(coefficients[:-1], 0)
    loss = sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
    gradient = (
        penalised_coefs
        + loss_weight
        * (sample_weights * (np.exp(-np.logaddexp(0, -log_odds)) - labels))
        @ design_matrix
    )
    assert objective == pytest.approx(
        penalised_coefs @ penalised_coefs / 2 + loss_weight * loss, rel=1e-8
    )
    np.testing.assert_allclose(
        gradient / np.abs(design_matrix).max(axis=0).clip(min=1),
        0,
        atol=1e-5 * objective,
    )


def test_exported_forest_matches_mllib_scores(spark, noisy_classes, monkeypatch):
    df = make_points_df(spark, *noisy_classes).withColumn(
        "features", array_to_vector("inputs")
    )
    model = RandomForestClassifier(
        labelCol="isfraud", numTrees=4, maxDepth=14, seed=1
    ).fit(df)
    expected = to_sorted_pandas(
        model.transform(df).select(
            "txn_id", vector_to_array("probability")[1].alias("p")
        ),
        "txn_id",
    ).p

    trees = export_forest(spark, model).ensemble.trees
    assert max(len(tree.leaves) for tree in trees) > ensemble.WORD_BITS
    np.testing.assert_allclose(
        Ensemble(trees, 4).mean_value(noisy_classes[0]), expected, atol=1e-12
    )
    monkeypatch.setattr(ensemble, "MAX_TABLE_BYTES", 0)
    np.testing.assert_allclose(
        Ensemble(trees, 4).mean_value(noisy_classes[0]), expected, atol=1e-12
    )


def test_value_at_threshold_routes_to_low_child_in_degenerate_trees():
    def make_tree(*columns) -> Tree:
        return Tree(*map(np.array, columns))

    single_leaf_tree = make_tree([0], [0.0], [-1], [-1], [1], [0.5])
    low_children = [1, 3, -1, -1, -1]
    high_children = [2, 4, -1, -1, -1]
    unreachable_leaf_tree = make_tree(
        [0] * 5,
        [1.0, 2, 0, 0, 0],
        low_children,
        high_children,
        [3, 2, 1, 1, 1],
        [0, 0, 1, 0, 9.0],
    )
    scores = Ensemble([single_leaf_tree, unreachable_leaf_tree], 1).mean_value(
        np.array([[-np.inf], [1.0], [1.5], [3.0], [np.inf]])
    )
    assert scores.tolist() == [0.25, 0.25, 0.75, 0.75, 0.75]


@pytest.mark.parametrize(
    "trainer",
    [
        RandomForestTrainer(5, 4, class_weight="balanced"),
        LogisticTrainer(),
        IsolationForestTrainer(5),
    ],
    ids=lambda trainer: type(trainer).__name__,
)
def test_fit_is_independent_of_partitioning(spark, noisy_classes, trainer):
    df = make_points_df(spark, *noisy_classes)
    first, second = (
        trainer.fit(train_df).predict(noisy_classes[0])
        for train_df in (df.coalesce(1), df.repartition(7))
    )
    np.testing.assert_allclose(first, second, atol=1e-12)


def test_logistic_regression_handles_separable_collinear_and_extreme_inputs(spark):
    signal = np.random.default_rng(1).standard_cauchy(400) ** 3
    points = np.column_stack([signal, signal, np.ones(400)])
    labels = signal > 2
    model, objective = LogisticTrainer(C=10.0).minimize(
        make_points_df(spark, points, labels)
    )
    coefficients = np.array([*model.weights, model.intercept])
    assert_minimises_log_loss(
        points, labels, np.ones(400), coefficients, objective, 10.0
    )


@pytest.mark.parametrize(("penalty", "l1_share"), [("l1", 1.0), ("elasticnet", 0.5)])
def test_l1_and_elasticnet_converge_to_sparse_minimum(spark, tables, penalty, l1_share):
    features_pdf = tables.sql(features_sql.PREPROCESS_FIT).to_pandas()
    points = features_pdf[[*FEATURES]].to_numpy()
    labels = features_pdf.isfraud.to_numpy()
    model, objective = LogisticTrainer(penalty, C=0.5).minimize(
        make_points_df(spark, points, labels)
    )

    weights = np.array(model.weights)
    log_odds = model.log_odds(points)
    loss = 0.5 * (np.logaddexp(0, log_odds) - labels * log_odds).sum()
    residuals = 0.5 * (model.predict(points) - labels)
    assert objective == pytest.approx(
        loss + l1_share * np.abs(weights).sum() + (1 - l1_share) * weights @ weights / 2
    )
    gradient = residuals @ points + (1 - l1_share) * weights
    np.testing.assert_allclose(
        [residuals.sum(), *(gradient + l1_share * np.sign(weights))[weights != 0]],
        0,
        atol=1e-3,
    )
    assert (
        0 < np.count_nonzero(weights) < len(weights)
        and (np.abs(gradient) <= l1_share + 1e-3).all()
    )


def test_random_forest_respects_min_samples_split(spark, noisy_classes):
    examples = Examples.of(make_points_df(spark, *noisy_classes))
    full, pruned = (
        RandomForestTrainer(4, 8, min_samples_split=min_samples).fit(examples)
        for min_samples in (2, 0.1)
    )
    assert full.smallest_split < 80 <= pruned.smallest_split
    assert pruned.smallest_split == min(
        np.delete(tree.cover, tree.leaves).min() for tree in pruned.ensemble.trees
    )
    for full_tree, tree in zip(full.ensemble.trees, pruned.ensemble.trees):
        assert (
            len(tree) == 2 * len(tree.leaves) - 1 < len(full_tree)
            and tree.cover[tree.leaves].sum() == full_tree.cover[0]
        )


def test_sample_size_respects_fraction_and_max_rows(spark, noisy_classes):
    df = make_points_df(spark, *noisy_classes)
    for fraction, expected_size in {0.1: 80, 0.0001: 2}.items():
        assert {
            tree.cover[0]
            for tree in IsolationForestTrainer(3, fraction).fit(df).ensemble.trees
        } == {expected_size}
    assert Examples.of(df, max_rows=200).rows.count() == pytest.approx(200, abs=40)


def test_extreme_outlier_does_not_cause_premature_convergence(spark):
    rng = np.random.default_rng(2)
    signal = rng.normal(size=300)
    points = signal[:, None]
    labels = signal + rng.normal(size=300) > 0
    baseline_model = LogisticTrainer().fit(make_points_df(spark, points, labels))
    outlier_model = LogisticTrainer().fit(
        make_points_df(spark, [*points, [1e11]], [*labels, 1])
    )
    assert outlier_model.weights == pytest.approx(baseline_model.weights, rel=1e-4)


def test_classifier_rejects_single_class_input(spark):
    with pytest.raises(ValueError, match="2 normal and 0 fraud"):
        LogisticTrainer().fit(make_points_df(spark, [[1], [2]]))


def test_isolation_forest_handles_constant_and_single_row_inputs(spark):
    assert expected_path_length(np.array([1, 2, 3, 256])) == pytest.approx(
        [0, 1, 1.207392, 10.244771]
    )
    constant_points = np.ones((30, 2))
    assert IsolationForestTrainer(3).fit(
        make_points_df(spark, constant_points)
    ).predict(constant_points) == pytest.approx(0.5)
    assert (
        IsolationForestTrainer(3).grow(make_points_df(spark, constant_points[:1]))
        is None
    )


def test_isolation_scores_approximate_large_reference_forest(spark, tables):
    ids, points = brute_force.raw_points(tables.pandas("transactions"))
    actual = to_sorted_pandas(anomalies.iforest_score(spark, tables.path), "txn_id")
    np.testing.assert_array_equal(actual.txn_id, ids)
    assert (
        np.abs(actual.if_score + 0.5 - brute_force.isolation_scores(points, 800)).mean()
        < 0.012
    )


def test_isolation_forest_flags_top_five_percent_as_outliers(spark, tables):
    features_pdf = (
        tables.sql(features_sql.PREPROCESS_FIT)
        .to_pandas()
        .sort_values("txn_id")[[*FEATURES]]
    )
    actual = to_sorted_pandas(anomalies.iforest_predict(spark, tables.path), "txn_id")
    assert (
        np.abs(
            actual.anomaly_score
            - brute_force.isolation_scores(features_pdf.to_numpy(), 800)
        ).mean()
        < 0.016
    )
    np.testing.assert_allclose(
        actual.cutoff, actual.anomaly_score.quantile(0.95), rtol=1e-12
    )
    assert (actual.is_outlier == (actual.anomaly_score > actual.cutoff)).all()
