"""Tests for metrics and thresholds: hand-computed cases, approximate variants and reporting."""

import numpy as np
import pytest

from fraudspark.operators.binned_metrics import (
    estimate_best_threshold,
    estimate_ranking_metrics,
)
from fraudspark.operators.metrics import METRIC_NAMES, area_under_roc, evaluate
from fraudspark.operators.thresholds import tune_thresholds
from fraudspark.queries import evaluation, evaluation_sql
from fraudspark.runtime import create_local_dataframe
from tests.support import to_sorted_pandas

SCORES_SCHEMA = "txn_id bigint, name string, isfraud bigint, score double"

# Each case: labels, scores, [ROC-AUC, average precision, tn, fp, fn, tp], [best F1, optimal_threshold, threshold].
WORKED_CASES = {
    "plain": (
        [0, 0, 1, 1],
        [0.1, 0.4, 0.35, 0.8],
        [0.75, 5 / 6, 2, 0, 1, 1],
        [0.8, 0.35, 0.1],
    ),
    "ties": (
        [0, 1, 0, 1, 0],
        [0.5, 0.5, 0.2, 0.9, 0.2],
        [11 / 12, 5 / 6, 2, 1, 0, 2],
        [0.8, 0.5, 0.2],
    ),
    "verdicts": (
        [1, 1, 0, 0, 0],
        [1, 0, 1, 0, 0],
        [7 / 12, 0.45, 2, 1, 1, 1],
        [4 / 7, 0, 0],
    ),
    "no alarms": (
        [1, 0, 1],
        [0.1, 0.2, 0.3],
        [0.5, 5 / 6, 1, 0, 2, 0],
        [0.8, 0.1, 0.1],
    ),
    "no fraud": ([0, 0], [0.2, 0.7], [None, 0, 1, 1, 0, 0], [0, 0.2, 0.2]),
}


def make_scores_df(spark, cases):
    rows = [
        (name, *pair)
        for name, (labels, scores, *_) in cases.items()
        for pair in zip(labels, scores)
    ]
    return create_local_dataframe(
        spark, [(txn_id, *row) for txn_id, row in enumerate(rows)], SCORES_SCHEMA
    )


def assert_estimates_are_close(
    approx_metrics, approx_thresholds, exact_metrics, exact_thresholds
) -> None:
    np.testing.assert_allclose(
        approx_metrics.roc_auc, exact_metrics.roc_auc, atol=0.001
    )
    np.testing.assert_allclose(approx_metrics.pr_auc, exact_metrics.pr_auc, atol=0.005)
    np.testing.assert_allclose(approx_thresholds.f1, exact_thresholds.f1, atol=0.003)
    np.testing.assert_array_equal(
        approx_metrics.n_fraud, exact_metrics.tp + exact_metrics.fn
    )
    np.testing.assert_array_equal(
        approx_metrics.n_normal, exact_metrics.tn + exact_metrics.fp
    )


def test_metrics_and_thresholds_match_hand_computed_values(spark):
    scores_df = make_scores_df(spark, WORKED_CASES)
    metrics = (
        evaluate(scores_df, ["name"])
        .select("name", "roc_auc", "pr_auc", "tn", "fp", "fn", "tp")
        .collect()
    )
    thresholds = (
        tune_thresholds(scores_df, ["name"])
        .select("name", "f1", "optimal_threshold", "threshold")
        .collect()
    )
    assert len(metrics) == len(thresholds) == len(WORKED_CASES)
    for name, *values in metrics:
        assert values == pytest.approx(WORKED_CASES[name][2])
    for name, *values in thresholds:
        assert values == pytest.approx(WORKED_CASES[name][3])


def test_roc_auc_handles_pair_counts_exceeding_64_bits(spark):
    counts = [(10**10, 10**12, 0), (3 * 10**10, 0, 10**12)]
    counts_df = create_local_dataframe(
        spark, counts, "n_fraud bigint, n_normal bigint, n_normal_before bigint"
    )
    assert counts_df.agg(area_under_roc()).first()[0] == pytest.approx(0.875)


def test_estimates_are_accurate_on_pathological_score_distributions(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(20_000) < 0.3).astype(int)
    signal = rng.normal(labels * 1.5)
    distributions = {
        "negative": signal - 1e6,
        "ties": np.where(rng.random(20_000) < 0.5, 1.0, signal),
        "huge": np.where(
            rng.random(20_000) < 0.01, 1e300 * rng.random(20_000), np.exp(signal)
        ),
    }
    scores_df = make_scores_df(
        spark, {name: (labels, values) for name, values in distributions.items()}
    )
    results = [
        to_sorted_pandas(operator(scores_df, ["name"]), "name")
        for operator in (
            estimate_ranking_metrics,
            estimate_best_threshold,
            evaluate,
            tune_thresholds,
        )
    ]
    assert_estimates_are_close(*results)
    for row in results[1].itertuples():
        flagged_labels = labels[distributions[row.name] >= row.threshold]
        assert (row.tp, row.fp, row.fn) == (
            flagged_labels.sum(),
            len(flagged_labels) - flagged_labels.sum(),
            labels.sum() - flagged_labels.sum(),
        )


def test_estimates_are_accurate_on_logged_scores(spark, tables):
    key_cols = ["run_id", "model_name"]
    assert_estimates_are_close(
        to_sorted_pandas(
            evaluation.ranking_metrics_approx(spark, tables.path), *key_cols
        ),
        to_sorted_pandas(
            evaluation.best_f1_threshold_approx(spark, tables.path), *key_cols
        ),
        tables.sql(evaluation_sql.EVALUATE_MODELS).to_pandas().sort_values(key_cols),
        tables.sql(evaluation_sql.BEST_F1_THRESHOLD).to_pandas().sort_values(key_cols),
    )


def test_quality_gate_warns_once_per_failed_check(spark, tables, caplog):
    checks = to_sorted_pandas(evaluation.quality_gate(spark, tables.path), "run_id")
    assert (
        len(caplog.messages) == (~checks.roc_auc_ok).sum() + (~checks.pr_auc_ok).sum()
    )
    failed = checks[~checks.roc_auc_ok].dropna().iloc[0]
    expected = f"{failed.model_name} of run {failed.run_id}: roc_auc is {failed.roc_auc}, which misses the floor of 0.9"
    assert expected in caplog.messages


def test_metrics_log_contains_metrics_for_configured_models(spark, tables):
    log_df = evaluation.metrics_log(spark, tables.path)
    reference_metrics = tables.sql(
        f"FROM ({evaluation_sql.EVALUATE_MODELS}) SEMI JOIN run_models USING (run_id, model_name)"
    )
    expected = {
        (row["run_id"], f"{row['model_name']}_{metric}"): pytest.approx(row[metric])
        for row in reference_metrics.to_pylist()
        for metric in METRIC_NAMES
    }
    assert {
        (row.run_id, row.name): row.number_value
        for row in log_df.where("kind = 'metric'").collect()
    } == expected
    assert not log_df.where(
        "kind = 'param' AND name = 'n_estimators' AND number_value > 0"
    ).isEmpty()
