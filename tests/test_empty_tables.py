"""Tests that queries without a reference SQL implementation handle empty input tables."""

import pytest

from fraudspark.queries import (
    anomalies,
    evaluation,
    explanations,
    features,
    files,
    predictions,
    profiles,
)


@pytest.mark.parametrize(
    "query",
    [
        anomalies.iforest_predict,
        anomalies.iforest_score,
        anomalies.lof_score,
        evaluation.best_f1_threshold_approx,
        evaluation.metrics_log,
        explanations.alarm_reasons,
        explanations.batch_explain,
        explanations.lime,
        explanations.lime_conditions,
        explanations.shap_kernel,
        files.csv_quarantine,
        files.csv_schema_inference,
        predictions.score_calibration,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables.path).collect() == []


def test_sketches_report_zero_counts_for_empty_input(spark, empty_tables):
    quartiles = (
        features.scale_robust_approx(spark, empty_tables.path).drop("feature").collect()
    )
    assert quartiles == [(0, None, None, None, None)] * 9
    assert (
        profiles.cardinality_approx(spark, empty_tables.path)
        .drop("column_name")
        .collect()
        == [(0, 0)] * 3
    )
