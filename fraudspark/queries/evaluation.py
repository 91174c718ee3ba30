"""Metrics, thresholds and reports computed from the logged scores of previous runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from fraudspark.operators import binned_metrics, thresholds
from fraudspark.operators.metrics import (
    CONFUSION_CELLS,
    METRIC_NAMES,
    compute_confusion_matrix,
    evaluate,
    compute_operating_points,
)
from fraudspark.operators.sampling import filter_test_rows
from fraudspark.operators.selection import QualityFloors, best_per_run
from fraudspark.plans.anomalies import DETECTORS, report_logged_runs
from fraudspark.runtime import materialize, new_scratch_path
from fraudspark.schema import ID, MODEL_KEY, SCORE, SPLIT
from fraudspark.sources.tables import DataFolder
from fraudspark.sources.tracking import TrackingTable

ALARM_BUDGETS = (0.005, 0.01, 0.02, 0.05, 0.1)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, precision, recall and F1 at a threshold of 0.5."""
    return compute_confusion_matrix(_load_test_scores(spark, data_dir), MODEL_KEY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return _compute_test_metrics(spark, data_dir).select(
        *MODEL_KEY, "n_fraud", "n_normal", "roc_auc"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's false and true positive rates at every distinct score; null where a class is absent."""
    return compute_operating_points(
        _load_test_scores(spark, data_dir), MODEL_KEY
    ).select(
        *MODEL_KEY,
        col(SCORE).alias("threshold"),
        try_divide("fp", "n_normal_total").alias("false_positive_rate"),
        try_divide("tp", "n_fraud_total").alias("true_positive_rate"),
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every distinct score."""
    curve_df = compute_operating_points(_load_test_scores(spark, data_dir), MODEL_KEY)
    return curve_df.select(
        *MODEL_KEY, col(SCORE).alias("threshold"), "tp", "fp", "precision", "recall"
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's average precision, with the fraud rate as the random-classifier baseline."""
    return _compute_test_metrics(spark, data_dir).selectExpr(
        *MODEL_KEY, "pr_auc", "n_fraud / n_rows AS fraud_rate"
    )


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC-AUC, PR-AUC, F1, precision, recall and confusion matrix on the test set."""
    return _compute_test_metrics(spark, data_dir).select(
        *MODEL_KEY, *METRIC_NAMES, *CONFUSION_CELLS
    )


def evaluate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test metrics per transaction type."""
    scores_df = _load_test_scores(spark, data_dir).join(
        DataFolder(spark, data_dir).history().select(ID, "type"), ID
    )
    group_by = [*MODEL_KEY, "type"]
    return evaluate(scores_df, group_by).select(
        *group_by, "n_rows", "n_fraud", *METRIC_NAMES
    )


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC and average precision from binned scores to avoid a full sort."""
    return binned_metrics.estimate_ranking_metrics(
        _load_test_scores(spark, data_dir), MODEL_KEY
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every configured model against the minimum quality thresholds and warn about each failed check."""
    quality_thresholds = QualityFloors()
    results_df = materialize(
        quality_thresholds.check(
            _get_configured_model_metrics(spark, data_dir).select(
                *MODEL_KEY, "roc_auc", "pr_auc"
            )
        )
    )
    quality_thresholds.warn(results_df.filter("NOT passed").toLocalIterator())
    return results_df


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model with the highest test ROC-AUC in each run."""
    return best_per_run(_get_configured_model_metrics(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each model's alarm threshold from the operating point that maximizes F1."""
    return thresholds.tune_thresholds(_load_test_scores(spark, data_dir), MODEL_KEY)


def best_f1_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's F1-optimal threshold from binned scores to avoid a full sort."""
    return binned_metrics.estimate_best_threshold(
        _load_test_scores(spark, data_dir), MODEL_KEY
    )


def alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged scores, flagging test rows at or above their model's tuned threshold."""
    flagged_df = thresholds.with_alarms(_load_scores(spark, data_dir), MODEL_KEY)
    return flagged_df.select(ID, *MODEL_KEY, SPLIT, SCORE, "threshold", "alarm")


def alarm_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's alarm rate and true positive count on the test set."""
    return thresholds.compute_alarm_rates(
        thresholds.with_alarms(_load_test_scores(spark, data_dir), MODEL_KEY), MODEL_KEY
    )


def alarm_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's threshold and recall when analysts can review only a fixed fraction of transactions."""
    return thresholds.thresholds_for_budgets(
        _load_test_scores(spark, data_dir), MODEL_KEY, ALARM_BUDGETS
    )


def threshold_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test performance of a threshold tuned on the training set with one tuned on the test set."""
    return thresholds.evaluate_threshold_on_holdout(
        _load_scores(spark, data_dir), MODEL_KEY
    )


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the two anomaly detectors' alarms, with row and fraud counts for each combination."""
    scores_df = _load_test_scores(spark, data_dir).filter(
        col("model_name").isin(*DETECTORS)
    )
    return thresholds.crosstab_alarms(
        thresholds.with_alarms(scores_df, MODEL_KEY),
        if_alarm="iforest",
        lof_alarm="lof",
    )


def anomaly_report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a nested JSON report for each anomaly run and return the report contents."""
    return report_logged_runs(
        _load_scores(spark, data_dir),
        _models(spark, data_dir),
        new_scratch_path(spark, "reports"),
    )


def metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every configured model's parameters and test metrics, and return the tracking table."""
    tracking = TrackingTable(spark, new_scratch_path(spark, "tracking"))
    tracking.log(_models(spark, data_dir), _compute_test_metrics(spark, data_dir))
    return tracking.read()


def _models(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).table("run_models")


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).table("model_scores")


def _load_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_test_rows(_load_scores(spark, data_dir))


def _compute_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(_load_test_scores(spark, data_dir), MODEL_KEY)


def _get_configured_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join the configured models to their test metrics, which are null for models with no valid scores."""
    return _models(spark, data_dir).join(
        _compute_test_metrics(spark, data_dir), list(MODEL_KEY), "left"
    )
