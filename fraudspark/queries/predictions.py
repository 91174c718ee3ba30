"""Scoring with the saved classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudspark.models.bundle import LOGISTIC_REGRESSION, SavedModelBundle
from fraudspark.operators.metrics import CONFUSION_CELLS, METRIC_NAMES
from fraudspark.operators.thresholds import aggregate_alarms_by_recipient
from fraudspark.plans.monitoring import calibrate, apply_calibration, report_drift
from fraudspark.plans.prediction import predict
from fraudspark.plans.retraining import evaluate_saved
from fraudspark.runtime import new_scratch_path
from fraudspark.schema import ID, SCORE
from fraudspark.sources.tables import DataFolder


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch prediction job on the feed with the saved random forest."""
    feed_df = DataFolder(spark, data_dir).deliveries()
    return predict(
        feed_df,
        SavedModelBundle(spark, data_dir),
        new_scratch_path(spark, "predictions"),
    )


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fraud probabilities for the feed with the saved logistic regression."""
    scored_df = SavedModelBundle(spark, data_dir).scored(
        DataFolder(spark, data_dir).feed(), LOGISTIC_REGRESSION
    )
    return scored_df.select(ID, SCORE, "prediction")


def alarms_by_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the history with the saved random forest and aggregate alarms by recipient account."""
    with_recipient_df = (
        DataFolder(spark, data_dir).history().filter("namedest IS NOT NULL")
    )
    return aggregate_alarms_by_recipient(
        SavedModelBundle(spark, data_dir).scored(with_recipient_df)
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the random forest's scores on the feed to probabilities calibrated to historical fraud rates."""
    data = DataFolder(spark, data_dir)
    bundle = SavedModelBundle(spark, data_dir)
    calibration_dir = new_scratch_path(spark, "calibration")
    calibrate(data.history(), bundle, calibration_dir)
    return apply_calibration(data.deliveries(), bundle, calibration_dir)


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitoring job to measure feature and random forest score drift between the history and the feed."""
    data = DataFolder(spark, data_dir)
    bundle = SavedModelBundle(spark, data_dir)
    return report_drift(
        data.history(), data.deliveries(), bundle, new_scratch_path(spark, "drift")
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved classifiers on the feed using its delayed labels."""
    data = DataFolder(spark, data_dir)
    metrics_df = evaluate_saved(
        data.deliveries(), data.reports(), SavedModelBundle(spark, data_dir)
    )
    return metrics_df.select(
        "model_name",
        "n_rows",
        *METRIC_NAMES,
        *CONFUSION_CELLS,
        col("passed").alias("passes_gate")
    )
