"""Monitoring jobs for saved models: drift detection and score calibration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col

from fraudspark.functions.columns import has_label
from fraudspark.models.bundle import RANDOM_FOREST, SavedModelBundle
from fraudspark.models.calibration import Calibration
from fraudspark.operators.drift import compute_psi_by_bin
from fraudspark.operators.labels import deduplicate_feed
from fraudspark.runtime import materialize
from fraudspark.schema import ID, INPUTS, SCORE
from fraudspark.sources.versions import VersionedFolder


def report_drift(
    history: DataFrame,
    feed: DataFrame,
    bundle: SavedModelBundle,
    output_path: str,
    model_name: str = RANDOM_FOREST,
) -> DataFrame:
    """Publish and return a report of feature and score drift between the history and the feed.

    Labels are not required. By convention, a population stability index (``psi``) above 0.1 warrants
    investigation, and one above 0.25 calls for retraining.
    """
    monitored_values = array_append(INPUTS, col(SCORE)).alias("watched")
    baseline, current = (
        _score_transactions(rows, bundle, model_name).select(monitored_values)
        for rows in (history, deduplicate_feed(feed))
    )
    report = compute_psi_by_bin(
        materialize(baseline), current, "watched", [*bundle.feature_names, SCORE]
    )
    return VersionedFolder(history.sparkSession, output_path).publish_table(report)


def calibrate(
    history: DataFrame,
    bundle: SavedModelBundle,
    output_path: str,
    model_name: str = RANDOM_FOREST,
) -> None:
    """Fit a calibration that maps model scores to historical fraud rates, and publish it to ``output_path``."""
    Calibration.fit(
        _score_transactions(history.filter(has_label()), bundle, model_name)
    ).save(history.sparkSession, output_path)


def apply_calibration(
    feed: DataFrame,
    bundle: SavedModelBundle,
    calibration_path: str,
    model_name: str = RANDOM_FOREST,
) -> DataFrame:
    """Deduplicate the feed and return each transaction's ``score`` and calibrated ``probability``."""
    probability = Calibration.load(feed.sparkSession, calibration_path).probability()
    return _score_transactions(deduplicate_feed(feed), bundle, model_name).select(
        ID, SCORE, probability.alias("probability")
    )


def _score_transactions(
    transactions: DataFrame, bundle: SavedModelBundle, model_name: str
) -> DataFrame:
    return bundle.preprocessor.transform(transactions).withColumn(
        SCORE, bundle.model(model_name).comparable_score()
    )
