"""Unsupervised anomaly scoring queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fraudspark.models.bundle import ISOLATION_FOREST, SavedModelBundle
from fraudspark.models.isolation_forest import IsolationForest
from fraudspark.models.local_outliers import compute_novelty_factors, outlier_factors
from fraudspark.operators.neighbors import DEFAULT_SLACK
from fraudspark.operators.raw_features import with_raw_inputs
from fraudspark.plans.anomalies import (
    FOREST_TRAINER,
    RESULT_COLUMNS,
    score_anomalies,
    score_anomalies_in_files,
)
from fraudspark.plans.settings import DEFAULT_MODELS
from fraudspark.plans.steps import TrainingTable
from fraudspark.runtime import materialize, new_scratch_path, create_local_dataframe
from fraudspark.schema import ID, SCORE
from fraudspark.sources.csv_files import CsvFiles, require_csv_files
from fraudspark.sources.tables import DataFolder

DETECTOR = DEFAULT_MODELS[ISOLATION_FOREST]


def anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full anomaly job and return both detectors' scores and alarms for each transaction."""
    history_df = DataFolder(spark, data_dir).history()
    scored_df = score_anomalies(
        history_df, new_scratch_path(spark, "anomalies"), source=data_dir
    )
    return scored_df.select(ID, *RESULT_COLUMNS)


def anomaly_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores and alarms from CSV exports, inferring columns and categories from the data."""
    exports = require_csv_files(
        DataFolder(spark, data_dir).table("export_files"), data_dir
    )
    return score_anomalies_in_files(
        CsvFiles.from_texts(exports),
        new_scratch_path(spark, "anomalies"),
        source=data_dir,
    )


def iforest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's Isolation Forest score from raw features. Positive scores indicate anomalies."""
    features_df = with_raw_inputs(DataFolder(spark, data_dir).history())
    forest = FOREST_TRAINER.grow(features_df)
    if forest is None:
        return create_local_dataframe(spark, [], "txn_id bigint, if_score double")
    return features_df.select(ID, forest.centered_score().alias("if_score"))


def iforest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an Isolation Forest on the training table and flag the most anomalous 5% of its rows."""
    train_df = TrainingTable.without_split(DataFolder(spark, data_dir).history()).rows
    forest = DETECTOR.grow(train_df)
    if forest is None:
        return create_local_dataframe(
            spark,
            [],
            "txn_id bigint, anomaly_score double, cutoff double, is_outlier int",
        )
    scored_df = materialize(forest.transform(train_df).select(ID, SCORE))
    return _select_outlier_predictions(
        scored_df, forest.calibrated(scored_df, DETECTOR.contamination)
    )


def predict_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag new transactions that the saved Isolation Forest scores above the 95th percentile of historical scores."""
    data = DataFolder(spark, data_dir)
    bundle = SavedModelBundle(spark, data_dir)
    history_scores_df = materialize(
        bundle.scored(data.history(), ISOLATION_FOREST).select(SCORE)
    )
    forest = bundle.model(ISOLATION_FOREST).calibrated(
        history_scores_df, DETECTOR.contamination
    )
    return _select_outlier_predictions(
        bundle.scored(data.feed(), ISOLATION_FOREST), forest
    )


def lof_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each historical transaction's local density and Local Outlier Factor relative to the others."""
    return outlier_factors(with_raw_inputs(DataFolder(spark, data_dir).history()))


def lof_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each historical transaction's Local Outlier Factor using approximate nearest neighbours."""
    features_df = with_raw_inputs(DataFolder(spark, data_dir).history())
    return outlier_factors(features_df, slack=DEFAULT_SLACK).select(ID, "lof")


def lof_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each new transaction's Local Outlier Factor relative to historical transactions."""
    data = DataFolder(spark, data_dir)
    lof_df = compute_novelty_factors(
        with_raw_inputs(data.feed()), with_raw_inputs(data.history())
    )
    return lof_df.select(ID, col("lof").alias("lof_score"))


def _select_outlier_predictions(
    scored_df: DataFrame, forest: IsolationForest
) -> DataFrame:
    return scored_df.select(
        ID,
        col(SCORE).alias("anomaly_score"),
        lit(forest.cutoff).cast("double").alias("cutoff"),
        forest.prediction(col(SCORE)).alias("is_outlier"),
    )
