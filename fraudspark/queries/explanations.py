"""Queries that explain the predictions of the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudspark.explain import permutation
from fraudspark.explain.surrogates import QuartileBins, explain_locally
from fraudspark.functions.vectors import name_at
from fraudspark.models.bundle import (
    ISOLATION_FOREST,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    SavedModelBundle,
)
from fraudspark.operators.labels import get_unseen_labelled_feed
from fraudspark.plans.prediction import (
    get_alarm_rows,
    explain,
    explain_with_local_surrogate,
    compute_holdout_importance,
    rank_features,
    explain_alarms,
)
from fraudspark.runtime import new_scratch_path
from fraudspark.schema import ID, INPUTS
from fraudspark.sources.tables import DataFolder

N_LISTED_FEATURES = 10


def batch_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch explanation job on the feed and return the random forest's ten most important features."""
    feed_df = DataFolder(spark, data_dir).deliveries()
    ranking_df = rank_features(
        feed_df,
        SavedModelBundle(spark, data_dir),
        new_scratch_path(spark, "importance"),
    )
    return ranking_df.filter(col("place") <= N_LISTED_FEATURES)


def shap_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values of the random forest's score for each new transaction."""
    bundle = SavedModelBundle(spark, data_dir)
    return explain(
        bundle.preprocessor.transform(DataFolder(spark, data_dir).feed()), bundle
    ).per_feature()


def shap_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact path-length Shapley values for each feed outlier; negative values make it more anomalous."""
    return _compute_alarm_attributions(spark, data_dir, ISOLATION_FOREST)


def shap_kernel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model-agnostic Shapley values for each logistic regression alarm."""
    return _compute_alarm_attributions(spark, data_dir, LOGISTIC_REGRESSION)


def alarm_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most increase the score of each random forest alarm."""
    return explain_alarms(
        DataFolder(spark, data_dir).feed(), SavedModelBundle(spark, data_dir)
    )


def feature_quartile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quartile bin statistics of the historical model inputs, used for local surrogate sampling."""
    bundle = SavedModelBundle(spark, data_dir)
    stats_df = _fit_quartile_bins(spark, data_dir, bundle).statistics
    return stats_df.select(name_at(bundle.feature_names).alias("feature"), "*").drop(
        "slot"
    )


def lime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten conditions of a local linear surrogate (LIME) for each random forest alarm."""
    bundle = SavedModelBundle(spark, data_dir)
    alarms_df = get_alarm_rows(DataFolder(spark, data_dir).feed(), bundle).select(
        ID, INPUTS
    )
    predict = bundle.model(RANDOM_FOREST).predict
    return explain_locally(
        alarms_df,
        predict,
        _fit_quartile_bins(spark, data_dir, bundle),
        bundle.feature_names,
    )


def lime_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each random forest alarm with readable conditions, their bounds and the transaction's values."""
    data = DataFolder(spark, data_dir)
    bundle = SavedModelBundle(spark, data_dir)
    return explain_with_local_surrogate(
        get_alarm_rows(data.deliveries(), bundle), data.history(), bundle
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's permutation importance on the history, measured by the drop in accuracy."""
    bundle = SavedModelBundle(spark, data_dir)
    df = _load_preprocessed_history(spark, data_dir, bundle)
    predict = bundle.model(RANDOM_FOREST).predict
    return permutation.permutation_importance(df, predict, bundle.feature_names)


def permutation_importance_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic regression's permutation importance on the history, measured by the drop in ROC-AUC."""
    bundle = SavedModelBundle(spark, data_dir)
    df = _load_preprocessed_history(spark, data_dir, bundle)
    log_odds = bundle.model(LOGISTIC_REGRESSION).log_odds
    return permutation.permutation_importance(
        df, log_odds, bundle.feature_names, "roc_auc"
    )


def permutation_importance_ap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's permutation importance on newly labelled transactions, using average precision."""
    data = DataFolder(spark, data_dir)
    holdout_df = get_unseen_labelled_feed(
        data.history(), data.deliveries(), data.reports()
    )
    return compute_holdout_importance(holdout_df, SavedModelBundle(spark, data_dir))


def _compute_alarm_attributions(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    bundle = SavedModelBundle(spark, data_dir)
    return explain(
        get_alarm_rows(DataFolder(spark, data_dir).feed(), bundle, model_name),
        bundle,
        model_name,
    ).per_feature()


def _load_preprocessed_history(
    spark: SparkSession, data_dir: str, bundle: SavedModelBundle
) -> DataFrame:
    return bundle.preprocessor.transform(DataFolder(spark, data_dir).history())


def _fit_quartile_bins(
    spark: SparkSession, data_dir: str, bundle: SavedModelBundle
) -> QuartileBins:
    return QuartileBins.fit(
        _load_preprocessed_history(spark, data_dir, bundle), len(bundle.feature_names)
    )
