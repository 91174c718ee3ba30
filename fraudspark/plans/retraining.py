"""Retraining jobs driven by new fraud reports: update the history and run a champion/challenger comparison."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fraudspark.models.bundle import (
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    SavedModelBundle,
)
from fraudspark.operators.labels import (
    get_latest_labels,
    label_feed,
    merge_labels,
    get_unseen_labelled_feed,
)
from fraudspark.operators.metrics import METRIC_NAMES, evaluate
from fraudspark.operators.selection import QualityFloors, best_of
from fraudspark.plans.settings import DEFAULT_MODELS
from fraudspark.plans.steps import TrainingTable, log_run, stack_scores
from fraudspark.runtime import materialize, create_local_dataframe
from fraudspark.sources.ranged_table import RangePartitionedTable
from fraudspark.sources.versions import VersionedFolder

CANDIDATES_FOLDER = "candidates"


def upsert_history(
    history: DataFrame,
    feed: DataFrame,
    reports: DataFrame,
    target_table: RangePartitionedTable,
) -> DataFrame:
    """Upsert new and corrected labels into ``target_table``, initializing it from ``history`` on first use.

    Only files containing reported ids are merged and rewritten. They are published atomically, so an interrupted
    run leaves the previous version intact. Returns the stored table with each row's ``action``.
    """
    labels = materialize(get_latest_labels(reports))
    rewritten, unchanged = target_table.update(
        labels, lambda rows: merge_labels(rows, feed, labels), history
    )
    return rewritten.unionByName(unchanged.withColumn("action", lit("kept")))


def evaluate_saved(
    feed: DataFrame,
    reports: DataFrame,
    bundle: SavedModelBundle,
    quality_floors: QualityFloors = QualityFloors(),
) -> DataFrame:
    """Evaluate both saved classifiers on the labelled feed and check their metrics against ``quality_floors``."""
    preprocessed = bundle.preprocessor.transform(label_feed(feed, reports))
    scores = {
        name: bundle.model(name).comparable_score()
        for name in (RANDOM_FOREST, LOGISTIC_REGRESSION)
    }
    return quality_floors.check(
        evaluate(stack_scores(preprocessed, "model_name", scores), ["model_name"])
    )


def retrain_and_compare(
    history: DataFrame,
    feed: DataFrame,
    reports: DataFrame,
    bundle: SavedModelBundle,
    output_path: str,
) -> DataFrame:
    """Retrain the random forest on the history and compare it with the saved model on a holdout unseen by both.

    The new bundle is published to ``<output_path>/candidates``, so it never overwrites a training run's models in
    ``output_path``. Both candidates are logged to the output's tracking table. Ties go to the saved model.
    """
    spark = history.sparkSession
    trainer = DEFAULT_MODELS[RANDOM_FOREST]
    retrained = TrainingTable.without_split(history).fit({RANDOM_FOREST: trainer})
    candidates = {
        "saved": (bundle.preprocessor, bundle.model(RANDOM_FOREST)),
        "retrained": (retrained.preprocessor, retrained.models[RANDOM_FOREST]),
    }
    holdout = materialize(get_unseen_labelled_feed(history, feed, reports))
    saved_scores, retrained_scores = (
        stack_scores(
            preprocessor.transform(holdout),
            "model_name",
            {name: model.comparable_score()},
        )
        for name, (preprocessor, model) in candidates.items()
    )
    raw_metrics = evaluate(saved_scores.unionByName(retrained_scores), ["model_name"])
    candidate_names = create_local_dataframe(
        spark, [(name,) for name in candidates], "model_name string"
    )
    metrics = materialize(
        candidate_names.join(raw_metrics, "model_name", "left").fillna(
            0, [name for name in raw_metrics.columns if name != "roc_auc"]
        )
    )
    roc_aucs = dict(metrics.select("model_name", "roc_auc").collect())
    best_candidate = best_of({name: roc_aucs[name] for name in candidates})

    with VersionedFolder(
        spark, f"{output_path}/{CANDIDATES_FOLDER}"
    ).publishing() as version:
        retrained.write(spark, version.path)
        log_run(
            output_path, version.number, {"saved": None, "retrained": trainer}, metrics
        )
    candidate = col("model_name")
    return metrics.select(
        candidate.alias("candidate"),
        "n_rows",
        "n_fraud",
        *METRIC_NAMES,
        (candidate == best_candidate).alias("is_best"),
    )
