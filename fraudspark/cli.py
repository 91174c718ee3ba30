"""Run a job from the command line. The exit code is 0 on success and 1 on any failure."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fraudspark.models.bundle import RANDOM_FOREST, SavedModelBundle
from fraudspark.operators.profiling import summarize
from fraudspark.plans.anomalies import score_anomalies, score_anomalies_in_files
from fraudspark.plans.ingest import (
    ingest_folder,
    read_raw_transactions,
    quarantine_invalid,
)
from fraudspark.plans.monitoring import calibrate, report_drift
from fraudspark.plans.prediction import (
    explain_with_local_surrogate,
    compute_holdout_importance,
    predict,
    rank_features,
)
from fraudspark.plans.retraining import retrain_and_compare, upsert_history
from fraudspark.plans.settings import TrainingSettings, read_config
from fraudspark.plans.training import train_from_path
from fraudspark.plans.tuning import TuningSettings, tune
from fraudspark.runtime import get_session
from fraudspark.schema import REQUIRED_HEADERS, UNLABELLED_HEADERS
from fraudspark.sources.csv_files import CsvFiles, list_csv_files, require_csv_files
from fraudspark.sources.ranged_table import RangePartitionedTable
from fraudspark.sources.tables import read_transactions
from fraudspark.sources.versions import VersionedFolder

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]

logger = logging.getLogger(__name__)


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest CSV files from a directory tree into the raw zone, and summarise its contents."""
    ingest_folder(spark, options.source, options.raw_zone).groupBy("status").sum(
        "n_rows", "n_bad"
    ).show()
    return summarize(read_raw_transactions(spark, options.raw_zone))


def _run_validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate transactions against the configured rules, and write valid and invalid rows separately."""
    transactions = _read_input(spark, options)
    rules = TrainingSettings.load(spark, options.config).validation
    quarantine_invalid(transactions, options.output, rules)
    return rules.validate(transactions)


def _run_train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train, evaluate, explain and save the configured models."""
    return train_from_path(spark, options.data, options.output, options.config)


def _run_tune(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Cross-validate the configured candidates, then refit and save the best."""
    settings = TuningSettings.from_config(
        read_config(spark, options.config) if options.config else {}
    )
    return tune(_read_input(spark, options), options.output, settings)


def _run_anomalies(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compute two anomaly scores per transaction, tune alarm thresholds, and write the table and a report."""
    return _count_alarms(
        score_anomalies(_read_input(spark, options), options.output, options.data)
    )


def _run_anomalies_in_files(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """Run the anomalies job with features inferred from the columns and categories in the CSV files."""
    csv = CsvFiles.from_listing(
        require_csv_files(list_csv_files(spark, options.source), options.source)
    )
    return _count_alarms(score_anomalies_in_files(csv, options.output, options.source))


def _predict(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score new transactions with a saved model."""
    bundle = SavedModelBundle(spark, options.models)
    feed = _read_input(spark, options, labelled=False)
    return predict(feed, bundle, options.output, options.model, keep=feed.columns)


def _run_explain(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rank the features that drive a saved model's scores on new transactions."""
    bundle = SavedModelBundle(spark, options.models)
    return rank_features(
        _read_input(spark, options, labelled=False),
        bundle,
        options.output,
        options.model,
    )


def _run_conditions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Explain the score of each transaction in a feed with human-readable feature conditions."""
    bundle, (history, feed) = SavedModelBundle(
        spark, options.models
    ), _read_history_and_feed(spark, options)
    explanations = explain_with_local_surrogate(feed, history, bundle, options.model)
    return VersionedFolder(spark, options.output).publish_table(explanations)


def _run_importance(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rank a saved model's features by permutation importance, using average precision on held-out rows."""
    ranking = compute_holdout_importance(
        _read_input(spark, options),
        SavedModelBundle(spark, options.models),
        options.model,
    )
    return VersionedFolder(spark, options.output).publish_table(ranking)


def _run_drift(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Measure a saved model's feature and score drift between the history and the feed."""
    bundle = SavedModelBundle(spark, options.models)
    report = report_drift(
        *_read_history_and_feed(spark, options), bundle, options.output, options.model
    )
    return report.select("feature", "psi").distinct().orderBy("psi", ascending=False)


def _run_calibrate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Calibrate a saved model's scores against historical fraud rates, and save the mapping."""
    calibrate(
        _read_input(spark, options),
        SavedModelBundle(spark, options.models),
        options.output,
        options.model,
    )
    return VersionedFolder(spark, options.output).read_table()


def _run_merge_labels(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Upsert corrected labels and newly labelled transactions into a stored copy of the history."""
    reports = spark.read.parquet(options.reports)
    history_table = RangePartitionedTable(spark, options.output)
    return (
        upsert_history(*_read_history_and_feed(spark, options), reports, history_table)
        .groupBy("action")
        .count()
    )


def _run_retrain(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Retrain the random forest and compare it with the saved model on newly labelled transactions."""
    bundle = SavedModelBundle(spark, options.models)
    reports = spark.read.parquet(options.reports)
    return retrain_and_compare(
        *_read_history_and_feed(spark, options), reports, bundle, options.output
    )


def _read_input(
    spark: SparkSession,
    options: argparse.Namespace,
    option: str = "data",
    labelled: bool = True,
) -> DataFrame:
    required_headers = REQUIRED_HEADERS if labelled else UNLABELLED_HEADERS
    return read_transactions(
        spark,
        getattr(options, option),
        required_headers,
        f"{options.output}/bad_lines/{option}",
    )


def _read_history_and_feed(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return _read_input(spark, options), _read_input(
        spark, options, "feed", labelled=False
    )


def _count_alarms(scored_df: DataFrame) -> DataFrame:
    return scored_df.groupBy("split", "if_alarm", "lof_alarm").count()


# Command name -> (job, required options, optional options).
_COMMANDS: dict[str, tuple[Job, Sequence[str], Sequence[str]]] = {
    "ingest": (_run_ingest, ["source", "raw-zone"], []),
    "validate": (_run_validate, ["data", "output"], ["config"]),
    "train": (_run_train, ["output"], ["data", "config"]),
    "tune": (_run_tune, ["data", "output"], ["config"]),
    "anomalies": (_run_anomalies, ["data", "output"], []),
    "anomalies-in-files": (_run_anomalies_in_files, ["source", "output"], []),
    "predict": (_predict, ["models", "data", "output"], ["model"]),
    "explain": (_run_explain, ["models", "data", "output"], ["model"]),
    "conditions": (_run_conditions, ["models", "data", "feed", "output"], ["model"]),
    "importance": (_run_importance, ["models", "data", "output"], ["model"]),
    "drift": (_run_drift, ["models", "data", "feed", "output"], ["model"]),
    "calibrate": (_run_calibrate, ["models", "data", "output"], ["model"]),
    "merge-labels": (_run_merge_labels, ["data", "feed", "reports", "output"], []),
    "retrain": (_run_retrain, ["models", "data", "feed", "reports", "output"], []),
}

_HELP = {
    "source": "folder tree with downloaded CSV files",
    "raw-zone": "folder of the raw zone",
    "data": "transactions: CSV or Parquet files, a raw zone or a stored history",
    "feed": "unlabelled transactions, in any of the same forms",
    "reports": "Parquet table of fraud reports",
    "output": "folder in which the job publishes its results",
    "config": "YAML or JSON settings; the built-in ones apply without it",
    "models": "the models folder of a training run's output",
    "model": f"name of the saved model (default: {RANDOM_FOREST})",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command, print the first rows of its result, and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.job(get_session(f"fraudspark {options.command}"), options).show(
            truncate=False
        )
    except Exception:
        logger.exception("The %s job failed", options.command)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fraudspark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, allow_abbrev=False
        )
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, help=_HELP[option]
            )
        subparser.set_defaults(job=job, model=RANDOM_FOREST)
    return parser
