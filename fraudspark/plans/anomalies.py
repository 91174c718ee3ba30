"""Anomaly detection job: score transactions with two unsupervised detectors, tune alarms and write a report."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count_if,
    create_map,
    explode,
    isnull,
    lit,
    map_concat,
    map_keys,
    struct,
    when,
)

from fraudspark.functions.columns import has_label, is_fraud
from fraudspark.functions.vectors import vector_to_columns
from fraudspark.models.isolation_forest import IsolationForestTrainer
from fraudspark.models.local_outliers import (
    DEFAULT_NEIGHBORS,
    compute_novelty_factors_within,
)
from fraudspark.operators.found_features import CELLS, FoundFeatures
from fraudspark.operators.preprocessing import Feature
from fraudspark.operators.raw_features import (
    RAW_NUMERIC_FEATURES,
    RAW_FEATURES,
    with_raw_inputs,
)
from fraudspark.operators.running import SUM, with_running_aggregates
from fraudspark.operators.sampling import (
    filter_test_rows,
    filter_train_rows,
    with_split,
)
from fraudspark.operators.thresholds import (
    QUALITY_FIELDS,
    evaluate_detectors,
    alarm_flag,
)
from fraudspark.plans.steps import stack_scores
from fraudspark.runtime import materialize
from fraudspark.schema import (
    ID,
    INPUTS,
    LABEL,
    MODEL_KEY,
    SPLIT,
    TEST,
    TRAIN,
    validate_required_columns,
)
from fraudspark.sources import files
from fraudspark.sources.csv_files import CsvFiles
from fraudspark.sources.csv_tables import write_csv
from fraudspark.sources.csv_transactions import CsvTransactions
from fraudspark.sources.tracking import integer_parameter, parse_parameters
from fraudspark.sources.versions import VersionedFolder

FOREST_TRAINER = IsolationForestTrainer(n_estimators=200)

# Maps each detector's name in reports to its column prefix in the scored table.
DETECTORS = {"iforest": "if", "lof": "lof"}
RESULT_COLUMNS = (LABEL, SPLIT, "if_score", "lof_score", "if_alarm", "lof_alarm")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnomalyRun:
    """Scored rows (``inputs``, label, split, scores and alarms) and each detector's ``quality`` metrics."""

    rows: DataFrame
    feature_names: Sequence[str]
    quality: dict[str, dict]

    @classmethod
    def on(
        cls, rows: DataFrame, feature_names: Sequence[str], n_neighbors: int
    ) -> "AnomalyRun":
        """Score labelled rows and tune alarm thresholds on the test split, adding a ``split`` if there is none."""
        rows = (
            rows.filter(col(SPLIT).isin(TRAIN, TEST))
            if SPLIT in rows.columns
            else with_split(rows)
        )
        scored = _fit_and_score_detectors(materialize(rows), n_neighbors)

        scores = {name: col(f"{prefix}_score") for name, prefix in DETECTORS.items()}
        metrics = evaluate_detectors(
            stack_scores(filter_test_rows(scored), "detector", scores), ["detector"]
        )
        detector_metrics = {
            detector: dict(zip(QUALITY_FIELDS, values))
            for detector, *values in metrics.collect()
        }
        if not detector_metrics:
            raise ValueError("There are no test rows to tune the alarm thresholds on")
        detector_metrics["lof"]["n_neighbors"] = n_neighbors
        alarms = {
            f"{prefix}_alarm": alarm_flag(
                scores[name], lit(detector_metrics[name]["threshold"])
            )
            for name, prefix in DETECTORS.items()
        }
        return cls(scored.withColumns(alarms), feature_names, detector_metrics)

    def write(
        self,
        version_path: str,
        keys: Sequence[str],
        source: str | None,
        n_input_rows: int,
    ) -> None:
        """Write ``scores`` as CSV and ``report.json`` to a version directory that the caller then publishes."""
        paths = {"input_file": source, "output_file": f"{version_path}/scores"}
        features = vector_to_columns(
            [f"feature_{index}" for index in range(len(self.feature_names))]
        )
        header = [
            *keys,
            *_resolve_name_collisions(self.feature_names, [*keys, *RESULT_COLUMNS]),
            *RESULT_COLUMNS,
        ]
        write_csv(
            self.rows.select(*keys, *features, *RESULT_COLUMNS),
            paths["output_file"],
            header,
        )
        report = json.dumps(
            paths | _build_summary(self.rows, n_input_rows, self.quality), indent=2
        )
        files.create_text(self.rows.sparkSession, f"{version_path}/report.json", report)
        logger.info("Anomaly report:\n%s", report)


def score_anomalies(
    transactions: DataFrame,
    output_path: str,
    source: str | None = None,
    n_neighbors: int = DEFAULT_NEIGHBORS,
    features: Sequence[Feature] = RAW_FEATURES,
) -> DataFrame:
    """Publish ``scores`` as CSV and ``report.json`` as one version in ``output_path``, and return the scored table.

    Rows without a 0/1 label or with a missing numeric value are dropped. An existing ``split`` column is
    reused. ``source`` identifies the input in the report.
    """
    validate_required_columns(
        transactions, [ID, LABEL, *(feature.source for feature in features)]
    )
    rows = with_raw_inputs(transactions.filter(has_label()), features)
    rows = rows.select(
        ID, INPUTS, *(name for name in (LABEL, SPLIT) if name in rows.columns)
    )
    run = AnomalyRun.on(rows, [feature.name for feature in features], n_neighbors)
    with VersionedFolder(rows.sparkSession, output_path).publishing() as version:
        run.write(version.path, [ID], source, transactions.count())
    return run.rows.select(ID, *vector_to_columns(run.feature_names), *RESULT_COLUMNS)


def score_anomalies_in_files(
    csv_files: CsvFiles,
    output_path: str,
    source: str | None = None,
    n_neighbors: int = DEFAULT_NEIGHBORS,
) -> DataFrame:
    """Like :func:`score_anomalies`, but infer features from the CSV files and also publish a ``quarantine`` table.

    The features are the hour, amount and balances, followed by ``type`` and any extra columns, encoded by
    :class:`FoundFeatures`. This preserves each export's spelling of the types. A ``split`` column is reused if every
    file has one. Returns ``file_path``, ``line_no`` (counting non-empty lines only), ``n_features``, the names of
    the row's active ``indicators``, and its label, split, scores and alarms.
    """
    parsed = CsvTransactions.of(csv_files)
    lines = parsed.lines.filter("reason IS DISTINCT FROM 'rejected_file'").drop("line")
    numbered_lines = with_running_aggregates(
        lines.withColumn("one", lit(1)), ["file_path"], ["line_no"], {"one": SUM}
    )
    split_columns = (
        [col("extras")[SPLIT].alias(SPLIT)] if parsed.all_files_have(SPLIT) else []
    )
    cells = map_concat("extras", create_map(lit("type"), "type")).alias(CELLS)
    valid_rows = with_raw_inputs(
        numbered_lines.filter(isnull("reason") & has_label()), RAW_NUMERIC_FEATURES
    )
    line_no = (col("one_before") + 2).alias("line_no")
    rows = materialize(
        valid_rows.select(
            ID, "file_path", line_no, LABEL, INPUTS, cells, *split_columns
        )
    )

    columns = {
        name for (name,) in rows.select(explode(map_keys(CELLS))).distinct().collect()
    }
    inferred = FoundFeatures.fit(rows, columns - {SPLIT})
    feature_columns = {
        INPUTS: concat(INPUTS, inferred.values()),
        "indicators": array_join(inferred.set_indicators(), ","),
    }
    feature_names = [
        *(feature.name for feature in RAW_NUMERIC_FEATURES),
        *inferred.names,
    ]
    run = AnomalyRun.on(
        rows.withColumns(feature_columns).drop(CELLS), feature_names, n_neighbors
    )

    with VersionedFolder(rows.sparkSession, output_path).publishing() as version:
        parsed.quarantine().write.parquet(f"{version.path}/quarantine")
        run.write(version.path, ["file_path", "line_no"], source, parsed.lines.count())
    n_features = lit(len(feature_names)).alias("n_features")
    return run.rows.select(
        "file_path", "line_no", LABEL, n_features, "indicators", *RESULT_COLUMNS[1:]
    )


def report_logged_runs(
    scores: DataFrame, models: DataFrame, output_path: str
) -> DataFrame:
    """Publish a nested JSON report for each anomaly run in a score log, then read back and flatten the reports."""
    spark = scores.sparkSession
    scores = scores.filter(col("model_name").isin(*DETECTORS))
    split_counts = (
        scores.select("run_id", SPLIT, ID)
        .distinct()
        .groupBy("run_id")
        .agg(
            *(
                count_if(col(SPLIT) == split).alias(f"n_{split}")
                for split in (TRAIN, TEST)
            )
        )
    )
    neighbor_params = models.withColumn("parsed", parse_parameters("params")).select(
        *MODEL_KEY, integer_parameter(col("parsed"), "n_neighbors").alias("n_neighbors")
    )
    section = struct(*QUALITY_FIELDS, "n_neighbors")
    sections = (
        evaluate_detectors(filter_test_rows(scores), MODEL_KEY)
        .join(neighbor_params, list(MODEL_KEY), "left")
        .groupBy("run_id")
        .agg(
            *(
                F.max(when(col("model_name") == name, section)).alias(name)
                for name in DETECTORS
            )
        )
    )
    reports = split_counts.join(sections, "run_id", "left")
    with VersionedFolder(spark, output_path).publishing() as version:
        reports.write.partitionBy("run_id").json(version.path)
    return (
        spark.read.schema(reports.schema)
        .json(version.path)
        .unpivot(split_counts.columns, list(DETECTORS), "model_name", "section")
        .dropna(subset=["section"])
        .select(*MODEL_KEY, "n_train", "n_test", "section.*")
    )


def _resolve_name_collisions(
    names: Sequence[str], reserved: Sequence[str]
) -> list[str]:
    """Make names unique by appending underscores to any that collide with a reserved or earlier name."""
    used_names = dict.fromkeys(reserved)
    for name in names:
        while name in used_names:
            name += "_"
        used_names[name] = None
    return list(used_names)[len(reserved) :]


def _fit_and_score_detectors(rows: DataFrame, n_neighbors: int) -> DataFrame:
    """Fit both detectors on the train split without using labels, then score all rows."""
    forest = FOREST_TRAINER.fit(filter_train_rows(rows))
    lof_scores = compute_novelty_factors_within(
        rows, col(SPLIT) == TRAIN, n_neighbors
    ).selectExpr(ID, "lof AS lof_score")
    return materialize(
        rows.join(lof_scores, ID).withColumn("if_score", forest.centered_score())
    )


def _build_summary(
    scored: DataFrame, n_input_rows: int, detector_metrics: dict[str, dict]
) -> dict:
    is_test = col(SPLIT) == TEST
    totals = scored.agg(
        count_if(~is_test).alias("n_train"),
        count_if(is_test).alias("n_test"),
        count_if(is_test & is_fraud()).alias("n_test_fraud"),
        *(F.sum(f"{prefix}_alarm").alias(name) for name, prefix in DETECTORS.items()),
    ).first()
    return {
        "n_train": totals.n_train,
        "n_test": totals.n_test,
        "n_left_out": n_input_rows - totals.n_train - totals.n_test,
        "test_fraud_rate": totals.n_test_fraud / totals.n_test,
        **{
            name: detector_metrics[name] | {"alarm_rate": totals[name] / totals.n_test}
            for name in DETECTORS
        },
    }
