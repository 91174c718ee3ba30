"""End-to-end job tests, from entry point to published output files."""

import json
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from fraudspark.cli import main
from fraudspark.plans.tuning import TuningSettings
from fraudspark.queries import anomalies, predictions, profiles_sql
from fraudspark.queries.common_sql import FEED, LABELLED, forest_scores_sql
from fraudspark.sources import files
from fraudspark.sources.versions import VersionedFolder
from tests import brute_force
from tests.awkward_data import HEADER, LINE
from tests.support import assert_same_rows, to_sorted_pandas, override_spark_conf

CONFIG_DIR = Path(__file__).parents[1] / "config"


@pytest.fixture(scope="module")
def quotas(larger_tables) -> dict[tuple[str, int], int]:
    distribution = larger_tables.sql(profiles_sql.CLASS_DISTRIBUTION).to_pandas()
    return distribution.set_index(["split", "isfraud"]).n_rows.to_dict()


def write_export(path: Path, with_split: bool = False) -> str:
    """Write a synthetic CSV export of 200 transfers; every tenth is fraudulent and empties the origin account."""
    lines = [HEADER + ",split" * with_split]
    for i in range(200):
        is_fraud = i % 10 == 0
        split = "test" if i < 50 else "train"
        balance = 5000 + i
        amount = balance if is_fraud else i
        lines.append(
            f"{i},TRANSFER,{amount},C1,{balance},{balance - amount},C2,0,{amount},{is_fraud:d},0"
        )
        lines[-1] += f",{split}" * with_split
    path.write_text("\n".join(lines))
    return str(path)


def run_cli(command: str, **options) -> int:
    return main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.parametrize(
    ("model", "name", "value"),
    [
        ("isolation_forest", "contamination", 7),
        ("isolation_forest", "max_samples", 1.5),
    ],
)
def test_config_validation_reports_invalid_parameter_name(model, name, value):
    with pytest.raises(ValueError, match=name):
        TuningSettings.from_config(
            {"tuning": {"candidates": {"only": {"model": model, name: value}}}}
        )


def test_cli_failures_log_error_and_exit_with_code_1(spark, tables, tmp_path, caplog):
    transactions_path = f"{tables.path}/transactions.parquet"
    missing_cols_path = f"{tmp_path}/narrow"
    output_dir = tmp_path / "output"
    spark.read.parquet(transactions_path).drop(
        "isfraud", "namedest", "amount", "newbalancedest"
    ).write.parquet(missing_cols_path)
    failures = {
        "amount, isfraud, namedest, newbalancedest": (
            "train",
            {"data": missing_cols_path},
        ),
        "columns: isfraud": ("anomalies", {"data": missing_cols_path}),
        "absent does not exist": ("anomalies", {"data": tmp_path / "absent"}),
        "columns: amount, newbalancedest": (
            "predict",
            {"data": missing_cols_path, "models": tables.path},
        ),
        "No model named 'svm'": (
            "explain",
            {"data": transactions_path, "models": tables.path, "model": "svm"},
        ),
        "no .csv files": ("ingest", {"source": missing_cols_path}),
    }
    for message, (command, options) in failures.items():
        assert (
            run_cli(
                command,
                **options,
                **{"raw_zone" if command == "ingest" else "output": output_dir},
            )
            == 1
        )
        assert message in caplog.text
    assert not output_dir.exists()


def test_anomaly_job_uses_existing_split_and_writes_scores_and_report(spark, tmp_path):
    export_path = write_export(tmp_path / "export.csv", with_split=True)
    assert run_cli("anomalies", data=export_path, output=tmp_path / "anomalies") == 0

    published_dir = VersionedFolder(spark, f"{tmp_path}/anomalies").current_path()
    report = json.loads(Path(published_dir, "report.json").read_text())
    scores = to_sorted_pandas(
        spark.read.csv(report["output_file"], header=True, inferSchema=True), "step"
    )
    assert scores.split.tolist() == ["test"] * 50 + ["train"] * 150
    report_values = [
        report[name]
        for name in ("input_file", "n_train", "n_test", "n_left_out", "test_fraud_rate")
    ]
    assert report_values == [export_path, 150, 50, 0, 0.1]
    assert report["iforest"]["roc_auc"] == pytest.approx(
        brute_force.roc_auc(scores.isfraud[:50], scores.if_score[:50])
    )
    assert report["lof"]["alarm_rate"] == scores.lof_alarm.sum() / 50


@pytest.mark.parametrize("command", ["anomalies", "predict"])
def test_commands_quarantine_malformed_csv_lines(spark, tables, tmp_path, command):
    # Synthetic malformed lines, mapped to their expected rejection reasons.
    malformed_lines = {
        LINE[:20]: "bad_shape",
        f"{LINE},extra": "bad_shape",
        LINE.replace("100.0", "1oo", 1): "bad_number",
    }
    export_path = Path(write_export(tmp_path / "export.csv"))
    export_path.write_text("\n".join([export_path.read_text(), *malformed_lines]))
    model_options = {"models": tables.path} if command == "predict" else {}
    assert (
        run_cli(command, data=export_path, output=tmp_path / "out", **model_options)
        == 0
    )

    quarantined_df = VersionedFolder(
        spark, f"{tmp_path}/out/bad_lines/data"
    ).read_table()
    assert dict(quarantined_df.select("line", "reason").collect()) == malformed_lines
    published_dir = VersionedFolder(spark, f"{tmp_path}/out").current_path()
    results_df = (
        spark.read.parquet(published_dir)
        if model_options
        else spark.read.csv(f"{published_dir}/scores", header=True)
    )
    assert results_df.count() == 200


def test_anomalies_in_files_preserves_category_spellings_columns_and_split(
    spark, tmp_path
):
    export = pd.read_csv(write_export(tmp_path / "export.csv", with_split=True))
    export["type"], export["fee"] = ["CASH_IN", "CASH_OUT", "cash_out", "NaN"] * 50, [
        0.5,
        None,
    ] * 100
    export.assign(if_score=1).to_csv(tmp_path / "export.csv", index=False)
    (tmp_path / "unlabelled.csv").write_text("type,amount\nDEBIT,1")
    assert run_cli("anomalies-in-files", source=tmp_path, output=tmp_path / "out") == 0

    published_dir = Path(VersionedFolder(spark, f"{tmp_path}/out").current_path())
    scores = pd.concat(
        map(pd.read_csv, published_dir.glob("scores/*.csv"))
    ).sort_values("line_no")
    assert scores.columns[8:13].tolist() == [
        "fee",
        "if_score_",
        "type_CASH_OUT",
        "type_cash_out",
        "isfraud",
    ]
    assert scores.iloc[:4, 8:12].values.tolist() == [
        [0.5, 1, 0, 0],
        [0, 1, 1, 0],
        [0.5, 1, 0, 1],
        [0, 1, 0, 0],
    ]
    assert scores.split.tolist() == export.split.tolist()
    assert json.loads((published_dir / "report.json").read_text())["n_left_out"] == 1
    reasons = pd.read_parquet(published_dir / "quarantine").reason
    assert sorted(reasons) == ["lacks isFraud,nameOrig,nameDest", "rejected_file"]


def test_anomaly_scoring_fits_on_train_split_and_flags_test_split(spark, tables):
    transactions = tables.pandas("transactions")
    txn_ids, points = brute_force.raw_points(
        transactions[transactions.isfraud.isin([0, 1])]
    )
    scored = to_sorted_pandas(anomalies.anomaly_scoring(spark, tables.path), "txn_id")
    np.testing.assert_array_equal(scored.txn_id, txn_ids)

    is_test = scored.split == "test"
    assert is_test.sum() == math.ceil(3 * len(txn_ids) / 10)
    outlier_factors = brute_force.outlier_factors(points[~is_test], 35, points)
    np.testing.assert_allclose(scored.lof_score, outlier_factors.lof, rtol=1e-9)
    for score, alarm in (
        (scored.if_score, scored.if_alarm),
        (scored.lof_score, scored.lof_alarm),
    ):
        threshold = brute_force.alarm_threshold(scored.isfraud[is_test], score[is_test])
        np.testing.assert_array_equal(alarm, is_test & (score >= threshold))


def test_calibration_matches_isotonic_regression_on_historical_scores(spark, tables):
    historical_scores = tables.sql(
        f"SELECT isfraud, round(score, 9) FROM {LABELLED} JOIN {forest_scores_sql(LABELLED)} USING (txn_id)"
    )
    new_scores = tables.sql(
        f"SELECT txn_id, round(score, 9) AS score FROM {forest_scores_sql(FEED)}"
    )
    calibration_curve = brute_force.isotonic_fit(*historical_scores.columns)
    expected = new_scores.append_column(
        "probability",
        [np.interp(new_scores["score"], calibration_curve.index, calibration_curve)],
    )
    with override_spark_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert_same_rows(predictions.score_calibration(spark, tables.path), expected)
