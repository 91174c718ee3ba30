"""Tests for versioned outputs, quarantining, history upserts and shared folder configuration."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from fraudspark.operators.metrics import METRIC_NAMES
from fraudspark.plans.ingest import quarantine_invalid
from fraudspark.plans.retraining import upsert_history
from fraudspark.runtime import get_shared_folder, create_local_dataframe
from fraudspark.schema import REPORT_SCHEMA
from fraudspark.sources.ranged_table import RangePartitionedTable
from fraudspark.sources.tables import DataFolder, read_transactions
from fraudspark.sources.versions import VersionedFolder
from tests.support import assert_same_rows, get_physical_plan

METRICS_SCHEMA = ", ".join(
    ["run_id bigint, model_name string", *(f"{name} double" for name in METRIC_NAMES)]
)


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.read_table()
    folder.publish_table(spark.range(3))

    with pytest.raises(OSError, match="stopped"), folder.publishing() as version:
        spark.range(9).write.parquet(version.path)
        raise OSError("stopped")
    assert folder.read_table().count() == 3

    folder.publish_table(spark.range(5))
    assert folder.read_table().count() == 5
    assert [version.number for version in folder.newest_first()] == [1, 0]


def test_every_transaction_is_either_clean_or_quarantined(spark, tables, tmp_path):
    history_df = DataFolder(spark, tables.path).history()
    quarantine_invalid(history_df.limit(10), str(tmp_path))
    invalid_df = quarantine_invalid(history_df, str(tmp_path))
    clean_df = spark.read.parquet(
        f"{VersionedFolder(spark, str(tmp_path)).current_path()}/clean"
    )
    assert_same_rows(
        clean_df.unionByName(invalid_df.select(*history_df.columns)),
        history_df,
        tolerance=0,
    )


def test_upsert_history_is_idempotent(spark, tables, tmp_path):
    source = DataFolder(spark, tables.path)
    target = RangePartitionedTable(spark, str(tmp_path), rows_per_file=300)
    upsert_history(source.history(), source.deliveries(), source.reports(), target)
    snapshot_df = target.read()
    rerun_df = upsert_history(
        source.history(), source.deliveries(), source.reports(), target
    )

    assert rerun_df.select("action").distinct().collect() == [("kept",)]
    assert_same_rows(read_transactions(spark, target.path), snapshot_df, tolerance=0)


def test_upsert_history_rewrites_only_affected_files(spark, tmp_path):
    history_df = spark.range(0, 2000, 2).selectExpr("id AS txn_id", "0L AS isfraud")
    feed_df = create_local_dataframe(spark, [(-5,), (1001,)], "txn_id bigint")
    target = RangePartitionedTable(spark, str(tmp_path), 100)
    reports_df = create_local_dataframe(
        spark, [(txn_id, txn_id, 1, None) for txn_id in (-5, 1000, 1001)], REPORT_SCHEMA
    )
    upsert_history(history_df, feed_df, reports_df.limit(0), target)
    files_before = set(target.read().inputFiles())
    assert (
        len(files_before) == 10
        and len(target.find(reports_df, before=1).inputFiles()) == 2
    )

    merged_df = upsert_history(history_df, feed_df, reports_df, target)
    expected_changes = [
        (-5, 1, "inserted"),
        (1000, 1, "relabelled"),
        (1001, 1, "inserted"),
    ]
    assert (
        sorted(merged_df.filter("action != 'kept' OR isfraud = 1").collect())
        == expected_changes
        and merged_df.count() == 1002
    )
    assert len(
        files_before - set(target.read().inputFiles())
    ) == 2 and "Join" not in get_physical_plan(merged_df)
    assert target.find(history_df, before=2).count() == 1000


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
