"""Tests for streaming job recovery after a mid-batch failure."""

import itertools
import threading
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from fraudspark.models.bundle import SavedModelBundle
from fraudspark.sources import files
from fraudspark.sources.raw_zone import RawZone
from fraudspark.streaming import intake
from tests.awkward_data import HEADER, LINE


@pytest.fixture
def saved(spark, tables):
    return SavedModelBundle(spark, tables.path)


@pytest.fixture
def stop_and_resume(monkeypatch, tmp_path):
    """Return a runner that fails a job after its nth publish, before the batch is committed, and then restarts it."""

    def run_with_restart(make_job, fail_after: int):
        original_create_text = files.create_text
        call_counter = itertools.count(1)

        def publish_then_fail(*args):
            original_create_text(*args)
            if next(call_counter) == fail_after:
                raise OSError("stopped")

        with monkeypatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patcher.setattr(files, "create_text", publish_then_fail)
            make_job(f"{tmp_path}/output").catch_up()
        return make_job(f"{tmp_path}/output").catch_up()

    return run_with_restart


def test_file_ingest_recovers_from_failure_between_load_and_aggregation(
    spark, tmp_path, stop_and_resume
):
    day_dir = tmp_path / "files" / "day 1"
    day_dir.mkdir(parents=True)

    def make_job(output_path):
        return intake.folder_ingest(
            spark, str(day_dir.parent), f"{tmp_path}/raw", output_path
        )

    # Both test files end with a malformed record.
    (day_dir / "a.csv").write_text(f"{HEADER}\n{LINE}\ncut short")
    stop_and_resume(make_job, 1)
    (day_dir / "_b.csv").write_text(f"{HEADER}\n{LINE}\ncut short")

    assert make_job(f"{tmp_path}/output").catch_up().collect() == [
        (7, 2, 0, 2, 2, 200.0)
    ]
    raw_zone = RawZone(spark, f"{tmp_path}/raw")
    assert sorted(row.file_path for row in raw_zone.files().collect()) == [
        "day 1/_b.csv",
        "day 1/a.csv",
    ]
    assert (raw_zone.rows().count(), raw_zone.quarantine().count()) == (2, 2)
