"""Shared fixtures. ``TEST_DATA_DIR`` points to the folder containing ``sf0.001``, ``sf0.01`` and ``sf0.1``."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_copy, write_empty_copy
from tests.support import LocalTables

# The tests run thousands of tiny jobs, on which the optimising JIT compiler never pays off.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root, tmp_path_factory) -> LocalTables:
    """The smallest dataset with edge-case rows added, or the dataset specified by ``TEST_DATA_SET``."""
    if dataset_name := os.environ.get("TEST_DATA_SET"):
        return LocalTables(data_root / dataset_name)
    return LocalTables(
        write_edge_case_copy(data_root / "sf0.001", tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture(scope="session")
def larger_tables(data_root) -> LocalTables:
    """A dataset with enough fraud cases to evaluate model quality."""
    return LocalTables(data_root / os.environ.get("TEST_DATA_SET", "sf0.01"))


@pytest.fixture(scope="session")
def empty_tables(data_root, tmp_path_factory) -> LocalTables:
    """A dataset with saved models but no transactions, reports, files or scores."""
    return LocalTables(
        write_empty_copy(data_root / "sf0.001", tmp_path_factory.mktemp("empty"))
    )
