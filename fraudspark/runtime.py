"""Utilities for Spark sessions, shared storage, checkpointing, partitioning and concurrent jobs."""

import operator
import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")


class _DriverLock(threading.Semaphore):
    """A picklable lock, so closures that reference it can be serialised for executors."""

    def __reduce__(self) -> tuple:
        return threading.Semaphore, ()


_CLEANUP_LOCK = _DriverLock()


def get_session(app_name: str = "fraudspark") -> SparkSession:
    """Return the active session or create one. Master and resource settings are left to ``spark-submit``."""
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="fraudspark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/fraudspark/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss.

    Spark deletes the shuffle files as soon as the computation finishes instead of waiting for garbage collection.
    """
    get_shared_folder(df.sparkSession)
    # A DataFrame captures the cleanup setting when it is created, so the override is only needed here.
    with _CLEANUP_LOCK, session_settings(df.sparkSession, {CLEANUP_SETTING: "true"}):
        cleanup_enabled_df = df.selectExpr("*")
    return cleanup_enabled_df.checkpoint()


def materialize_and_observe(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Checkpoint ``df`` with :func:`materialize` and compute ``aggregates`` in the same pass to avoid another scan.

    The aggregates are observed in the job's final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    names = [f"measure_{i}" for i in range(len(aggregates))]
    checkpointed_df = materialize(
        df.observe(
            observation, *(agg.alias(name) for name, agg in zip(names, aggregates))
        )
    )
    metrics = observation.get
    return checkpointed_df, [metrics[name] for name in names]


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the number of shuffle partitions.

    In local mode, Spark's default shuffle partition count is ignored because it would only create tiny tasks.
    """
    shuffle_partitions = (
        spark.conf.get(SHUFFLE_SETTING, None)
        if _is_local(spark)
        else spark.conf.get(SHUFFLE_SETTING)
    )
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 1))


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` evenly across the cluster before work that costs far more than the shuffle.

    Spark sizes partitions by bytes, which leaves cores idle when small rows are expensive to process.
    """
    return df.repartition(get_parallelism(df.sparkSession))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local tuples, with size statistics available to the optimiser."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Apply ``func`` to a few keys, one thread per key, overlapping their jobs to improve cluster utilisation."""
    keys = list(keys)
    get_shared_folder(spark)
    with ThreadPoolExecutor(max(len(keys), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), key) for key in keys
        ]
        return {key: future.result() for key, future in zip(keys, futures)}


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps with :func:`map_concurrently` and return their results in order."""
    return list(map_concurrently(spark, operator.call, steps).values())


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
