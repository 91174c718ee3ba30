"""Shared utilities for starting streaming jobs and processing each delivered row exactly once.

No job uses a watermark, because rows and reports must be counted no matter how late they arrive. State is
therefore stored on disk in RocksDB, unless the session configures another state store.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fraudspark.runtime import (
    SHUFFLE_SETTING,
    materialize,
    session_settings,
    create_local_dataframe,
    get_parallelism,
)
from fraudspark.schema import ID
from fraudspark.sources.ranged_table import RangePartitionedTable
from fraudspark.sources.versions import VersionedFolder

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A stream with its sink and a function that reads its output table.

    The checkpoint is stored next to that table in ``output``. Restarting the same job on the same folder resumes
    from the checkpoint; every sink is idempotent, so a replayed batch is counted only once.
    """

    spark: SparkSession
    writer: DataStreamWriter
    output: str
    table: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query with an optional trigger, such as ``processingTime="1 minute"``."""
        writer = self.writer.option("checkpointLocation", f"{self.output}/progress")
        defaults = _STATE_STORE_DEFAULTS | {
            SHUFFLE_SETTING: str(get_parallelism(self.spark))
        }
        # A query copies the session settings on startup, so they can be restored immediately afterwards.
        missing_settings = {
            name: value
            for name, value in defaults.items()
            if not self.spark.conf.get(name, None)
        }
        with session_settings(self.spark, missing_settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the output table."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.table()


def build_totals_job(
    changes_df: DataFrame,
    key: str,
    output_path: str,
    format_totals: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Build a job that maintains the sums of all other columns per ``key`` and applies ``format_totals`` on read."""
    totals = VersionedFolder(changes_df.sparkSession, f"{output_path}/table")

    def read_table() -> DataFrame:
        return format_totals(
            totals.read_table() if totals.latest() else empty_like(changes_df)
        )

    writer = changes_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: add_to_totals(totals, batch_id, key, batch_df)
    )
    return StreamJob(
        changes_df.sparkSession, writer.outputMode("update"), output_path, read_table
    )


def add_to_totals(
    totals: VersionedFolder, version: int, key: str, changes_df: DataFrame
) -> None:
    """Add ``changes_df`` to the previous version of a small totals table and publish the result as ``version``."""
    if previous := totals.latest(before=version):
        changes_df = changes_df.unionByName(
            totals.spark.read.schema(changes_df.schema).parquet(previous.path)
        )
    sums = [F.sum(name).alias(name) for name in changes_df.columns if name != key]
    totals.publish_table(changes_df.groupBy(key).agg(*sums), version)


def upsert_events(
    table: RangePartitionedTable,
    batch_id: int,
    events_df: DataFrame,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Merge a batch of events into each transaction's stored row, rewriting only the affected files.

    Returns the events aggregated per transaction.
    """

    def aggregate_by_id(df: DataFrame) -> DataFrame:
        return df.groupBy(ID).agg(*agg_exprs)

    updates_df = materialize(aggregate_by_id(events_df))
    table.update(
        updates_df,
        lambda existing_df: aggregate_by_id(existing_df.unionByName(updates_df)),
        empty_like(updates_df),
        batch_id,
    )
    return updates_df


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the columns of a batch or streaming DataFrame."""
    return create_local_dataframe(df.sparkSession, [], df.schema.toNullable().toDDL())


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit each row only in the first batch that contains it, assuming rows with the same ``key`` are duplicates.

    Built-in streaming deduplication would shuffle all duplicates of a hot key to one task. This aggregation combines
    them before the shuffle, and requires the ``update`` output mode.
    """
    first_values = [first(name).alias(name) for name in stream.columns if name != key]
    is_new = F.min("batch_time") == F.max("batch_time")
    aggregated_df = (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(key)
        .agg(*first_values, is_new.alias("is_new"))
    )
    return aggregated_df.filter("is_new").select(*stream.columns)
