"""Streaming ingestion: load CSV files into the raw zone and validate the feed against data quality rules."""

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from fraudspark.functions.columns import to_indicator, is_fraud, is_normal, sum_or_zero
from fraudspark.operators.validation import ValidationRules, report_checks
from fraudspark.plans.ingest import load_new_files, load_new_texts
from fraudspark.schema import ID
from fraudspark.sources.csv_files import list_csv_files
from fraudspark.sources.raw_zone import RawZone
from fraudspark.sources.versions import VersionedFolder
from fraudspark.streaming.jobs import (
    StreamJob,
    add_to_totals,
    deduplicate_stream,
    build_totals_job,
)


def file_ingest(
    file_stream: DataFrame, raw_zone_path: str, output_path: str
) -> StreamJob:
    """Load a stream of ``(file_path, body)`` rows into the raw zone and maintain a summary per transaction hour."""
    return _build_ingest_job(file_stream, load_new_texts, raw_zone_path, output_path)


def folder_ingest(
    spark: SparkSession, source_path: str, raw_zone_path: str, output_path: str
) -> StreamJob:
    """Like :func:`file_ingest`, but for CSV files that arrive in a folder or any of its subfolders.

    Spark's file source would skip some file names and read each file in one task, so every trigger lists the folder.
    """
    trigger_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return _build_ingest_job(
        trigger_stream,
        lambda _batch_df, zone: load_new_files(
            list_csv_files(spark, source_path), zone
        ),
        raw_zone_path,
        output_path,
    )


def hourly_validation(
    feed: DataFrame, output_path: str, rules: ValidationRules = ValidationRules()
) -> StreamJob:
    """Count violations per rule and arrival hour. Failed rules are recorded in the table and never raise an error."""
    # Unlike date_trunc, this avoids a conversion through the session time zone.
    hour_start = expr(
        "timestampadd(HOUR, hour(received_at), CAST(CAST(received_at AS date) AS timestamp_ntz))"
    )
    checks = rules.checks(feed)
    violations = (check.violated.alias(name) for name, check in checks.items())
    checked_df = deduplicate_stream(
        feed.select(ID, hour_start.alias("hour_start"), *violations), ID
    )
    violation_indicators = (
        to_indicator(col(name)).cast("bigint").alias(name) for name in checks
    )

    def build_report(totals_df: DataFrame) -> DataFrame:
        return report_checks(totals_df, checks, "hour_start").drop("share")

    return build_totals_job(
        checked_df.select("hour_start", expr("1L AS n_rows"), *violation_indicators),
        "hour_start",
        output_path,
        build_report,
    )


def _build_ingest_job(
    stream: DataFrame,
    load_new: Callable[[DataFrame, RawZone], None],
    raw_zone_path: str,
    output_path: str,
) -> StreamJob:
    """Build an idempotent job: the raw zone skips loaded files, and the summary version tracks counted deliveries."""
    spark = stream.sparkSession
    zone = RawZone(spark, raw_zone_path)
    totals = VersionedFolder(spark, f"{output_path}/table")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        load_new(batch_df, zone)
        next_version = totals.next_number()
        pending_deliveries = itertools.takewhile(
            lambda version: version.number >= next_version,
            zone.deliveries.newest_first(),
        )
        for delivery in sorted(pending_deliveries):
            add_to_totals(
                totals, delivery.number, "step", _hourly_summary(zone.rows(delivery))
            )

    def read_summary() -> DataFrame:
        return totals.read_table() if totals.latest() else _hourly_summary(zone.rows())

    return StreamJob(
        spark, stream.writeStream.foreachBatch(process_batch), output_path, read_summary
    )


def _hourly_summary(df: DataFrame) -> DataFrame:
    """Aggregate by hour. All metrics are additive across deliveries, even ``n_files``: each file is in only one."""
    return df.groupBy("step").agg(
        count("*").alias("n_rows"),
        count_if(is_normal()).alias("n_normal"),
        count_if(is_fraud()).alias("n_fraud"),
        count_distinct("file_path").alias("n_files"),
        sum_or_zero("amount").alias("total_amount"),
    )
