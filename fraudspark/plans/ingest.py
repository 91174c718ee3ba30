"""Ingestion jobs: load CSV files into the raw zone and quarantine invalid transactions."""

from pyspark.sql import DataFrame, SparkSession

from fraudspark.operators.validation import ValidationRules
from fraudspark.sources.csv_files import (
    CsvFiles,
    filter_csv_files,
    list_csv_files,
    require_csv_files,
)
from fraudspark.sources.raw_zone import RawZone
from fraudspark.sources.versions import VersionedFolder


def ingest_folder(
    spark: SparkSession, source_path: str, raw_zone_path: str
) -> DataFrame:
    """Incrementally load CSV files from a directory tree and return a summary of all files loaded so far."""
    zone = RawZone(spark, raw_zone_path)
    load_new_files(
        require_csv_files(list_csv_files(spark, source_path), source_path), zone
    )
    return zone.files()


def ingest_texts(texts: DataFrame, raw_zone_path: str) -> DataFrame:
    """Like :func:`ingest_folder`, but read the files from a DataFrame of ``(file_path, body)`` rows."""
    zone = RawZone(texts.sparkSession, raw_zone_path)
    load_new_texts(require_csv_files(texts, "the download"), zone)
    return zone.files()


def load_new_files(listing: DataFrame, zone: RawZone) -> None:
    """Load any listed files that have not yet been ingested into the raw zone."""
    new_files = zone.unseen(listing)
    if not new_files.isEmpty():
        zone.load(CsvFiles.from_listing(new_files))


def load_new_texts(texts: DataFrame, zone: RawZone) -> None:
    """Load any CSV files in ``texts`` that have not yet been ingested into the raw zone."""
    new_files = zone.unseen(filter_csv_files(texts))
    if not new_files.isEmpty():
        zone.load(CsvFiles.from_texts(new_files))


def read_raw_transactions(spark: SparkSession, raw_zone_path: str) -> DataFrame:
    """Read transactions from the raw zone. If every file was rejected, raise an error listing the missing columns."""
    zone = RawZone(spark, raw_zone_path)
    if zone.files().filter("status = 'loaded'").isEmpty():
        reasons = (
            zone.quarantine()
            .filter("reason != 'rejected_file'")
            .select("reason")
            .distinct()
            .collect()
        )
        raise ValueError(
            f"No file could be loaded: each {' or '.join(sorted(row.reason for row in reasons))}"
        )
    return zone.rows().drop("file_path")


def quarantine_invalid(
    transactions: DataFrame,
    output_path: str,
    rules: ValidationRules = ValidationRules(),
) -> DataFrame:
    """Publish the ``clean`` and ``quarantine`` tables as one version and return the quarantined rows."""
    spark = transactions.sparkSession
    validated = rules.with_reasons(transactions)
    with VersionedFolder(spark, output_path).publishing() as version:
        validated.filter("n_reasons = 0").select(*transactions.columns).write.parquet(
            f"{version.path}/clean"
        )
        validated.filter("n_reasons > 0").write.parquet(f"{version.path}/quarantine")
    return spark.read.schema(validated.schema).parquet(f"{version.path}/quarantine")
