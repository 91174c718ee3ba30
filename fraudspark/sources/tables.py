"""Readers for input tables: a folder of named Parquet tables, or a transactions table in any supported format."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fraudspark.functions.columns import quote_identifier
from fraudspark.operators.labels import deduplicate_feed
from fraudspark.schema import EXPORT_COLUMNS, ID, REQUIRED_HEADERS
from fraudspark.sources import files
from fraudspark.sources.csv_files import CSV_SUFFIX, CsvFiles, list_csv_files
from fraudspark.sources.csv_records import with_id_offsets, with_line_ids
from fraudspark.sources.csv_tables import read_csv
from fraudspark.sources.csv_transactions import CsvTransactions
from fraudspark.sources.ranged_table import RangePartitionedTable
from fraudspark.sources.raw_zone import DELIVERIES_DIR, RawZone
from fraudspark.sources.versions import VersionedFolder

_COLUMN_TYPES = {
    name.lower(): dtype for name, dtype in {ID: "bigint", **EXPORT_COLUMNS}.items()
}


@dataclass(frozen=True)
class DataFolder:
    """A folder that stores each table as ``<name>.parquet``."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.parquet(self.path_of(name))

    def path_of(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.path}/{name}.parquet"

    def history(self) -> DataFrame:
        """Read the labelled historical transactions."""
        return self.table("transactions")

    def deliveries(self) -> DataFrame:
        """Read the raw unlabelled feed, including redelivered duplicates."""
        return self.table("new_transactions")

    def feed(self) -> DataFrame:
        """Read the unlabelled feed, deduplicated to one row per transaction."""
        return deduplicate_feed(self.deliveries())

    def reports(self) -> DataFrame:
        """Read the fraud reports, which provide delayed labels for transactions."""
        return self.table("fraud_reports")


def read_transactions(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str] = REQUIRED_HEADERS,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read a raw zone, a published table, or CSV or Parquet files, lowercasing the column names.

    CSV files follow the raw zone's validation rules: files missing any of ``required_columns`` are rejected, and
    invalid lines are dropped with a warning and published to ``quarantine_path``, if set. Inputs without a ``txn_id``
    get one derived from each row's file and position, regardless of how the file is split on read.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"The input {path} does not exist")
    if _is_raw_zone(spark, path):
        return RawZone(spark, path).rows().drop("file_path")
    if is_external_csv(spark, path):
        csv = CsvTransactions.of(
            CsvFiles.from_listing(list_csv_files(spark, path), required_columns)
        ).with_own_ids()
        quarantined_df = csv.quarantine()
        if quarantine_path:
            VersionedFolder(spark, quarantine_path).publish_table(quarantined_df)
        return csv.table()
    df = _read_stored_table(spark, path)
    df = df if ID in map(str.lower, df.columns) else _with_row_ids(df)
    df = df.toDF(*map(str.lower, df.columns))
    return df.withColumns(
        {
            name: col(name).cast(_COLUMN_TYPES[name])
            for name in df.columns
            if name in _COLUMN_TYPES
        }
    )


def is_external_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains CSV files that were not written by this package."""
    is_internal = _is_raw_zone(spark, path) or VersionedFolder(spark, path).latest()
    return files.exists(spark, path) and not is_internal and _contains_csv(spark, path)


def _is_raw_zone(spark: SparkSession, path: str) -> bool:
    return VersionedFolder(spark, f"{path}/{DELIVERIES_DIR}").latest() is not None


def _contains_csv(spark: SparkSession, path: str) -> bool:
    return any(uri.endswith(CSV_SUFFIX) for uri in files.walk(spark, path))


def _read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read plain Parquet files, or the latest version of a table published by this package."""
    latest_version = VersionedFolder(spark, path).latest()
    if latest_version is None:
        return spark.read.parquet(path)
    if RangePartitionedTable(spark, path).exists():
        return RangePartitionedTable(spark, path).read()
    if _contains_csv(spark, latest_version.path):
        column_names = spark.read.csv(latest_version.path, header=True).columns
        schema = ", ".join(
            f"{quote_identifier(name)} {_COLUMN_TYPES.get(name, 'string')}"
            for name in column_names
        )
        return read_csv(spark, schema, latest_version.path)
    return spark.read.parquet(latest_version.path)


def _with_row_ids(df: DataFrame) -> DataFrame:
    numbered_df = df.selectExpr(
        "struct(*) AS row", "_metadata.file_path", "_metadata.row_index + 1 AS line_no"
    )
    offsets_df = with_id_offsets(
        numbered_df.groupBy("file_path").agg(F.max("line_no").alias("last_line_no"))
    )
    return with_line_ids(numbered_df, offsets_df).select(ID, "row.*")
