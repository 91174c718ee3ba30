"""CSV ingestion and export queries."""

from pyspark.sql import DataFrame, SparkSession

from fraudspark.plans.ingest import ingest_texts
from fraudspark.runtime import new_scratch_path
from fraudspark.sources.csv_files import CsvFiles
from fraudspark.sources.csv_records import (
    get_invalid_lines,
    check_headers,
    get_valid_rows,
    infer_columns,
    parse_lines,
)
from fraudspark.sources.csv_tables import export_csv
from fraudspark.sources.tables import DataFolder
from fraudspark.sources.versions import VersionedFolder


def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloaded CSV files into a raw zone and summarise each file."""
    return ingest_texts(
        DataFolder(spark, data_dir).table("export_files"),
        new_scratch_path(spark, "raw-zone"),
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of all downloaded CSV files into one typed DataFrame."""
    return get_valid_rows(parse_lines(_load_export_files(spark, data_dir))).drop(
        "line_no"
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines from accepted files, with the failure reason, so they can be repaired."""
    invalid_df = get_invalid_lines(
        parse_lines(_load_export_files(spark, data_dir))
    ).filter("reason != 'rejected_file'")
    return (
        VersionedFolder(spark, new_scratch_path(spark, "bad-lines"))
        .publish_table(invalid_df)
        .drop("line_no")
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type and training role of each column in each downloaded CSV file."""
    return infer_columns(_load_export_files(spark, data_dir))


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required columns and balance columns missing from each downloaded CSV file."""
    return check_headers(_load_export_files(spark, data_dir))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as CSV and return the contents of the written files."""
    return export_csv(
        DataFolder(spark, data_dir).history(), new_scratch_path(spark, "csv-export")
    )


def _load_export_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    return CsvFiles.from_texts(DataFolder(spark, data_dir).table("export_files"))
