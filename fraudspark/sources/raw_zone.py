"""The raw zone, which stores each valid line of every delivered CSV file exactly once, with a unique id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fraudspark.runtime import materialize, create_local_dataframe
from fraudspark.schema import ID, TRANSACTION_SCHEMA, VALUE_COLUMNS
from fraudspark.sources.csv_files import CsvFiles
from fraudspark.sources.csv_records import (
    get_valid_rows,
    parse_lines,
    get_quarantined_lines,
    summarize_files,
    with_id_offsets,
    with_line_ids,
)
from fraudspark.sources.csv_tables import read_csv, write_csv
from fraudspark.sources.versions import Version, VersionedFolder

DELIVERIES_DIR = "deliveries"

_ROWS_SCHEMA = f"{TRANSACTION_SCHEMA}, file_path string"
_QUARANTINE_SCHEMA = "file_path string, line_no bigint, line string, reason string"
_FILES_SCHEMA = (
    "file_path string, status string, n_columns int, n_rows bigint, n_bad bigint, n_normal bigint, "
    "n_fraud bigint, n_missing bigint, last_line_no bigint, id_offset bigint"
)


class RawZone:
    """Ingested CSV data. Each load publishes one delivery with ``rows``, ``quarantine`` and ``files`` tables.

    Files are identified by path and ingested once, so a corrected file must use a new path. Each file is
    allocated its own id range, and a row's id is the range offset plus its line number. Ids are therefore
    unique without hashing, stable, and traceable to the source line.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.deliveries = VersionedFolder(spark, f"{path}/{DELIVERIES_DIR}")

    def unseen(self, candidates_df: DataFrame) -> DataFrame:
        """Return the rows of ``candidates_df`` whose ``file_path`` has not been ingested yet."""
        return candidates_df.join(
            self._table("files", _FILES_SCHEMA).select("file_path"),
            "file_path",
            "left_anti",
        )

    def load(self, csv: CsvFiles) -> None:
        """Publish :meth:`unseen` files as one delivery. A failed load publishes nothing."""
        parsed_df = materialize(parse_lines(csv).drop("extras"))
        headers_df = materialize(csv.headers)
        (last_id,) = (
            self._table("files", _FILES_SCHEMA)
            .agg(F.max(expr("id_offset + last_line_no")))
            .first()
        )

        with self.deliveries.publishing() as delivery:
            get_quarantined_lines(headers_df, parsed_df).write.parquet(
                f"{delivery.path}/quarantine"
            )
            with_id_offsets(
                summarize_files(headers_df, parsed_df), last_id or 0
            ).write.parquet(f"{delivery.path}/files")
            valid_df = with_line_ids(
                get_valid_rows(parsed_df), self._table("files", _FILES_SCHEMA, delivery)
            )
            write_csv(
                valid_df.select(ID, *VALUE_COLUMNS, "file_path"),
                f"{delivery.path}/rows",
            )

    def rows(self, delivery: Version | None = None) -> DataFrame:
        """Read transactions with their ``file_path`` from one delivery, or from all deliveries by default."""
        if paths := self._paths("rows", delivery):
            return read_csv(self._spark, _ROWS_SCHEMA, *paths, line_breaks=False)
        return create_local_dataframe(self._spark, [], _ROWS_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return invalid lines and rejected files' headers and lines, with reasons."""
        return self._table("quarantine", _QUARANTINE_SCHEMA)

    def files(self) -> DataFrame:
        """Return one summary row per delivered file."""
        return self._table("files", _FILES_SCHEMA).drop("last_line_no", "id_offset")

    def _table(
        self, table_name: str, schema: str, delivery: Version | None = None
    ) -> DataFrame:
        paths = self._paths(table_name, delivery)
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self._spark, [], schema)
        )

    def _paths(self, table_name: str, delivery: Version | None) -> list[str]:
        return [
            f"{version.path}/{table_name}"
            for version in ([delivery] if delivery else self.deliveries.newest_first())
        ]
