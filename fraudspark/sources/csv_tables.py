"""Read and write tables as CSV files that round-trip without loss."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnan, when
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from fraudspark.functions.columns import named
from fraudspark.runtime import session_settings
from fraudspark.sources.versions import VersionedFolder

# Spark's defaults trim whitespace, escape with backslashes and rewrite line breaks inside quotes.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str, header: Sequence[str] | None = None) -> None:
    """Write CSV files with headers to a new folder. Nulls, NaNs and empty strings become empty fields.

    ``header`` overrides the column names and may contain names that differ only in case.
    """
    columns = []
    for field in df.schema:
        column = named(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            column = when(~isnan(column), column)
        elif isinstance(field.dataType, StringType):
            column = when(column != "", column)
        columns.append(column.alias(field.name))
    df = df.select(*columns)
    with session_settings(
        df.sparkSession, {"spark.sql.caseSensitive": "true"} if header else {}
    ):
        df.toDF(*header or df.columns).write.options(**_CSV_OPTIONS).csv(folder)


def read_csv(
    spark: SparkSession,
    schema: StructType | str,
    *folders: str,
    line_breaks: bool = True
) -> DataFrame:
    """Read files written by :func:`write_csv`. A malformed record fails the job instead of being parsed as nulls.

    Set ``line_breaks=False`` if no field can span multiple lines, so large files can be split and read in parallel.
    """
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine=line_breaks, mode="FAILFAST")
        .schema(schema)
        .csv(list(folders))
    )


def export_csv(df: DataFrame, folder: str) -> DataFrame:
    """Publish ``df`` as the folder's CSV export, superseding the previous version, and read it back."""
    with VersionedFolder(df.sparkSession, folder).publishing() as version:
        write_csv(df, version.path)
    return read_csv(df.sparkSession, df.schema, version.path)
