"""Load CSV files into DataFrames of headers and numbered lines, from a directory tree or a DataFrame of file contents.

Spark's CSV reader is unsuitable here: each file has its own header, and invalid lines must be retained with a
rejection reason. A record is one line, terminated by LF or CRLF. Empty lines and a byte-order mark are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
    zeroifnull,
)

from fraudspark.operators.lookups import join_lookup
from fraudspark.runtime import materialize, create_local_dataframe, spread
from fraudspark.schema import EXPORT_COLUMNS, REQUIRED_HEADERS
from fraudspark.sources import files

CSV_SUFFIX = ".csv"

_CSV_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'
_FIRST_LINE_PATTERN = r"\A\ufeff?+((?:\r?\n)*+(?:[^\r\n]++|\r(?!\n))*+)"
_LAYOUT_COLUMNS = ("accepted", "n_columns", "places", "extra_names", "extra_places")


@dataclass(frozen=True)
class CsvFiles:
    """CSV files split into ``headers`` (one row per file) and ``lines`` (one row per non-empty data line).

    Both include ``file_path`` and the file's layout: ``accepted`` (whether it has the required columns),
    ``n_columns``, and ``places`` (1-based positions of the known columns, 0 if absent). Extra columns are listed
    in ``extra_names`` and ``extra_places``. ``headers`` also lists the missing required columns in ``lacking``.
    ``line`` and ``line_no`` are the text and physical line number of the header or data line.
    """

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def from_texts(cls, contents_df: DataFrame) -> "CsvFiles":
        """Build from ``(file_path, body)`` rows. Lines are repartitioned, since one large file can cause skew."""
        files_df = with_columns_evaluated_once(
            filter_csv_files(contents_df),
            top=regexp_extract("body", _FIRST_LINE_PATTERN, 1),
        )
        header = nullif(substring_index("top", "\n", -1), lit(""))
        header_line_no = when(
            header.isNotNull(), regexp_count("top", lit("\n")).cast("bigint") + 1
        )
        layout_df = _with_layout(
            files_df.withColumns({"line": header, "line_no": header_line_no}),
            REQUIRED_HEADERS,
        )
        exploded_lines = posexplode(split("body", r"\r?\n")).alias("index", "line")
        numbered_df = layout_df.select(
            "file_path",
            *_LAYOUT_COLUMNS,
            col("line_no").alias("header_no"),
            exploded_lines,
        )
        numbered_df = numbered_df.withColumn("line_no", col("index").cast("bigint") + 1)
        return cls(
            layout_df.drop("body", "top"), spread(_filter_data_lines(numbered_df))
        )

    @classmethod
    def from_listing(
        cls, listing_df: DataFrame, required_columns: Sequence[str] = REQUIRED_HEADERS
    ) -> "CsvFiles":
        """Build from the output of :func:`list_csv_files`. Large files are split into blocks and read in parallel."""
        listing_df = materialize(listing_df)
        lines_df = _read_blocks(
            listing_df.sparkSession,
            [row.uri for row in listing_df.select("uri").collect()],
        )
        preceding_blocks = (
            Window.partitionBy("location")
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        blocks_df = materialize(
            lines_df.groupBy("location", "block")
            .agg(
                F.min("serial").alias("first_serial"),
                count("*").alias("n_lines"),
                F.min(when(col("line") != "", struct("serial", "line"))).alias("top"),
            )
            .withColumn(
                "shift",
                zeroifnull(F.sum("n_lines").over(preceding_blocks))
                + 1
                - col("first_serial"),
            )
        )
        first_lines_df = (
            blocks_df.dropna(subset=["top"])
            .groupBy("location")
            .agg(
                F.min(expr("top.serial + shift")).alias("line_no"),
                min_by("top.line", "block").alias("line"),
            )
        )
        headers_df = materialize(
            _with_layout(
                listing_df.join(first_lines_df, "location", "left"), required_columns
            )
        )
        layout_df = headers_df.join(blocks_df, "location").select(
            "location",
            "block",
            "shift",
            "file_path",
            *_LAYOUT_COLUMNS,
            col("line_no").alias("header_no"),
        )
        joined_df = join_lookup(lines_df, layout_df, ["location", "block"], "serial")
        numbered_df = joined_df.withColumn("line_no", expr("serial + shift"))
        return cls(headers_df.drop("location", "uri"), _filter_data_lines(numbered_df))


def filter_csv_files(df: DataFrame) -> DataFrame:
    """Keep rows whose ``file_path`` has the CSV extension (case-sensitive)."""
    return df.filter(col("file_path").endswith(CSV_SUFFIX))


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """List CSV files recursively, with ``file_path`` relative to ``folder``. Raises if the folder does not exist."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"The source folder {folder} does not exist")
    uris = [(uri,) for uri in files.walk(spark, folder) if uri.endswith(CSV_SUFFIX)]
    path_columns = {
        "location": _uri_to_path(col("uri")),
        "file_path": _relative_path(spark, folder, col("uri")),
    }
    return create_local_dataframe(spark, uris, "uri string").withColumns(path_columns)


def require_csv_files(files_df: DataFrame, source: str) -> DataFrame:
    """Keep rows whose ``file_path`` is a CSV file. Raises an error naming ``source`` if there are none."""
    if filter_csv_files(files_df).isEmpty():
        raise FileNotFoundError(f"There are no {CSV_SUFFIX} files in {source}")
    return filter_csv_files(files_df)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields. Quoted fields have their outer quotes stripped and doubled quotes unescaped."""

    def unquote_field(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.like('"%"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN))
    return when(line.contains('"'), transform(raw_fields, unquote_field)).otherwise(
        split(line, ",")
    )


def missing_header_columns(column_names: Sequence[str]) -> Column:
    """Return the ``column_names`` missing from the ``header`` column as a comma-separated string."""
    return array_join(array_except(lit(list(column_names)), "header"), ",")


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, so the optimiser cannot inline them at every reference."""
    return rows.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def _with_layout(
    first_lines_df: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    extra_names = array_except("header", lit(list(EXPORT_COLUMNS)))
    return with_columns_evaluated_once(
        first_lines_df, header=coalesce(split_fields(col("line")), array())
    ).withColumns(
        {
            "lacking": missing_header_columns(required_columns),
            "accepted": missing_header_columns(required_columns) == "",
            "n_columns": size("header"),
            "places": array(
                *(array_position("header", name).cast("int") for name in EXPORT_COLUMNS)
            ),
            "extra_names": extra_names,
            "extra_places": transform(
                extra_names, lambda name: array_position("header", name).cast("int")
            ),
        }
    )


def _filter_data_lines(numbered_df: DataFrame) -> DataFrame:
    return numbered_df.filter("line != '' AND line_no > header_no").select(
        "file_path", "line_no", "line", *_LAYOUT_COLUMNS
    )


def _read_blocks(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read every physical line with its file path, block offset and a ``serial`` that increments within the block."""
    return files.read_files(spark, uris, "text", lineSep="\n").select(
        _uri_to_path(col("uri")).alias("location"),
        "block",
        monotonically_increasing_id().alias("serial"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )


def _uri_to_path(uri: Column) -> Column:
    """Return the decoded path of a URI, without scheme or host."""
    encoded_path = regexp_replace(uri, r"\A[^:/]+:(//[^/]*)?", "")
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def _relative_path(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Return a file's path relative to ``folder``, or its name if ``folder`` is the file itself."""
    root = files.absolute_path(spark, folder).rstrip("/")
    relative_path = substr(_uri_to_path(uri), lit(len(root) + 2))
    return when(relative_path != "", relative_path).otherwise(
        substring_index(_uri_to_path(uri), "/", -1)
    )
