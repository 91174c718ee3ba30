"""Parse CSV export lines into typed columns, using the declared transaction schema or type inference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_and,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    replace,
    size,
    when,
    zeroifnull,
)

from fraudspark.functions.balances import LEAKY_COLUMNS
from fraudspark.functions.columns import to_indicator, is_fraud, is_normal
from fraudspark.operators.lookups import join_lookup
from fraudspark.operators.running import SUM, with_running_aggregates
from fraudspark.schema import BALANCE_HEADERS, EXPORT_COLUMNS, ID, LABEL, VALUE_COLUMNS
from fraudspark.sources.csv_files import (
    CsvFiles,
    missing_header_columns,
    with_columns_evaluated_once,
    split_fields,
)

# Spark's casts also accept padding, "1d" or "Infinity", so validate numbers with a regex first.
_NUMBER_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]++\z",
    "double": r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
}
_MISSING_VALUE_TOKENS = ("", "NaN")
_LINE_COUNT_COLUMNS = ("n_rows", "n_bad", "n_normal", "n_fraud", "n_missing")


def parse_lines(csv: CsvFiles) -> DataFrame:
    """Parse every line into typed transaction columns, with a rejection ``reason`` for invalid lines.

    Reasons are ``rejected_file``, ``bad_shape`` (unclosed quote or wrong field count) and ``bad_number``.
    ``extras`` maps the file's extra column names to their raw string values.
    """
    raw_fields = {
        name: expr(f"get(fields, places[{index}] - 1)")
        for index, name in enumerate(VALUE_COLUMNS)
    }
    column_types = dict(zip(VALUE_COLUMNS, EXPORT_COLUMNS.values()))
    cast_failures = [
        isnull(name) & has_value(raw_fields[name])
        for name, dtype in column_types.items()
        if dtype in _NUMBER_PATTERNS
    ]
    reason = (
        when(~col("accepted"), "rejected_file")
        .when(~_is_well_formed(), "bad_shape")
        .when(greatest(*cast_failures), "bad_number")
    )
    typed_df = with_columns_evaluated_once(
        _with_fields(csv),
        **{
            name: cast_field(raw_fields[name], dtype)
            for name, dtype in column_types.items()
        },
    )
    return typed_df.withColumn("reason", reason).select(
        "file_path",
        "line_no",
        when(isnotnull("reason"), col("line")).alias("line"),
        "reason",
        *VALUE_COLUMNS,
        expr(
            "map_from_arrays(extra_names, transform(extra_places, place -> get(fields, place - 1))) AS extras"
        ),
    )


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed_df.filter("reason IS NULL").select(
        "file_path", "line_no", *VALUE_COLUMNS
    )


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_path", "line_no", "line", "reason"
    )


def get_quarantined_lines(headers_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Union :func:`get_invalid_lines` with the headers of rejected files, giving the missing columns as the reason."""
    rejected_df = headers_df.filter("NOT accepted").selectExpr(
        "file_path", "line_no", "line", "'lacks ' || lacking AS reason"
    )
    return get_invalid_lines(parsed_df).unionByName(rejected_df)


def with_id_offsets(summary_df: DataFrame, last_id: int = 0) -> DataFrame:
    """Add ``id_offset``, the exclusive lower bound of each file's id range. Ranges are allocated in path order."""
    cumulative_df = with_running_aggregates(
        summary_df, [], ["file_path"], {"last_line_no": SUM}
    )
    return cumulative_df.select(
        *summary_df.columns, (col("last_line_no_before") + last_id).alias("id_offset")
    )


def with_line_ids(lines_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Prepend ``txn_id``: the file's id offset plus the line number, regardless of how the file was split."""
    joined_df = join_lookup(
        lines_df, offsets_df.select("file_path", "id_offset"), ["file_path"], "line_no"
    )
    return joined_df.select(expr(f"id_offset + line_no AS {ID}"), *lines_df.columns)


def cast_field(field: Column, dtype: str) -> Column:
    """Cast a string field to ``dtype``, returning null if it is empty or not a valid number of that type."""
    if dtype == "string":
        return when(field != "", field)
    return when(field.rlike(_NUMBER_PATTERNS[dtype]), field.try_cast(dtype))


def has_value(field: Column) -> Column:
    """Return whether a field is neither empty nor NaN."""
    return ~field.isin(*_MISSING_VALUE_TOKENS)


def infer_narrowest_type(field: Column) -> Column:
    """Aggregate to the first of ``bigint``, ``double`` and ``string`` that fits all non-missing values."""
    all_castable = {
        dtype: bool_and(when(has_value(field), cast_field(field, dtype).isNotNull()))
        for dtype in _NUMBER_PATTERNS
    }
    return (
        when(all_castable["bigint"], "bigint")
        .when(~all_castable["double"], "string")
        .otherwise("double")
    )


def check_headers(csv: CsvFiles) -> DataFrame:
    """Report the required columns and balance columns missing from each file's header."""
    return csv.headers.select(
        "file_path",
        col("lacking").alias("missing_required"),
        missing_header_columns(BALANCE_HEADERS).alias("missing_balances"),
        "accepted",
    )


def summarize_files(headers_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return each file's status, valid and invalid line counts, label and missing-value counts, and ``last_line_no``."""
    is_valid = isnull("reason")
    counts_df = (
        parsed_df.filter(is_valid | (col("reason") != "rejected_file"))
        .groupBy("file_path")
        .agg(
            count_if(is_valid).alias("n_rows"),
            count_if(~is_valid).alias("n_bad"),
            count_if(is_valid & is_normal()).alias("n_normal"),
            count_if(is_valid & is_fraud()).alias("n_fraud"),
            F.sum(
                when(
                    is_valid, sum(to_indicator(isnull(name)) for name in VALUE_COLUMNS)
                )
            ).alias("n_nulls"),
            F.max("line_no").alias("last_line_no"),
        )
    )
    n_absent_columns = len(VALUE_COLUMNS) - size(array_remove("places", 0))
    return (
        headers_df.join(counts_df, "file_path", "left")
        .withColumn("n_missing", col("n_nulls") - col("n_rows") * n_absent_columns)
        .select(
            "file_path",
            when(col("accepted"), "loaded").otherwise("rejected").alias("status"),
            "n_columns",
            *(
                zeroifnull(name).alias(name)
                for name in (*_LINE_COUNT_COLUMNS, "last_line_no")
            ),
        )
    )


def infer_columns(csv: CsvFiles) -> DataFrame:
    """Infer the narrowest data type and the training role of each column in each file."""
    types_df = (
        _with_fields(csv)
        .filter(_is_well_formed())
        .select("file_path", posexplode("fields").alias("index", "text"))
        .groupBy("file_path", "index")
        .agg(infer_narrowest_type(col("text")).alias("fitting"))
    )
    inferred_type = coalesce("fitting", lit("double"))
    column_name = col("column_name")
    role = (
        when(
            column_name.isin(
                [header for header in EXPORT_COLUMNS if header.lower() == LABEL]
            ),
            "label",
        )
        .when(
            column_name.isin(
                [header for header in EXPORT_COLUMNS if header.lower() in LEAKY_COLUMNS]
            ),
            "dropped",
        )
        .when(inferred_type == "string", "categorical")
        .otherwise("numerical")
    )
    return (
        csv.headers.select(
            "file_path", posexplode("header").alias("index", "column_name")
        )
        .join(types_df, ["file_path", "index"], "left")
        .select(
            "file_path",
            expr("index + 1 AS slot"),
            column_name,
            inferred_type.alias("inferred_type"),
            role.alias("role"),
        )
    )


def _with_fields(csv: CsvFiles) -> DataFrame:
    return with_columns_evaluated_once(csv.lines, fields=split_fields(col("line")))


def _is_well_formed() -> Column:
    n_quotes = octet_length("line") - octet_length(replace("line", lit('"')))
    return (n_quotes % 2 == 0) & (size("fields") == col("n_columns"))
