"""Read transactions directly from downloaded CSV files, using the raw zone's validation rules and id assignment."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    explode,
    lower,
    sort_array,
    when,
)

from fraudspark.runtime import materialize
from fraudspark.schema import EXPORT_COLUMNS, ID, VALUE_COLUMNS
from fraudspark.sources.csv_files import CsvFiles
from fraudspark.sources.csv_records import (
    infer_narrowest_type,
    parse_lines,
    get_quarantined_lines,
    summarize_files,
    cast_field,
    with_id_offsets,
    with_line_ids,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvTransactions:
    """The ``headers`` and parsed ``lines`` of a set of CSV files. Every line, valid or not, has a ``txn_id``."""

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def of(cls, csv: CsvFiles) -> "CsvTransactions":
        """Parse the files. Raises an error listing the missing columns if every file is rejected."""
        headers_df = materialize(csv.headers)
        if headers_df.filter("accepted").isEmpty():
            missing_columns = sorted(
                row.lacking for row in headers_df.select("lacking").distinct().collect()
            )
            raise ValueError(
                f"No file could be loaded: each lacks {' or '.join(missing_columns)}"
            )
        parsed_df = materialize(parse_lines(csv))
        return cls(
            headers_df,
            with_line_ids(
                parsed_df, with_id_offsets(summarize_files(headers_df, parsed_df))
            ),
        )

    def with_own_ids(self) -> "CsvTransactions":
        """Use the source ``txn_id`` if every accepted file has one, marking lines without a parsable id as invalid."""
        if not self.all_files_have(ID):
            return self
        source_id = cast_field(col("extras")[ID], "bigint")
        reason = coalesce("reason", when(source_id.isNull(), "bad_number"))
        return CsvTransactions(
            self.headers, self.lines.withColumns({ID: source_id, "reason": reason})
        )

    def all_files_have(self, column_name: str) -> bool:
        """Return whether the header of every accepted file contains the column."""
        return self.headers.filter(
            col("accepted") & ~array_contains("header", column_name)
        ).isEmpty()

    def quarantine(self) -> DataFrame:
        """Return invalid lines and rejected files' headers and lines, with reasons. Logs a warning if there are any."""
        quarantined_df = get_quarantined_lines(self.headers, self.lines)
        if n_lines := quarantined_df.count():
            logger.warning("%d CSV lines cannot be loaded and are left out", n_lines)
        return quarantined_df

    def table(self) -> DataFrame:
        """Return the valid rows with ``txn_id``, the known columns found in any accepted file, and extra columns.

        Column names are lowercased. Each extra column is cast to the narrowest type that fits all its values.
        """
        valid_df = self.lines.filter("reason IS NULL")
        header_columns = {
            name
            for (name,) in self.headers.filter("accepted")
            .select(explode("header"))
            .distinct()
            .collect()
        }
        known_columns = [
            name.lower() for name in EXPORT_COLUMNS if name in header_columns
        ]
        return valid_df.select(
            ID,
            *known_columns,
            *(_extra_columns(valid_df) if header_columns - set(EXPORT_COLUMNS) else ()),
        )


def _extra_columns(df: DataFrame) -> list[Column]:
    extras_df = df.select(explode("extras")).withColumn("name", lower("key"))
    extras_df = extras_df.filter(~col("name").isin(ID, *VALUE_COLUMNS))
    types_df = extras_df.groupBy("name").agg(
        sort_array(collect_set("key")), infer_narrowest_type(col("value"))
    )
    return [
        cast_field(
            coalesce(*(col("extras")[variant] for variant in case_variants)), dtype
        ).alias(name)
        for name, case_variants, dtype in sorted(types_df.collect())
    ]
