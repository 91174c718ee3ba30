"""Ordinal and one-hot encoding of categorical string columns.

A vocabulary is a column's distinct non-null values in code point order, compared exactly. It is stored
as a DataFrame to support high-cardinality columns such as account names.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    lit,
    raise_error,
    sequence,
    struct,
    when,
)

from fraudspark.functions.columns import to_indicator, named
from fraudspark.operators.lookups import join_lookup
from fraudspark.operators.running import with_row_index
from fraudspark.runtime import materialize
from fraudspark.schema import ID

CATEGORIES_PER_PAGE = 1024
UNSEEN_CODE = -1


@dataclass(frozen=True)
class CodeBook:
    """The vocabulary of one column, as a DataFrame mapping each ``_value`` to a zero-based ``_code``."""

    column: str
    codes: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "CodeBook":
        """Assign a code to each distinct non-null value of the column."""
        values_df = df.select(named(column).alias("_value")).dropna().distinct()
        return cls(column, materialize(with_row_index(values_df, ["_value"], "_code")))

    def encode_strictly(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_code``. An unseen value fails the job with an error that includes the value."""
        return self._encode(df, unseen_category_error(self.column, named(self.column)))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_code``, encoding unseen values as -1."""
        return self._encode(df, lit(UNSEEN_CODE))

    def with_codes(self, df: DataFrame, category: Column, output_col: str) -> DataFrame:
        """Add the code of ``category`` as ``output_col``; null for values outside the vocabulary."""
        joined_df = join_lookup(
            df.withColumn("_value", category), self.codes, ["_value"]
        )
        return joined_df.select(*map(named, df.columns), col("_code").alias(output_col))

    def indicator_rows(self, df: DataFrame, drop_first: bool = False) -> DataFrame:
        """One-hot encode in long format: ``(txn_id, feature, slot, indicator)`` per row and category.

        Long format distinguishes categories that differ only in case, which would collide as Spark column names.
        The vocabulary is joined in pages, so no task needs all of it.
        """
        page = expr(f"_code div {CATEGORIES_PER_PAGE}").alias("_page")
        entries = collect_list(struct("_value", "_code")).alias("_entries")
        pages_df = (
            self.codes.filter(col("_code") >= int(drop_first))
            .groupBy(page)
            .agg(entries)
        )
        page_ids = explode(
            sequence(lit(0), lit(self.codes.count() // CATEGORIES_PER_PAGE))
        ).alias("_page")
        joined_df = join_lookup(
            df.select(ID, named(self.column).alias("_text"), page_ids),
            pages_df,
            ["_page"],
        )
        return joined_df.select(ID, "_text", inline("_entries")).select(
            ID,
            concat(lit(f"{self.column}_"), "_value").alias("feature"),
            col("_code").cast("int").alias("slot"),
            to_indicator(col("_text") == col("_value")).alias("indicator"),
        )

    def _encode(self, df: DataFrame, if_unseen: Column) -> DataFrame:
        category = named(self.column)
        output_col = f"{self.column}_code"
        code = when(category.isNotNull(), coalesce(named(output_col), if_unseen))
        return self.with_codes(df, category, output_col).withColumn(output_col, code)


def unseen_category_error(column: str, value: Column) -> Column:
    """Return an expression that raises an error reporting a value outside the column's vocabulary."""
    return raise_error(
        concat(lit(f"Unseen value in column {column}: "), coalesce(value, lit("null")))
    )


def fit_categories(df: DataFrame, column: str) -> list[str]:
    """Collect a column's vocabulary as a sorted list, for models that take one input per category."""
    return sorted(
        value
        for (value,) in df.select(named(column))
        .toDF("value")
        .dropna()
        .distinct()
        .collect()
    )
