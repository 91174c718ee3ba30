"""Impute missing values using statistics fitted on another DataFrame."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, desc, isnull, lit

from fraudspark.functions.columns import finite_or_null, to_indicator, named


def fit_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column's finite values, or 0 if it has none."""
    means = df.agg(*(avg(finite_or_null(name)) for name in columns)).first()
    return {name: mean or 0.0 for name, mean in zip(columns, means)}


def impute_numeric(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace null, NaN and infinite values, and count each row's replacements in ``n_filled``."""
    finite_cols = {name: finite_or_null(name) for name in fill_values}
    imputed_cols = {
        name: coalesce(value, lit(fill_values[name]))
        for name, value in finite_cols.items()
    }
    n_filled = sum(
        (to_indicator(isnull(value)) for value in finite_cols.values()), lit(0)
    )
    return df.withColumns({**imputed_cols, "n_filled": n_filled})


def fit_mode(df: DataFrame, column: str) -> str | None:
    """Return the most frequent non-null string (the smallest on a tie), or ``None`` if there is none."""
    counts_df = (
        df.select(named(column).alias("value")).dropna().groupBy("value").count()
    )
    mode_row = counts_df.orderBy(desc("count"), "value").first()
    return mode_row.value if mode_row else None


def fill_text(df: DataFrame, column: str, fill_value: str | None) -> DataFrame:
    """Replace nulls in a string column, and flag the changed rows in ``was_filled``."""
    value = named(column)
    replacement = lit(fill_value).cast("string")
    return df.withColumns(
        {
            column: coalesce(value, replacement),
            "was_filled": value.isNull() & replacement.isNotNull(),
        }
    )
