"""Infer unscaled features from the columns and categories present in the input."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    sort_array,
    transform,
    try_element_at,
    when,
)

from fraudspark.functions.columns import constant_array
from fraudspark.sources.csv_records import has_value, infer_narrowest_type, cast_field

CELLS = "cells"


@dataclass(frozen=True)
class FoundFeatures:
    """Features inferred from a ``cells`` map of column names to strings. Empty, missing and NaN values become zeros.

    Each entry is a ``(column, category)`` pair, where the category is ``None`` for a numeric column.
    """

    entries: tuple[tuple[str, str | None], ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Iterable[str]) -> "FoundFeatures":
        """Infer one feature per numeric column and one-hot encode the rest, dropping the first sorted category."""
        columns = sorted(columns)
        fields_df = df.select(explode(CELLS)).filter(
            col("key").isin(columns) & has_value(col("value"))
        )
        column_types = (
            fields_df.groupBy("key").agg(infer_narrowest_type(col("value"))).collect()
        )
        vocabularies = {
            column: [] for column, data_type in column_types if data_type == "string"
        }
        for column, value in sorted(
            fields_df.filter(col("key").isin(list(vocabularies))).distinct().collect()
        ):
            vocabularies[column].append(value)
        categories = {
            column: vocabularies[column][1:] if column in vocabularies else [None]
            for column in columns
        }
        return cls(
            tuple((column, value) for column in columns for value in categories[column])
        )

    @property
    def names(self) -> list[str]:
        return [
            column if value is None else f"{column}_{value}"
            for column, value in self.entries
        ]

    def values(self) -> Column:
        """Return an expression for each row's feature vector."""

        def encode_feature(entry: Column) -> Column:
            number = cast_field(_source_value(entry), "double")
            finite_number = when(F.abs(number) < float("inf"), number).otherwise(0.0)
            indicator = _source_value(entry).eqNullSafe(entry["value"]).cast("double")
            return when(entry["value"].isNull(), finite_number).otherwise(indicator)

        return transform(self._listed(), encode_feature)

    def set_indicators(self) -> Column:
        """Return the sorted names of each row's active one-hot features."""
        return sort_array(
            F.filter(
                self._listed(), lambda entry: _source_value(entry) == entry["value"]
            )["name"]
        )

    def _listed(self) -> Column:
        named_entries = zip(self.names, self.entries)
        feature_specs = [
            {"name": name, "source": column, "value": value}
            for name, (column, value) in named_entries
        ]
        return constant_array(
            feature_specs, "struct<name: string, source: string, value: string>"
        )


def _source_value(entry: Column) -> Column:
    return try_element_at(CELLS, entry["source"])
