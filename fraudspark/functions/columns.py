"""Shared column expressions for consistent handling of missing values, labels and fraud predictions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    isnull,
    lit,
    try_divide,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from fraudspark.schema import CLASSES, LABEL, SCORE

FRAUD_THRESHOLD = 0.5


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, without treating dots as nested field access."""
    return expr(quote_identifier(name))


def constant_array(elements: Sequence, element_type: str) -> Column:
    """Build an array of strings or structs (from dicts) as one literal. ``lit`` would create an expression per element."""
    return from_json(lit(json.dumps(list(elements))), f"array<{element_type}>")


def finite_or_null(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null.

    Spark sorts NaN above infinity, so one comparison rules out both.
    """
    value_sql = f"double({quote_identifier(name)})"
    return expr(f"CASE WHEN abs({value_sql}) < double('Infinity') THEN {value_sql} END")


def is_missing(field: StructField) -> Column:
    """Return true for nulls and, in floating-point columns, for NaN and infinite values."""
    is_float = isinstance(field.dataType, (DoubleType, FloatType))
    return isnull(finite_or_null(field.name) if is_float else named(field.name))


def has_label() -> Column:
    """Return true where the label is 0 or 1."""
    return col(LABEL).isin(*CLASSES)


def is_fraud() -> Column:
    """Return true where the label is 1."""
    return col(LABEL) == 1


def is_normal() -> Column:
    """Return true where the label is 0."""
    return col(LABEL) == 0


def predicts_fraud() -> Column:
    """Return true where the fraud probability is at or above the decision threshold."""
    return col(SCORE) >= FRAUD_THRESHOLD


def null_as_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return null_as_false(condition).cast("int")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(column: Column | str) -> Column:
    """Return the sum of a group's values, or 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))
