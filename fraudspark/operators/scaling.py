"""Standard, robust and min-max scaling, implemented as fitted parameters and column expressions.

The equivalent MLlib scalers are unsuitable for fraud features: RobustScaler zeroes out columns with an
interquartile range of 0, such as rare error flags, and StandardScaler uses the sample standard deviation.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, percentile_approx, stddev_pop, struct

from fraudspark.functions.columns import finite_or_null, named
from fraudspark.operators.quantiles import QUARTILES, SortedColumns
from fraudspark.schema import validate_choice

# The quantile sketch's rank error is at most the row count divided by this value.
SKETCH_ACCURACY = 4000


@dataclass(frozen=True)
class ScalerParams:
    """Fitted scaling parameters for one column. The mean is stored for imputing missing values."""

    center: float
    spread: float
    mean: float

    def apply(self, value: Column) -> Column:
        """Centre and scale a value."""
        return (value - self.center) / self.spread


ScalerParamsByColumn = Mapping[str, ScalerParams | None]


def fit_scalers(
    rows: DataFrame, columns: Sequence[str], method: str = "robust"
) -> ScalerParamsByColumn:
    """Fit a scaler to each column's finite values. Columns with no finite values map to ``None``.

    A spread of 0 is replaced by 1 to preserve constant columns and rare flags.
    """
    validate_choice("scaling method", method, SCALING_METHODS)
    return SCALING_METHODS[method](rows, columns) if columns else {}


def apply_scalers(rows: DataFrame, scalers: ScalerParamsByColumn) -> DataFrame:
    """Replace each fitted column with its scaled value. Missing values and unfitted columns become null."""
    null_double = lit(None).cast("double")
    return rows.withColumns(
        {
            name: scaler.apply(finite_or_null(name)) if scaler else null_double
            for name, scaler in scalers.items()
        }
    )


def sketch_quartiles(rows: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Compute each column's ``n_values``, ``mean`` and approximate ``quartiles`` in a single pass."""
    return _summarize_columns(
        rows,
        columns,
        quartiles=lambda value: percentile_approx(value, QUARTILES, SKETCH_ACCURACY),
    )


def robust_scaler_params(
    quartiles: Sequence[float] | None, mean: float | None
) -> ScalerParams | None:
    """Return scaler parameters that centre on the median and divide by the interquartile range."""
    if quartiles is None:
        return None
    lower, median, upper = quartiles
    return ScalerParams(median, (upper - lower) or 1.0, mean)


def _fit_standard(rows: DataFrame, columns: Sequence[str]) -> ScalerParamsByColumn:
    def build_params(stats: Row) -> ScalerParams:
        if stats.low == stats.high:
            return ScalerParams(stats.low, 1.0, stats.low)
        return ScalerParams(stats.mean, stats.deviation or 1.0, stats.mean)

    summaries = _summarize_columns(
        rows, columns, low=F.min, high=F.max, deviation=stddev_pop
    )
    return {
        name: build_params(stats) if stats.n_values else None
        for name, stats in summaries.items()
    }


def _fit_minmax(rows: DataFrame, columns: Sequence[str]) -> ScalerParamsByColumn:
    return {
        name: (
            ScalerParams(stats.low, (stats.high - stats.low) or 1.0, stats.mean)
            if stats.n_values
            else None
        )
        for name, stats in _summarize_columns(
            rows, columns, low=F.min, high=F.max
        ).items()
    }


def _fit_robust(rows: DataFrame, columns: Sequence[str]) -> ScalerParamsByColumn:
    sorted_columns = SortedColumns.of(rows, [finite_or_null(name) for name in columns])
    quartiles = sorted_columns.quantiles(QUARTILES)
    return {
        name: robust_scaler_params(quartiles[index], sorted_columns.mean(index))
        for index, name in enumerate(columns)
    }


def _fit_robust_approx(rows: DataFrame, columns: Sequence[str]) -> ScalerParamsByColumn:
    sketches = sketch_quartiles(rows, columns)
    return {
        name: robust_scaler_params(stats.quartiles, stats.mean)
        for name, stats in sketches.items()
    }


def _summarize_columns(
    rows: DataFrame, columns: Sequence[str], **aggregates: Callable[[Column], Column]
) -> dict[str, Row]:
    """Compute the count, mean and any additional aggregates over each column's finite values."""
    aggregates = {"n_values": count, "mean": avg, **aggregates}
    finite_values = rows.select(*(finite_or_null(name).alias(name) for name in columns))
    summaries = [
        struct(
            *(agg_fn(named(name)).alias(field) for field, agg_fn in aggregates.items())
        )
        for name in columns
    ]
    return dict(zip(columns, finite_values.agg(*summaries).first()))


SCALING_METHODS = {
    "standard": _fit_standard,
    "robust": _fit_robust,
    "robust_approx": _fit_robust_approx,
    "minmax": _fit_minmax,
}
