"""Exact order statistics and quantiles for multiple columns, without sorting or collecting their values.

The first pass builds a histogram with logarithmic buckets. Later passes refine only the buckets that contain
a requested position, until each holds one distinct value. Every pass is a map-side aggregation whose output
size is bounded by the constants below, so duplicates and skew add no cost. A million rows take two passes
and a trillion take about four.
"""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    floor,
    log1p,
    posexplode,
    signum,
)

from fraudspark.runtime import create_local_dataframe

QUARTILES = (0.25, 0.5, 0.75)
BUCKETS_PER_LOG_UNIT = 64
BUCKETS_PER_SPLIT = 8192


class _Bucket(NamedTuple):
    """Histogram bucket of one column with ``size`` values in ``[low, high]``, starting at sorted position ``start``."""

    slot: int
    low: float
    high: float
    start: int
    size: int


class SortedColumns:
    """Order statistics for numeric columns of the same type, ignoring nulls.

    ``values`` is an array column with one finite or null element for each of the ``n_columns`` columns.
    """

    def __init__(self, rows: DataFrame, values: Column | str, n_columns: int):
        self._values = rows.select(posexplode(values).alias("slot", "value")).dropna()
        self._width = n_columns
        double_value = col("value").cast("double")
        bucket = floor(
            signum(double_value) * log1p(F.abs(double_value)) * BUCKETS_PER_LOG_UNIT
        )
        self._coarse = _histograms(self._values, "slot", bucket)

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[Column | str]) -> "SortedColumns":
        """Build an instance from separate columns. Each column's slot is its index in ``columns``."""
        return cls(rows, array(*columns), len(columns))

    def count(self, slot: int) -> int:
        """Return the number of non-null values in a column."""
        return int(self._coarse[slot]["n_values"].sum()) if slot in self._coarse else 0

    def mean(self, slot: int) -> float | None:
        """Return the mean of a column, or ``None`` if it has no values."""
        return (
            float(self._coarse[slot]["total"].sum()) / self.count(slot)
            if slot in self._coarse
            else None
        )

    def values_at(
        self, wanted: Iterable[tuple[int, int]]
    ) -> dict[tuple[int, int], float]:
        """Return the value at each ``(slot, position)``, where ``position`` is the zero-based index in sorted order."""
        target_buckets = {
            (slot, position): _find_bucket(self._coarse[slot], slot, 0, position)
            for slot, position in wanted
        }
        while unresolved_buckets := sorted(
            {bucket for bucket in target_buckets.values() if bucket.low != bucket.high}
        ):
            refined_histograms = self._split(unresolved_buckets)
            for (slot, position), bucket in target_buckets.items():
                if bucket in refined_histograms:
                    target_buckets[slot, position] = _find_bucket(
                        refined_histograms[bucket], slot, bucket.start, position
                    )
        return {target: bucket.low for target, bucket in target_buckets.items()}

    def quantiles(self, probabilities: Sequence[float]) -> list[list[float] | None]:
        """Return each column's quantiles, interpolated at ``probability * (n - 1)``, or ``None`` if it is empty."""
        positions = {
            slot: [
                probability * (self.count(slot) - 1) for probability in probabilities
            ]
            for slot in self._coarse
        }
        values = self.values_at(
            (slot, round_fn(position))
            for slot in positions
            for position in positions[slot]
            for round_fn in (math.floor, math.ceil)
        )

        def interpolate(slot: int, position: float) -> float:
            lower = values[slot, math.floor(position)]
            upper = values[slot, math.ceil(position)]
            return lower + (upper - lower) * (position % 1)

        return [
            (
                [interpolate(slot, position) for position in positions[slot]]
                if slot in positions
                else None
            )
            for slot in range(self._width)
        ]

    def _split(self, buckets: list[_Bucket]) -> dict[_Bucket, pd.DataFrame]:
        """Split each bucket into equal-width bins, or into one bin per distinct value if it is small enough."""
        value_type = self._values.schema["value"].dataType.simpleString()
        parents_df = create_local_dataframe(
            self._values.sparkSession,
            [
                (
                    parent_index,
                    slot,
                    low,
                    high,
                    float(high) - float(low) if size > BUCKETS_PER_SPLIT else 0.0,
                )
                for parent_index, (slot, low, high, _, size) in enumerate(buckets)
            ],
            f"parent int, slot int, low {value_type}, high {value_type}, span double",
        )
        in_range_df = self._values.join(broadcast(parents_df), "slot").where(
            "value BETWEEN low AND high"
        )
        sub_bucket = expr(
            f"IF(span = 0, value, floor((value - low) / span * {BUCKETS_PER_SPLIT}))"
        )
        return {
            buckets[parent_index]: histogram
            for parent_index, histogram in _histograms(
                in_range_df, "parent", sub_bucket
            ).items()
        }


def exact_quantile(
    rows: DataFrame, column: Column | str, probability: float
) -> float | None:
    """Return an interpolated quantile of a column, or ``None`` if it has no values."""
    (quantiles,) = SortedColumns.of(rows, [column]).quantiles([probability])
    return quantiles[0] if quantiles else None


def _histograms(
    values: DataFrame, key_column: str, bucket: Column
) -> dict[int, pd.DataFrame]:
    """Return each key's non-empty buckets in ascending order. ``bucket`` must be non-decreasing in the value."""
    bucket_stats = values.groupBy(key_column, bucket.alias("bucket")).agg(
        F.count("*").alias("n_values"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum(col("value").cast("double")).alias("total"),
    )
    return {
        int(key): group
        for key, group in bucket_stats.toArrow()
        .to_pandas()
        .sort_values("low")
        .groupby(key_column)
    }


def _find_bucket(
    histogram: pd.DataFrame, slot: int, start: int, position: int
) -> _Bucket:
    """Return the bucket containing ``position`` in a histogram that begins at sorted position ``start``."""
    end_positions = start + histogram["n_values"].to_numpy().cumsum()
    index = end_positions.searchsorted(position, side="right")
    low, high, size = (
        histogram[name].iloc[index].item() for name in ("low", "high", "n_values")
    )
    return _Bucket(slot, low, high, int(end_positions[index]) - size, size)
