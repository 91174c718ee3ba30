"""Skew-resistant running aggregates over ordered groups of any size.

A window partitioned by group key would send a hot key to a single task. Instead, rows are range-partitioned
into similar sizes, the window runs within each range, and groups that span a boundary merge in the partial
aggregates from their other ranges. Boundaries are computed up front, so rows are shuffled only once.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    from_json,
    get,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from fraudspark.runtime import materialize_and_observe, get_parallelism

SAMPLE_PER_RANGE = 64

_RANGE_ID = "_range"
_GLOBAL_GROUP_KEY = "_whole_table"


class MergeableAggregate(NamedTuple):
    """An aggregate function paired with a function that merges its partial results, any of which may be null."""

    aggregate: Callable[[str], Column]
    merge: Callable[..., Column]


def _null_safe_add(first: Column, *others: Column) -> Column:
    return sum((zeroifnull(other) for other in others), zeroifnull(first))


SUM = MergeableAggregate(F.sum, _null_safe_add)
MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
    descending: bool = False,
) -> DataFrame:
    """Add ``<column>_before`` and ``<column>_total`` for each column in ``aggregates``.

    ``_before`` aggregates the group's preceding rows and ``_total`` the whole group. ``order_by`` must be unique
    within each group. Null is a valid group key; an empty ``group_by`` treats the DataFrame as one group.
    """
    if not group_by:
        single_group_df = df.withColumn(_GLOBAL_GROUP_KEY, lit(0))
        return with_running_aggregates(
            single_group_df, [_GLOBAL_GROUP_KEY], order_by, aggregates, descending
        ).drop(_GLOBAL_GROUP_KEY)

    df, (n_rows,) = materialize_and_observe(df, count("*"))
    boundaries = _Borders.of(df.select(*group_by, *order_by), group_by, n_rows)
    boundary_groups_df = boundaries.with_range(
        df.filter(xxhash64(*group_by).isin(boundaries.group_hashes)), descending
    )
    # Hash partitioning would assign several ranges to the same task.
    partitioned_df = boundaries.with_range(df, descending).repartitionById(
        boundaries.size + 1, _RANGE_ID
    )
    offsets_df = broadcast(
        _compute_boundary_offsets(boundary_groups_df, group_by, aggregates)
    )
    joined_df = partitioned_df.join(
        offsets_df, struct(_RANGE_ID, *group_by) == col("_stretch"), "left"
    )

    window = Window.partitionBy(_RANGE_ID, *group_by).orderBy(
        *map(desc if descending else asc, order_by)
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    result_columns = []
    for name, agg in aggregates.items():
        preceding_offset = col(f"_earlier_{name}")
        following_offset = col(f"_later_{name}")
        result_columns.append(
            agg.merge(
                preceding_offset, agg.aggregate(name).over(preceding_window)
            ).alias(f"{name}_before")
        )
        result_columns.append(
            agg.merge(
                preceding_offset,
                agg.aggregate(name).over(full_window),
                following_offset,
            ).alias(f"{name}_total")
        )
    return joined_df.select(*df.columns, *result_columns)


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_column: str, descending: bool = False
) -> DataFrame:
    """Add a global zero-based row index ordered by ``order_by``, which must uniquely identify each row."""
    counted_df = with_running_aggregates(
        df.withColumn("_one", lit(1)), [], order_by, {"_one": SUM}, descending
    )
    return counted_df.select(*df.columns, col("_one_before").alias(output_column))


class _Borders(NamedTuple):
    """Sorted upper bounds of the range partitions, about one per task, stored as a literal array of structs.

    ``group_hashes`` identifies the groups on a boundary. Hash collisions are harmless: they only add null offsets.
    """

    keys: Column
    names: list[str]
    group_hashes: list[int]

    @classmethod
    def of(cls, keys_df: DataFrame, group_by: Sequence[str], n_rows: int) -> "_Borders":
        n_ranges = get_parallelism(keys_df.sparkSession)
        sample_modulus = max(n_rows // (n_ranges * SAMPLE_PER_RANGE), 1)
        sample_df = keys_df.filter(
            pmod(xxhash64(*keys_df.columns), sample_modulus) == 0
        )
        sorted_keys_df = sample_df.agg(
            sort_array(collect_list(struct("*"))).alias("keys")
        )
        boundaries_sql = f"filter(keys, (key, place) -> (place + 1) % (size(keys) div {n_ranges} + 1) = 0)"
        boundaries_json = to_json(expr(boundaries_sql))
        keys_type = sorted_keys_df.schema["keys"].dataType
        hashes = transform(
            from_json("text", keys_type),
            lambda key: xxhash64(*(key[name] for name in group_by)),
        )
        row = (
            sorted_keys_df.select(boundaries_json.alias("text"))
            .withColumn("hashes", hashes)
            .first()
        )
        return cls(
            sort_array(from_json(lit(row.text), keys_type)), keys_df.columns, row.hashes
        )

    @property
    def size(self) -> int:
        return len(self.group_hashes)

    def with_range(self, df: DataFrame, descending: bool) -> DataFrame:
        """Assign range ids by binary search, unrolled into projections because Spark has no codegen for lambdas."""
        df = df.withColumn(_RANGE_ID, lit(0))
        n_below = col(_RANGE_ID)
        for power in reversed(range(self.size.bit_length())):
            is_below = get(self.keys, n_below + (2**power - 1)) < struct(*self.names)
            df = df.withColumn(
                _RANGE_ID, n_below + when(is_below, 2**power).otherwise(0)
            )
        return df.withColumn(_RANGE_ID, self.size - n_below) if descending else df


def _compute_boundary_offsets(
    boundary_groups_df: DataFrame,
    group_by: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Aggregate each boundary group over its preceding and following ranges. Return at most two rows per range."""
    partials_df = boundary_groups_df.groupBy(_RANGE_ID, *group_by).agg(
        *(agg.aggregate(name).alias(name) for name, agg in aggregates.items())
    )
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy(_RANGE_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    following_window = (
        Window.partitionBy(*group_by)
        .orderBy(desc(_RANGE_ID))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return partials_df.select(
        struct(_RANGE_ID, *group_by).alias("_stretch"),
        *(
            agg.aggregate(name).over(preceding_window).alias(f"_earlier_{name}")
            for name, agg in aggregates.items()
        ),
        *(
            agg.aggregate(name).over(following_window).alias(f"_later_{name}")
            for name, agg in aggregates.items()
        ),
    )
