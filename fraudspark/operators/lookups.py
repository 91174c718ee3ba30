"""Lookup joins that handle large lookup tables and skewed join keys."""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from fraudspark.functions.columns import named, sum_or_zero
from fraudspark.functions.draws import DEFAULT_SEED
from fraudspark.runtime import materialize, get_parallelism
from fraudspark.schema import ID

BROADCAST_BYTES = 32 * 2**20
PARTITION_BYTES = 32 * 2**20
HOT_KEY_SHARE = 0.002
HOT_KEY_SAMPLE_FRACTION = 0.02
SALTS_PER_PARTITION = 4

_SALT = "_salt"


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Column | str = ID,
    n_bytes: int | None = None,
    how: Literal["left", "inner"] = "left",
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one or a few rows per join key.

    The lookup table is broadcast if its estimated size is small. Otherwise both sides are shuffled into enough
    partitions for each lookup partition to fit in memory. Hot keys are salted by ``spread_by``, and their lookup
    rows are replicated for each salt. A stream cannot be sampled for hot keys and is joined without salting.
    If the lookup table is already materialized and its size is known, pass ``n_bytes`` to skip the estimate.
    """
    # Key types must match for equal keys to hash identically on both sides.
    cast_keys = {
        key: col(key).cast(rows.schema[key].dataType.simpleString())
        for key in join_keys
    }
    lookup_df = lookup_df.withColumns(cast_keys)
    if n_bytes is None:
        lookup_df = materialize(lookup_df)
        n_bytes = _estimate_table_bytes(lookup_df)
    if n_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), list(join_keys), how)
    if rows.isStreaming:
        return rows.join(lookup_df, list(join_keys), how)

    n_partitions = max(
        get_parallelism(rows.sparkSession), math.ceil(n_bytes / PARTITION_BYTES)
    )
    key_hash = xxhash64(*join_keys)
    sampled_keys_df = rows.sample(HOT_KEY_SAMPLE_FRACTION, seed=DEFAULT_SEED).select(
        key_hash.alias("key")
    )
    (hot_hashes,) = sampled_keys_df.freqItems(["key"], HOT_KEY_SHARE).first()
    n_salts = when(
        key_hash.isin(hot_hashes), SALTS_PER_PARTITION * n_partitions
    ).otherwise(1)

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.withColumn(_SALT, salt).repartition(n_partitions, *join_keys, _SALT)

    salted_df = repartition_with_salt(
        rows, pmod(xxhash64(spread_by), n_salts).cast("int")
    )
    salted_lookup_df = repartition_with_salt(
        lookup_df, explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(
        salted_lookup_df.hint("shuffle_hash"), [*join_keys, _SALT], how
    ).drop(_SALT)


def _estimate_table_bytes(df: DataFrame) -> int:
    return df.agg(
        sum_or_zero(
            sum(
                _estimate_value_bytes(named(field.name), field.dataType)
                for field in df.schema
            )
        )
    ).first()[0]


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        return zeroifnull(octet_length(value)).cast("bigint") + 16
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            lit(16),
        )
    if not isinstance(kind, ArrayType):
        return lit(8)
    if isinstance(kind.elementType, (StringType, BinaryType, StructType, ArrayType)):
        total_bytes = aggregate(
            value,
            lit(0).cast("bigint"),
            lambda acc, item: acc + _estimate_value_bytes(item, kind.elementType),
        )
        return zeroifnull(total_bytes) + 24
    return zeroifnull(array_size(value)).cast("bigint") * 8 + 24
