"""Helpers for intermediate tables: checkpointing, document row keys and salted joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fraudspark.runtime import materialize, new_scratch_path, get_parallelism

ROW_KEY = "row_key"
ROW_KEY_FIELD = f"{ROW_KEY} struct<doc_id: bigint, content: bigint>"
ROWS_PER_SALT = 256
SALTS_PER_TASK = 4
MAX_SALTED_KEYS = 4096

_STEP_SETTINGS = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)


def row_key(*extra_columns: str) -> Column:
    """Build a key from ``doc_id`` and a content hash, to distinguish documents with null or duplicate IDs.

    Keys sort by ``doc_id``, nulls first.
    """
    content_hash = xxhash64("text", *extra_columns).alias("content")
    return struct(col("doc_id").cast("bigint").alias("doc_id"), content_hash).alias(
        ROW_KEY
    )


def join_to_documents(
    docs: DataFrame, other: DataFrame, how: str = "left", key: Column | None = None
) -> DataFrame:
    """Join ``other`` to documents on row key, nesting document columns in a ``doc`` struct to avoid name collisions."""
    return docs.select(
        row_key() if key is None else key, struct("*").alias("doc")
    ).join(other, ROW_KEY, how)


def unpack_doc_with_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``doc`` struct and apply ``columns``, replacing existing columns in place and appending new ones."""
    doc_columns = {
        name.lower(): col("doc")[name].alias(name)
        for name in df.schema["doc"].dataType.names
    }
    return df.select(
        *(
            doc_columns | {name: column.alias(name) for name, column in columns.items()}
        ).values()
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose row key is not in ``excluded``."""
    return join_to_documents(docs, excluded.select(ROW_KEY), "anti").select("doc.*")


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Checkpoint one step of a long job to the shared directory.

    Unless already configured, skew join optimization and immediate shuffle file cleanup are enabled for the step.
    """
    conf = df.sparkSession.conf
    unset_settings = [name for name in _STEP_SETTINGS if conf.get(name, None) is None]
    for name in unset_settings:
        conf.set(name, True)
    try:
        # Settings are read when a DataFrame is created, so create a new one to apply them.
        return materialize(df.select("*"))
    finally:
        for name in unset_settings:
            conf.unset(name)


def materialize_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared directory and read it back. Unlike a checkpoint, its size is known."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to materialized per-key data, salting skewed keys based on the row counts in ``groups.n_rows``.

    Rows with a hot key are salted by a hash of ``salt_columns``, and the matching ``groups`` rows are replicated for
    each salt. Only the ``MAX_SALTED_KEYS`` most frequent keys are broadcast and salted; any other key has too small
    a share of the rows to cause skew.
    """
    join_keys = list(join_keys)
    n_salts = least(
        ceil(col("n_rows") / ROWS_PER_SALT),
        lit(SALTS_PER_TASK * get_parallelism(df.sparkSession)),
    )
    large_groups = (
        groups.filter(col("n_rows") > ROWS_PER_SALT)
        .groupBy(join_keys)
        .agg(F.max("n_rows").alias("n_rows"))
    )
    hot_keys = (
        large_groups.orderBy(desc("n_rows"), *join_keys)
        .limit(MAX_SALTED_KEYS)
        .select(*join_keys, n_salts.alias("n_salts"))
    )
    if not len(hot_keys := hot_keys.toArrow()):
        return df.join(groups, join_keys, how)
    hot_keys = broadcast(df.sparkSession.createDataFrame(hot_keys))

    def add_salt(join_side: DataFrame, salt: Column) -> DataFrame:
        return (
            join_side.join(hot_keys, join_keys, "left")
            .withColumn("salt", salt)
            .drop("n_salts")
        )

    n_salts = coalesce("n_salts", lit(1))
    salted_rows = add_salt(df, pmod(xxhash64(*salt_columns), n_salts))
    replicated_groups = add_salt(groups, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(replicated_groups, [*join_keys, "salt"], how).drop("salt")


def count_by_key(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Return checkpointed row counts per key, keeping only keys with ``n_rows >= at_least``."""
    return checkpoint_step(
        df.groupBy(*keys)
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") >= at_least)
    )
