"""Apply vectorised functions to text rows in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudspark.llm.ragged import run_starts

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20
# Vectorised code uses tens of bytes per byte of text. This size keeps the working set in the CPU cache.
SLICE_BYTES = 128 * 2**10

Columns = Mapping[str, object]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size to suit long texts, unless it is already configured for the session."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def make_table_builder(schema: str) -> Callable[[Columns], pa.Table]:
    """Return an executor-side function that builds an Arrow table with ``schema`` from named arrays or lists."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.table(
        {name: columns[name] for name in arrow_schema.names}, arrow_schema
    )


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield column mappings that match ``schema``."""
    limit_arrow_batch_size(df.sparkSession)
    build_table = make_table_builder(schema)
    return df.mapInArrow(
        lambda batches: (
            batch
            for columns in func(batches)
            for batch in build_table(columns).to_batches()
        ),
        schema,
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to slices of whole rows, each holding roughly ``SLICE_BYTES`` of ``text``."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[row_slice])
            for batch in batches
            for row_slice in text_slices(batch["text"])
        )

    return map_batches(df, process_slices, schema)


def map_groups(
    df: DataFrame,
    sort_cols: list[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to tables of complete groups sorted by ``sort_cols``, whose first column is the grouping key.

    Designed for millions of small groups. The caller must bound the size of each group.
    """
    key = sort_cols[0]

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in filter(len, batches):
            if last_group_start := int(run_starts(batch[key].to_numpy())[-1]):
                yield func(pa.Table.from_batches([*buffer, batch[:last_group_start]]))
                buffer = []
            buffer.append(batch[last_group_start:])
        if buffer:
            yield func(pa.Table.from_batches(buffer))

    return map_batches(
        df.repartition(key).sortWithinPartitions(*sort_cols), process_groups, schema
    )


def apply_to_text(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, after converting invalid UTF-8 to replacement characters."""
    return apply_to_columns(spark, func, return_type, make_valid_utf8("text"))


def apply_to_columns(
    spark: SparkSession, func: Callable, return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF."""
    limit_arrow_batch_size(spark)

    @arrow_udf(return_type)
    def process_batch(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    # Mark the UDF nondeterministic, or the optimiser re-evaluates it for every use of its result.
    return process_batch.asNondeterministic()(*columns)


def text_slices(texts: pa.Array) -> list[slice]:
    """Return row slices that group consecutive texts starting in the same block of ``SLICE_BYTES``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = [
        *run_starts((np.cumsum(sizes) - sizes) // SLICE_BYTES).tolist(),
        len(texts),
    ]
    return list(map(slice, boundaries, boundaries[1:]))
