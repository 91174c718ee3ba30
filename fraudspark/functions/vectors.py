"""Conversions between Spark ``array<double>`` columns and NumPy matrices, one Arrow batch at a time."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, get, lit

from fraudspark.schema import INPUTS

MatrixFunction = Callable[[np.ndarray], np.ndarray]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into Arrow lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to Arrow lists."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def apply_to_vectors(
    func: MatrixFunction, return_type: str, min_rows: int = 1
) -> Column:
    """Apply ``func`` as an Arrow UDF that maps a matrix of ``inputs`` to one scalar or vector per row.

    For functions with high per-call overhead, set ``min_rows`` to concatenate batches until they reach that size. Such
    a UDF needs its own Python worker in each task, whereas the other UDFs in a projection share one.
    """

    def process_matrix(matrix: np.ndarray) -> pa.Array:
        result = func(matrix)
        return pa.array(result) if result.ndim == 1 else to_vectors(result)

    def process_batch(batch: pa.Array) -> pa.Array:
        return process_matrix(to_matrix(batch))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(process_matrix, _iter_matrices(batches, min_rows))

    # Mark the UDF nondeterministic, or the optimiser inlines it into each filter and pushes those below shuffles.
    return arrow_udf(
        process_batches if min_rows > 1 else process_batch, return_type
    ).asNondeterministic()(INPUTS)


def vector_to_columns(names: Sequence[str], vector_col: str = INPUTS) -> list[Column]:
    """Expand a vector column into one named column per element."""
    return [get(vector_col, index).alias(name) for index, name in enumerate(names)]


def name_at(names: Sequence[str], index_col: Column | str = "slot") -> Column:
    """Look up the name at the zero-based index in ``index_col``."""
    return get(lit(list(names)), index_col)


def _iter_matrices(batches: Iterator[pa.Array], min_rows: int) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        buffer.append(to_matrix(batch))
        if sum(map(len, buffer)) >= min_rows:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)
