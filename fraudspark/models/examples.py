"""Training examples with deterministic partitioning and row order."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, size, spark_partition_id

from fraudspark.functions.blocks import pack, unpacked
from fraudspark.functions.columns import is_fraud, is_normal
from fraudspark.functions.draws import DEFAULT_SEED, random_fraction
from fraudspark.functions.vectors import to_matrix, to_vectors
from fraudspark.operators.sampling import (
    WEIGHT,
    compute_balanced_weights,
    weight_by_class,
)
from fraudspark.runtime import materialize
from fraudspark.schema import CLASSES, COPY, ID, INPUTS, LABEL, validate_choice

MIN_PARTITIONS = 8
ROWS_PER_PARTITION = 250_000
# Summing one partition costs less than launching a task, so coalesce up to this many partitions per task.
PARTITIONS_PER_SUM = 8

# ``"balanced"``, weights by label, or ``None`` for equal weights.
ClassWeight = str | Mapping[int, float] | None


@dataclass(frozen=True)
class Examples:
    """Inputs and labels packed into ``blocks`` to avoid Spark's per-row overhead on every training pass.

    Bootstrap samples and floating-point sums depend on partitioning and row order. Repartitioning and sorting
    by key makes training reproducible regardless of the input partitioning, even after executor loss.
    """

    blocks: DataFrame
    n_features: int
    class_sizes: tuple[int, int]

    @classmethod
    def of(
        cls, rows: "DataFrame | Examples", max_rows: int | None = None
    ) -> "Examples":
        """Build examples from ``txn_id``, ``inputs`` and a 0/1 label, optionally sampling about ``max_rows`` rows."""
        if isinstance(rows, Examples):
            return rows
        if max_rows is not None:
            rows = rows.filter(
                random_fraction(DEFAULT_SEED, "fitted", *_key_columns(rows))
                * rows.count()
                < max_rows
            )
        *sizes, n_features = rows.agg(
            count_if(is_normal()), count_if(is_fraud()), F.max(size(INPUTS))
        ).first()
        return cls.as_counted(rows, n_features, sizes)

    @classmethod
    def as_counted(
        cls, rows: DataFrame, n_features: int, sizes: Sequence[int]
    ) -> "Examples":
        """Build examples in a single scan, given precomputed class ``sizes``."""
        return cls.as_placed(
            repartition_and_sort(rows, _key_columns(rows), sum(sizes)),
            n_features,
            sizes,
        )

    @classmethod
    def as_placed(
        cls, rows: DataFrame, n_features: int, sizes: Sequence[int]
    ) -> "Examples":
        """Pack the output of :func:`repartition_and_sort`, given precomputed class ``sizes``."""
        if not all(sizes):
            raise ValueError(
                f"A classifier needs both classes, but got {sizes[0]} normal and {sizes[1]} fraud rows"
            )
        typed_df = rows.select(
            col(INPUTS).cast("array<double>"), col(LABEL).cast("bigint")
        )
        return cls(
            materialize(typed_df.mapInArrow(_pack_blocks, "block binary")),
            n_features,
            tuple(sizes),
        )

    @property
    def rows(self) -> DataFrame:
        """The unpacked ``(inputs, isfraud)`` rows, with partitioning and order preserved."""
        return self.blocks.mapInArrow(
            _blocks_to_rows, f"{INPUTS} array<double>, {LABEL} bigint"
        )

    def total(
        self, aggregate_block: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum the short vectors that ``aggregate_block`` computes from each block's inputs and labels.

        Per-partition sums are combined in partition order, so the result does not depend on the number of tasks.
        """

        def sum_by_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = defaultdict(float)
            for batch in batches:
                for partition, block in zip(
                    batch["number"].to_pylist(), batch["block"]
                ):
                    totals[partition] += aggregate_block(*unpacked(block))
            for partition, sums in totals.items():
                indices = np.arange(len(sums))
                yield pa.record_batch(
                    {
                        "position": indices,
                        "number": np.full_like(indices, partition),
                        "part": sums,
                    }
                )

        n_cores = self.blocks.sparkSession.sparkContext.defaultParallelism
        n_tasks = n_cores * math.ceil(
            sum(self.class_sizes) / (n_cores * PARTITIONS_PER_SUM * ROWS_PER_PARTITION)
        )
        coalesced_df = self.blocks.withColumn("number", spark_partition_id()).coalesce(
            n_tasks
        )
        partial_sums_df = coalesced_df.mapInArrow(
            sum_by_partition, "position bigint, number bigint, part double"
        )
        sum_expr = expr(
            "aggregate(sort_array(collect_list(struct(number, part))).part, 0D, (sum, one) -> sum + one)"
        )
        return np.array(
            sorted(partial_sums_df.groupBy("position").agg(sum_expr).collect())
        )[:, 1]

    def class_weights(self, class_weight: ClassWeight) -> tuple[float, float]:
        """Return the ``(normal, fraud)`` class weights."""
        weights = (
            compute_balanced_weights(self.class_sizes)
            if class_weight == "balanced"
            else class_weight or {}
        )
        weight_by_label = {int(label): float(value) for label, value in weights.items()}
        return tuple(weight_by_label.get(label, 1.0) for label in CLASSES)

    def weighted(self, class_weight: ClassWeight) -> DataFrame:
        """Return the rows with a ``weight`` column added."""
        return self.rows.withColumn(
            WEIGHT,
            weight_by_class(dict(zip(CLASSES, self.class_weights(class_weight)))),
        )


def repartition_and_sort(rows: DataFrame, key: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition and sort within partitions by ``key``. The partition count depends only on ``n_rows``."""
    n_partitions = MIN_PARTITIONS * max(
        math.ceil(n_rows / (MIN_PARTITIONS * ROWS_PER_PARTITION)), 1
    )
    return rows.repartition(n_partitions, *key).sortWithinPartitions(*key)


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield the input matrix and labels of each block of examples within a task."""
    return (unpacked(block) for batch in batches for block in batch["block"])


def _key_columns(rows: DataFrame) -> list[str]:
    return [name for name in (ID, COPY) if name in rows.columns]


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield pa.record_batch(
            {"block": [pack(to_matrix(batch[INPUTS]), batch[LABEL].to_numpy())]}
        )


def _blocks_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({INPUTS: to_vectors(inputs), LABEL: labels})
        for inputs, labels in iter_blocks(batches)
    )


def validate_class_weight(class_weight: ClassWeight) -> None:
    """Raise a ``ValueError`` unless ``class_weight`` is a mapping, ``"balanced"`` or ``None``."""
    if not isinstance(class_weight, Mapping):
        validate_choice("class_weight", class_weight, ["balanced", None])
