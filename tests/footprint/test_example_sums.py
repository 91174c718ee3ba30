"""Test that aggregating many partitions of examples uses few tasks and a deterministic summation order."""

import numpy as np
from pyspark import TaskContext

from fraudspark.models import examples
from fraudspark.models.examples import Examples
from tests.support import make_points_df


def test_coalescing_partitions_does_not_change_sums(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(examples, "ROWS_PER_PARTITION", 100)
    points = np.random.default_rng(0).lognormal(0, 5, (300 * n_cores, 6))
    packed_examples = Examples.of(make_points_df(spark, points, points[:, 0] > 1))

    def compute_partial_sums(inputs, labels):
        return np.array(
            [
                *inputs.sum(axis=0),
                labels.sum(),
                TaskContext.get().partitionId() >= n_cores,
            ]
        )

    *coalesced_sums, n_blocks_in_extra_tasks = packed_examples.total(
        compute_partial_sums
    )
    np.testing.assert_allclose(
        coalesced_sums,
        [*points.sum(axis=0), packed_examples.class_sizes[1]],
        rtol=1e-12,
    )
    assert n_blocks_in_extra_tasks == 0

    monkeypatch.setattr(examples, "PARTITIONS_PER_SUM", 1)
    *uncoalesced_sums, n_blocks_in_extra_tasks = packed_examples.total(
        compute_partial_sums
    )
    assert uncoalesced_sums == coalesced_sums and n_blocks_in_extra_tasks > 0
