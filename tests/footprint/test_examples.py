"""Test that examples are packed into a few blocks for the training passes to read."""

import numpy as np

from fraudspark.models.examples import MIN_PARTITIONS, Examples
from tests.support import make_points_df


def test_examples_pack_all_rows_into_few_blocks(spark):
    points = np.random.default_rng(0).normal(size=(2000, 3))
    df = make_points_df(spark, points, points[:, 0] > 1)
    examples = Examples.of(df)
    assert examples.blocks.count() == MIN_PARTITIONS
    assert sorted(examples.rows.collect()) == sorted(df.drop("txn_id").collect())
