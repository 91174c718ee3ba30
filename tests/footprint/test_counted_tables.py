"""Test that a training table's row counts are computed during materialization, without extra passes."""

import pytest

from fraudspark.models.examples import Examples
from fraudspark.plans.steps import TrainingTable, split_labelled
from tests.footprint.support import record_calls, random_transactions


def test_sizes_and_examples_require_no_extra_aggregation(spark):
    table = TrainingTable.from_split(split_labelled(random_transactions(spark, 1000)))
    with pytest.MonkeyPatch.context() as patch:
        group_by_calls = record_calls(patch, type(table.rows), "groupBy")
        sizes = table.size_columns()
        examples = table.examples()
    assert not group_by_calls
    assert spark.range(1).select(*sizes.values()).first() == (700, 300)
    expected = Examples.of(table.train)
    assert (examples.class_sizes, examples.n_features) == (
        expected.class_sizes,
        expected.n_features,
    )
    assert examples.blocks.collect() == expected.blocks.collect()
