"""Tests for quantiles, running aggregates and lookup joins that force the code paths for large and skewed tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from fraudspark.operators import lookups, quantiles
from fraudspark.operators.quantiles import SortedColumns
from fraudspark.operators.running import (
    MIN,
    SUM,
    with_row_index,
    with_running_aggregates,
)
from fraudspark.queries import (
    features,
)
from fraudspark.runtime import materialize_and_observe, create_local_dataframe
from tests.support import (
    assert_same_rows,
    to_sorted_pandas,
    get_physical_plan,
    override_spark_conf,
)


@pytest.fixture
def many_partitions(spark):
    with override_spark_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


@pytest.fixture
def no_broadcasts(monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)


@pytest.mark.parametrize("buckets_per_split", [8, quantiles.BUCKETS_PER_SPLIT])
def test_quantiles_are_exact(spark, monkeypatch, buckets_per_split):
    monkeypatch.setattr(quantiles, "BUCKETS_PER_SPLIT", buckets_per_split)
    rng = np.random.default_rng(0)
    columns = [
        rng.standard_cauchy(3001) * 1e6,
        1e9 + rng.random(3001),
        rng.choice([-0.0, 0.0, 5e-324, -1e300, 1e300], 3001),
        np.where(rng.random(3001) < 0.6, 7.0, rng.normal(7, 1e-9, 3001)),
    ]
    df = create_local_dataframe(
        spark, [([*row, None],) for row in zip(*columns)], "values array<double>"
    ).repartition(5)
    probabilities = [0, 0.1, 0.25, 0.5, 0.9501, 1]

    *actual, null_column_quantiles = SortedColumns(df, "values", 5).quantiles(
        probabilities
    )
    np.testing.assert_allclose(
        actual,
        [np.quantile(column, probabilities) for column in columns],
        rtol=1e-15,
        atol=0,
    )
    assert null_column_quantiles is None


def test_order_statistics_preserve_64_bit_integer_precision(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "BUCKETS_PER_SPLIT", 8)
    sorted_columns = SortedColumns.of(spark.range(5000), [col("id") + 2**62])
    assert sorted_columns.values_at([(0, 1), (0, 3333)]) == {
        (0, 1): 2**62 + 1,
        (0, 3333): 2**62 + 3333,
    }


@pytest.mark.parametrize(
    ("condition", "expected"),
    [("true", [7, 100]), ("false", [0, None]), ("id * id < 0", [0, None])],
)
def test_materialize_and_observe_counts_each_row_once(spark, condition, expected):
    counts_df = spark.range(100).where(condition).groupBy(col("id") % 7).count()
    materialized_df, metrics = materialize_and_observe(
        counts_df, count("*"), F.sum("count")
    )
    assert metrics == expected and materialized_df.count() == expected[0]


def test_materialize_and_observe_works_in_foreach_batch(spark, tmp_path):
    spark.range(50).write.parquet(f"{tmp_path}/feed")
    batch_sizes = []
    writer = spark.readStream.schema("id long").parquet(f"{tmp_path}/feed").writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.extend(
            materialize_and_observe(batch_df, count("*"))[1]
        )
    )
    assert (
        writer.trigger(availableNow=True)
        .start(checkpointLocation=f"{tmp_path}/progress")
        .awaitTermination(120)
    )
    assert batch_sizes == [50]


def test_running_aggregates_span_range_partitions(spark, many_partitions):
    rng = np.random.default_rng(1)
    keys = rng.choice(["hot", None, "a", "z"], 900, p=[0.6, 0.3, 0.05, 0.05])
    gains = rng.integers(9, size=900)
    lows = rng.random(900)
    pdf = pd.DataFrame({"key": keys, "time": range(900), "gain": gains, "low": lows})
    df = create_local_dataframe(
        spark, pdf.itertuples(index=False), "key string, time int, gain int, low double"
    )

    actual = to_sorted_pandas(
        with_running_aggregates(df, ["key"], ["time"], {"gain": SUM, "low": MIN}),
        "time",
    )
    by_key = pdf.groupby("key", dropna=False)
    np.testing.assert_array_equal(actual.gain_before, by_key.gain.cumsum() - pdf.gain)
    np.testing.assert_array_equal(actual.gain_total, by_key.gain.transform("sum"))
    np.testing.assert_array_equal(
        actual.low_before, by_key.low.transform(lambda low: low.cummin().shift())
    )


def test_row_indexes_are_consecutive(spark, many_partitions):
    actual = to_sorted_pandas(
        with_row_index(spark.range(500), ["id"], "position", descending=True),
        "position",
    )
    assert (
        actual.id.tolist()
        == actual.position.tolist()[::-1]
        == list(reversed(range(500)))
    )


def test_running_aggregates_shuffle_once_and_distribute_skewed_key_evenly(spark):
    df = spark.range(20_000).selectExpr(
        "id", "IF(id % 2 = 0, 7, id) AS key", "1 AS one"
    )
    running_df = with_running_aggregates(df, ["key"], ["id"], {"one": SUM})
    streamed_side_plan = get_physical_plan(running_df).partition("BroadcastExchange")[0]
    assert streamed_side_plan.count("Exchange") == 1
    assert (
        max(
            n_rows
            for _, n_rows in running_df.groupBy(spark_partition_id()).count().collect()
        )
        < 4000
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_distributes_skewed_key_across_partitions(
    spark, many_partitions, no_broadcasts, how
):
    df = spark.range(4000).selectExpr(
        "id AS txn_id", "CASE WHEN id < 3000 THEN 7 WHEN id > 3000 THEN id END AS key"
    )
    lookup_df = spark.range(3500).selectExpr("id AS key", "-id AS negated")
    joined_df = lookups.join_lookup(df, lookup_df, ["key"], how=how).withColumn(
        "task", spark_partition_id()
    )

    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df.drop("task"), df.join(lookup_df, "key", how))
    assert to_sorted_pandas(joined_df, "txn_id").task.value_counts().max() < 2000
