"""Test that rows are assigned to ranges by compiled expressions, regardless of the number of ranges."""

from fraudspark.operators.running import SUM, with_running_aggregates
from tests.support import to_sorted_pandas, get_physical_plan, override_spark_conf


def test_physical_plan_has_no_interpreted_lambda(spark):
    df = spark.range(3000).selectExpr("id", "nullif(id % 3, 0) AS key", "1 AS one")
    with override_spark_conf(spark, "spark.sql.shuffle.partitions", "300"):
        running_totals_df = with_running_aggregates(df, ["key"], ["id"], {"one": SUM})
    assert "lambdafunction" not in get_physical_plan(running_totals_df)
    assert to_sorted_pandas(running_totals_df, "id").one_before.tolist() == [
        i // 3 for i in range(3000)
    ]
