"""Drawing large samples for isolation trees shuffles few extra rows."""

from fraudspark.models.isolation_forest import IsolationForestTrainer


def test_candidates_per_tree_only_slightly_exceed_sample_size(spark):
    df = spark.range(100_000).selectExpr("id AS txn_id", "array(double(id)) AS inputs")
    candidate_counts = (
        IsolationForestTrainer(5)
        ._candidates(df, 100_000, 10_000)
        .groupBy("tree")
        .count()
        .collect()
    )
    assert len(candidate_counts) == 5 and all(
        10_000 < n_rows < 12_000 for _, n_rows in candidate_counts
    )
