"""Approximate ranking metrics and thresholds in two aggregations, for score logs too large to sort.

Bin edges are quantiles of each group's *fraud* scores, and every edge value gets its own bin. Heavy ties
are therefore counted exactly, the scale of the scores is irrelevant, and no other bin holds more than
about 0.1% of the fraud rows. That fraction bounds the ROC-AUC error, and twice that fraction bounds the
F1 error; average precision is off by at most about 0.005.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    get,
    lit,
    percentile_approx,
    struct,
    when,
)

from fraudspark.functions.columns import to_indicator, is_fraud
from fraudspark.operators.lookups import join_lookup
from fraudspark.operators.metrics import (
    area_under_roc,
    class_counts,
    fraud_weighted_mean,
    filter_valid_scores,
    with_precision_recall_f1,
)
from fraudspark.schema import SCORE

SEARCH_STEPS = 10
N_EDGES = 2**SEARCH_STEPS - 1
SKETCH_ACCURACY = 10_000


def estimate_ranking_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return exact class counts and approximate ROC-AUC and average precision for each group."""
    # In a bin with several scores, assume the classes are evenly interleaved and use the precision at its midpoint.
    midpoint_precision = expr(
        "(tp - (n_fraud - 1) / 2) / (tp + fp - (n_fraud - 1 + n_normal) / 2)"
    )
    precision = when(col("lowest") == col("highest"), col("precision")).otherwise(
        midpoint_precision
    )
    return (
        _binned_operating_points(scores, by)
        .groupBy(*by)
        .agg(
            F.sum("n_fraud").alias("n_fraud"),
            F.sum("n_normal").alias("n_normal"),
            area_under_roc().alias("roc_auc"),
            fraud_weighted_mean(precision).alias("pr_auc"),
        )
    )


def estimate_best_threshold(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return a threshold with near-optimal F1 for each group, along with its exact confusion counts."""
    operating_point = struct(
        col("f1_score").alias("f1"), col("lowest").alias("threshold"), "tp", "fp", "fn"
    )
    best_df = (
        _binned_operating_points(scores, by)
        .groupBy(*by)
        .agg(F.max(operating_point).alias("best"))
    )
    return best_df.select(
        *by, "best.threshold", "best.tp", "best.fp", "best.fn", "best.f1"
    )


def _binned_operating_points(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the operating point at the lowest score of each non-empty bin (at most about 2,000 per group)."""
    bins_df = (
        _with_bin(filter_valid_scores(scores), by)
        .groupBy(*by, "bin")
        .agg(
            *class_counts(), F.min(SCORE).alias("lowest"), F.max(SCORE).alias("highest")
        )
    )
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy(desc("bin"))
    tp = F.sum("n_fraud").over(cumulative_window)
    fp = F.sum("n_normal").over(cumulative_window)
    counts_below = {
        "fn": F.sum("n_fraud").over(group_window) - tp,
        "n_normal_before": F.sum("n_normal").over(group_window) - fp,
    }
    return with_precision_recall_f1(
        bins_df.withColumns({"tp": tp, "fp": fp, **counts_below})
    )


def _with_bin(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a ``bin`` index (even between edges, odd on an edge) using a binary search unrolled into projections."""
    quantiles_sql = ", ".join(f"{i / (N_EDGES - 1)}D" for i in range(N_EDGES))
    keyed_df = scores.withColumn("group", struct(*by))
    edges_df = (
        keyed_df.filter(is_fraud())
        .groupBy("group")
        .agg(
            percentile_approx(
                SCORE, expr(f"array({quantiles_sql})"), SKETCH_ACCURACY
            ).alias("edges")
        )
    )
    search_df = join_lookup(keyed_df, edges_df, ["group"]).withColumn("below", lit(0))
    n_below, score = col("below"), col(SCORE)
    for power in reversed(range(SEARCH_STEPS)):
        stride = 2**power
        search_df = search_df.withColumn(
            "below",
            n_below
            + stride * to_indicator(get("edges", n_below + (stride - 1)) < score),
        )
    return search_df.withColumn(
        "bin", 2 * n_below + to_indicator(get("edges", n_below) == score)
    )
