"""F1-based threshold tuning, alarm flags and alarm reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from fraudspark.functions.columns import (
    finite_or_null,
    to_indicator,
    is_fraud,
    predicts_fraud,
    sum_or_zero,
)
from fraudspark.operators.lookups import join_lookup
from fraudspark.operators.metrics import (
    area_under_roc,
    compute_confusion_matrix,
    fraud_weighted_mean,
    compute_operating_points,
)
from fraudspark.operators.sampling import filter_test_rows
from fraudspark.schema import ID, SCORE, SPLIT, TEST, TRAIN

F1_SMOOTHING = 1e-9
QUALITY_FIELDS = ("roc_auc", "pr_auc_ap", "threshold", "precision", "recall", "f1")


def smoothed_f1() -> Column:
    """Compute F1 from ``precision`` and ``recall``, smoothed to avoid division by zero."""
    precision = col("precision")
    recall = col("recall")
    return 2 * (precision * recall) / (precision + recall + F1_SMOOTHING)


def best_f1_point() -> Column:
    """Return an aggregate that selects the operating point with the highest F1, breaking ties by lowest score.

    ``optimal_threshold`` is that point's score, at which ``precision``, ``recall`` and ``f1`` are measured.
    Alarms use ``threshold``, the next lower distinct score, which errs on the side of an extra alarm.
    """
    point = struct(
        coalesce("score_before", SCORE).alias("threshold"),
        col(SCORE).alias("optimal_threshold"),
        "precision",
        "recall",
        smoothed_f1().alias("f1"),
    )
    return max_by(point, struct(smoothed_f1(), -col(SCORE)))


def tune_thresholds(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the fields of :func:`best_f1_point` for each group."""
    return (
        compute_operating_points(scores, by)
        .groupBy(*by)
        .agg(best_f1_point().alias("best"))
        .select(*by, "best.*")
    )


def evaluate_detectors(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``QUALITY_FIELDS`` per group: ranking metrics and classification metrics from threshold tuning."""
    ranking_metrics = [
        area_under_roc().alias("roc_auc"),
        fraud_weighted_mean(col("precision")).alias("pr_auc_ap"),
    ]
    metrics = (
        compute_operating_points(scores, by)
        .groupBy(*by)
        .agg(*ranking_metrics, best_f1_point().alias("best"))
    )
    return metrics.select("*", "best.*").select(*by, *QUALITY_FIELDS)


def thresholds_for_budgets(
    scores: DataFrame, by: Sequence[str], budgets: Sequence[float]
) -> DataFrame:
    """For each group and ``budget``, find the lowest threshold whose alarm rate does not exceed the budget.

    Rows with tied scores are flagged together. If the top score alone exceeds the budget, the threshold is null
    and no alarms are raised.
    """
    point = expr(
        "struct(score AS threshold, tp + fp AS n_alarms, tp AS n_caught, recall)"
    )
    within_budget = expr("(tp + fp) / (n_fraud_total + n_normal_total) <= budget")
    return (
        compute_operating_points(scores, by)
        .withColumn("budget", explode(lit(list(budgets))))
        .groupBy(*by, "budget")
        .agg(F.min(when(within_budget, point)).alias("lowest"))
        .select(*by, "budget", "lowest.*")
        .fillna(0, ["n_alarms", "n_caught", "recall"])
    )


def alarm_flag(score: Column, threshold: Column) -> Column:
    """Return 1 for test rows that score at or above the threshold, and 0 otherwise."""
    return to_indicator((col(SPLIT) == TEST) & (score >= threshold))


def with_alarms(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each group's ``threshold``, tuned on its test rows, and a 0/1 ``alarm`` flag."""
    thresholds = tune_thresholds(filter_test_rows(scores), by).select(*by, "threshold")
    joined = join_lookup(
        scores.withColumn(SCORE, finite_or_null(SCORE)), thresholds, by
    )
    return joined.withColumn("alarm", alarm_flag(col(SCORE), col("threshold")))


def compute_alarm_rates(alarms: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's alarm rate and true positive count on the test split."""
    is_alarm = col("alarm") == 1
    return (
        filter_test_rows(alarms)
        .groupBy(*by)
        .agg(
            count("*").alias("n_test"),
            count_if(is_alarm).alias("n_alarms"),
            count_if(is_alarm & is_fraud()).alias("n_caught"),
        )
        .withColumn("alarm_rate", col("n_alarms") / col("n_test"))
    )


def evaluate_threshold_on_holdout(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Tune a threshold on the train split and evaluate it on the test split.

    For comparison, ``tuned_f1`` is the F1 obtained by tuning directly on the test split.
    """
    thresholds = (
        tune_thresholds(scores, [*by, SPLIT])
        .groupBy(*by)
        .agg(
            F.max(when(col(SPLIT) == TRAIN, col("optimal_threshold"))).alias(
                "train_threshold"
            ),
            F.max(when(col(SPLIT) == TEST, col("f1"))).alias("tuned_f1"),
        )
    )
    test_scores = join_lookup(filter_test_rows(scores), thresholds, by).dropna(
        subset=["train_threshold"]
    )
    metrics = compute_confusion_matrix(
        test_scores,
        [*by, "train_threshold", "tuned_f1"],
        col(SCORE) >= col("train_threshold"),
    )
    return metrics.select(
        *by,
        "train_threshold",
        "precision",
        "recall",
        smoothed_f1().alias("f1"),
        "tuned_f1",
    )


def crosstab_alarms(alarms: DataFrame, **detectors: str) -> DataFrame:
    """Count each run's test transactions and frauds for each combination of detector alarms.

    Only transactions scored by every detector are included. ``detectors`` maps output column names to model
    names. The label is taken from the first model's rows.
    """
    model_filters = {
        column: col("model_name") == model for column, model in detectors.items()
    }
    per_transaction = (
        filter_test_rows(alarms)
        .filter(col("model_name").isin(*detectors.values()))
        .groupBy("run_id", ID)
        .agg(
            *(
                F.max(when(condition, col("alarm"))).alias(column)
                for column, condition in model_filters.items()
            ),
            bool_or(next(iter(model_filters.values())) & is_fraud()).alias("fraud"),
        )
    )
    return (
        per_transaction.dropna(subset=list(detectors))
        .groupBy("run_id", *detectors)
        .agg(count("*").alias("n_rows"), count_if("fraud").alias("n_fraud"))
    )


def aggregate_alarms_by_recipient(scored: DataFrame) -> DataFrame:
    """Aggregate transactions for each recipient account with at least one alarm.

    Returns the transaction count and maximum score, plus the count, distinct senders and total amount of the alarms.
    """
    is_alarm = predicts_fraud()
    return (
        scored.filter(col("namedest").isNotNull())
        .groupBy("namedest")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_alarm).alias("n_alarms"),
            count_distinct(when(is_alarm, col("nameorig"))).alias("n_senders"),
            sum_or_zero(when(is_alarm, finite_or_null("amount"))).alias("alarm_amount"),
            F.max(SCORE).alias("max_score"),
        )
        .filter("n_alarms > 0")
    )
