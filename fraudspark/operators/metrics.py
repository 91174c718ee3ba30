"""Exact per-group classification metrics for any DataFrame of labels and scores.

Rows without a 0/1 label or a finite score are ignored. Scores are neither rounded nor binned: rows are
counted per distinct score first, and cumulative counts are computed across range partitions, so a single
model's score log may be arbitrarily large.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, try_divide, when

from fraudspark.functions.columns import (
    finite_or_null,
    has_label,
    is_fraud,
    is_normal,
    predicts_fraud,
    ratio_or_zero,
    sum_or_zero,
)
from fraudspark.operators.running import MAX, SUM, with_running_aggregates
from fraudspark.schema import SCORE

METRIC_NAMES = ("roc_auc", "pr_auc", "f1_score", "precision", "recall")
CONFUSION_CELLS = ("tn", "fp", "fn", "tp")


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows with a 0/1 label and a finite score."""
    return scores.filter(has_label() & finite_or_null(SCORE).isNotNull())


def class_counts() -> list[Column]:
    """Return aggregates that count fraud and normal rows."""
    return [
        count_if(is_fraud()).alias("n_fraud"),
        count_if(is_normal()).alias("n_normal"),
    ]


def compute_confusion_matrix(
    scores: DataFrame, by: Sequence[str], predicted: Column | None = None
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1. By default, scores >= 0.5 predict fraud."""
    predicted = predicts_fraud() if predicted is None else predicted
    confusion_counts = _confusion_cells(
        predicted, is_fraud().cast("bigint"), is_normal().cast("bigint")
    )
    return with_precision_recall_f1(
        filter_valid_scores(scores).groupBy(*by).agg(*confusion_counts)
    )


def with_precision_recall_f1(confusion_df: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1_score`` to confusion counts; each is 0 if its denominator is zero."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return confusion_df.withColumns(
        {
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def compute_operating_points(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute one operating point per group and distinct ``score``, using that score as an inclusive threshold.

    ``n_fraud`` and ``n_normal`` count the rows at the score, their ``_before`` variants those below it and
    their ``_total`` variants the whole group. ``score_before`` is the next lower score.
    """
    counts_df = filter_valid_scores(scores).groupBy(*by, SCORE).agg(*class_counts())
    cumulative_df = with_running_aggregates(
        counts_df, by, [SCORE], {"n_fraud": SUM, "n_normal": SUM, SCORE: MAX}
    )
    confusion_counts = {
        "tp": expr("n_fraud_total - n_fraud_before"),
        "fp": expr("n_normal_total - n_normal_before"),
        "fn": col("n_fraud_before"),
    }
    return with_precision_recall_f1(cumulative_df.withColumns(confusion_counts))


def evaluate(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-group class counts, ROC-AUC, average precision (``pr_auc``) and the confusion matrix at 0.5.

    ROC-AUC is null unless both classes occur. Average precision uses the step-wise sum, not the trapezoidal rule.
    """
    n_fraud = col("n_fraud")
    n_normal = col("n_normal")
    totals_df = (
        compute_operating_points(scores, by)
        .groupBy(*by)
        .agg(
            F.sum(n_fraud + n_normal).alias("n_rows"),
            F.sum(n_fraud).alias("n_fraud"),
            F.sum(n_normal).alias("n_normal"),
            area_under_roc().alias("roc_auc"),
            fraud_weighted_mean(col("precision")).alias("pr_auc"),
            *_confusion_cells(predicts_fraud(), n_fraud, n_normal),
        )
    )
    return with_precision_recall_f1(totals_df)


def area_under_roc() -> Column:
    """Aggregate per-score counts into the fraction of correctly ranked (fraud, normal) pairs; ties count as half.

    Pairs are counted as decimals to avoid 64-bit integer overflow.
    """
    doubled_concordant_pairs = expr(
        "CAST(nullif(n_fraud, 0) AS decimal(18)) * (2 * n_normal_before + n_normal)"
    )
    return try_divide(
        F.sum(doubled_concordant_pairs).cast("double"),
        2.0 * F.sum("n_fraud") * F.sum("n_normal"),
    )


def fraud_weighted_mean(value: Column) -> Column:
    """Return the mean of a per-score value weighted by fraud count, or 0 if there are no fraud rows."""
    return ratio_or_zero(F.sum(col("n_fraud") * value), F.sum("n_fraud"))


def _confusion_cells(
    predicted: Column, n_fraud: Column, n_normal: Column
) -> list[Column]:
    cases = [
        (~predicted, n_normal),
        (predicted, n_normal),
        (~predicted, n_fraud),
        (predicted, n_fraud),
    ]
    return [
        sum_or_zero(when(*case)).alias(name)
        for name, case in zip(CONFUSION_CELLS, cases)
    ]
