"""Quality filtering with a Bradley-Terry model: learn scores from pairwise preferences and threshold at a quantile."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    exp,
    floor,
    isnotnull,
    xxhash64,
    zeroifnull,
)

from fraudspark.functions.vectors import to_matrix, to_vectors
from fraudspark.llm.batches import apply_to_text
from fraudspark.llm.quality_features import N_FEATURES, build_feature_matrix
from fraudspark.llm.tables import ROW_KEY, checkpoint_step, row_key
from fraudspark.operators.quantiles import SortedColumns

PASS_THRESHOLD = 0.7
MAX_PAIRS = 60_000
ROWS_PER_LABEL = 10_000
NEWTON_STEPS = 50
STEPS_PER_STRENGTH = 64


@dataclass(frozen=True)
class QualityRanker:
    """A linear Bradley-Terry model over text features: ``P(a preferred to b) = sigmoid(strength(a) - strength(b))``."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        preferences: DataFrame,
        max_pairs: int = MAX_PAIRS,
        l2_penalty: float = 1e-3,
    ) -> "QualityRanker":
        """Minimise the mean logistic loss over the feature differences of ``(winner_id, loser_id)`` pairs.

        Trains on at most ``max_pairs`` pairs, sampled by hash, and collects only their features. Pairs with a null
        or unknown id or a blank text are ignored. If no pairs remain, all texts get the same strength.
        ``l2_penalty`` is the L2 regularisation coefficient for the standardised weights.
        """
        pairs = preferences.select(
            col("winner_id").cast("long"), col("loser_id").cast("long")
        ).dropna()
        pairs = (
            pairs.orderBy(xxhash64(*pairs.columns), *pairs.columns)
            .limit(max_pairs)
            .toArrow()
        )
        pairs = np.column_stack([column.to_numpy() for column in pairs.columns])
        ids, features = _collect_features(docs, np.unique(pairs))
        winners, losers = ids.searchsorted(pairs[np.isin(pairs, ids).all(axis=1)]).T
        if not len(winners):
            return cls(np.zeros(N_FEATURES))
        # The lower bound stops features with near-zero sample variance from dominating on outlier texts.
        scale = np.maximum(features.std(axis=0), 0.05)
        return cls(
            _fit_pairwise_logistic(
                (features[winners] - features[losers]) / scale, l2_penalty
            )
            / scale
        )

    def strengths(self, docs: DataFrame) -> DataFrame:
        """Return checkpointed ``(row_key, strength)`` for every row. Null or blank texts get a null strength."""

        def compute_strengths(texts: pa.Array) -> pa.Array:
            # Avoid a matrix product, whose rounding could vary with the batch size.
            return pa.array(
                (build_feature_matrix(texts) * self.weights).sum(axis=1),
                from_pandas=True,
            )

        return checkpoint_step(
            docs.select(
                row_key(),
                apply_to_text(docs.sparkSession, compute_strengths, "double").alias(
                    "strength"
                ),
            )
        )


def score_quality(
    docs: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> DataFrame:
    """Train a ranker on ``(doc_id, quality)`` labels, where 1 is preferred to 0, and classify every document.

    See :func:`classify_by_quantile` for the output. By default, ``reject_share`` is estimated as the fraction of the
    whole corpus that ranks among the texts labelled 0, so the labelled rows need not be a representative sample.
    Labels other than 0 and 1 are ignored, and a document with several labels uses the lowest. If either class is
    missing, only blank texts are rejected.
    """
    labels = labels.where(col("quality").isin(0, 1) & isnotnull("doc_id"))
    labels = checkpoint_step(
        labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
            F.min("quality").alias("quality")
        )
    )
    strengths = QualityRanker.fit(docs, sample_preference_pairs(labels)).strengths(docs)
    return classify_by_quantile(
        strengths,
        (
            _estimate_reject_fraction(strengths, labels)
            if reject_share is None
            else reject_share
        ),
    )


def sample_preference_pairs(
    labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL, n_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Sample up to ``n_pairs`` distinct (positive, negative) pairs from at most ``rows_per_label`` rows per class."""
    shuffled = labels.orderBy(xxhash64("doc_id"), "doc_id")
    positives, negatives = (
        shuffled.where(col("quality") == label).limit(rows_per_label).toArrow()
        for label in (1, 0)
    )
    sample = np.random.default_rng(0).choice
    sampled_ids = [
        sample(
            table["doc_id"].to_numpy(),
            n_pairs if len(positives) and len(negatives) else 0,
        )
        for table in (positives, negatives)
    ]
    winners, losers = np.unique(sampled_ids, axis=1)
    return labels.sparkSession.createDataFrame(
        pa.table({"winner_id": winners, "loser_id": losers})
    )


def classify_by_quantile(strengths: DataFrame, reject_share: float) -> DataFrame:
    """Reject the bottom ``reject_share`` of texts, using an exact quantile of their strengths as the threshold.

    Returns ``row_key``, ``doc_id``, ``score`` and ``predicted`` for every row, including duplicates. The score rises
    from 0 to 1 with strength and equals ``PASS_THRESHOLD`` at the quantile. ``predicted`` is 1 at or above that
    score, so ties at the quantile pass. Blank and null texts score 0 and are excluded from the quantile.
    """
    if not 0 <= reject_share <= 1:
        raise ValueError(f"reject_share must be between 0 and 1, not {reject_share}")
    sorted_strengths = SortedColumns.of(strengths, ["strength"])
    n_texts = sorted_strengths.count(0)
    threshold = float("inf")
    if (n_rejected := round(reject_share * n_texts)) < n_texts:
        boundary_values = sorted_strengths.values_at(
            [(0, max(n_rejected - 1, 0)), (0, n_rejected)]
        ).values()
        threshold = (min(boundary_values) + max(boundary_values)) / 2
    score = zeroifnull(
        PASS_THRESHOLD
        / (PASS_THRESHOLD + (1 - PASS_THRESHOLD) * exp(threshold - col("strength")))
    )
    predicted = (score >= PASS_THRESHOLD).cast("int")
    return strengths.select(
        ROW_KEY, f"{ROW_KEY}.doc_id", score.alias("score"), predicted.alias("predicted")
    )


def _collect_features(
    docs: DataFrame, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``ids`` that have non-blank text, in ascending order, and their feature matrix."""
    spark = docs.sparkSession
    requested_ids = broadcast(spark.createDataFrame(pa.table({"doc_id": ids})))
    features = apply_to_text(
        spark, lambda texts: to_vectors(build_feature_matrix(texts)), "array<double>"
    )
    doc_features = (
        docs.select("doc_id", "text")
        .join(requested_ids, "doc_id", "semi")
        .select("doc_id", features.alias("row"))
    )
    feature_table = (
        doc_features.where("NOT isnan(row[0])")
        .groupBy("doc_id")
        .agg(F.min("row").alias("row"))
        .toArrow()
    )
    feature_table = feature_table.sort_by("doc_id")
    return feature_table["doc_id"].to_numpy(), to_matrix(feature_table["row"])


def _fit_pairwise_logistic(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Fit a logistic regression with no intercept using Newton's method, treating every row as a positive example."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + l2_penalty / 2 * weights @ weights
        )

    weights = np.zeros(N_FEATURES)
    for _ in range(NEWTON_STEPS):
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = l2_penalty * weights - error_probs @ differences / len(differences)
        hessian = (
            (differences.T * (error_probs * (1 - error_probs)))
            @ differences
            / len(differences)
        )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(N_FEATURES), gradient)
        if step @ gradient < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _estimate_reject_fraction(strengths: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of all texts below the strength threshold that misclassifies the fewest labelled texts."""
    strength_bin = floor(col("strength") * STEPS_PER_STRENGTH)
    binned = strengths.dropna(subset="strength").select(
        f"{ROW_KEY}.doc_id", strength_bin.alias("step")
    )
    net_positives = F.sum(2 * col("quality") - 1).alias("good_surplus")
    histogram = (
        binned.join(labels, "doc_id")
        .groupBy("step")
        .agg(net_positives)
        .toArrow()
        .sort_by("step")
    )
    bins = histogram["step"].to_numpy()
    error_deltas = np.cumsum(histogram["good_surplus"].to_numpy())[:-1]
    if error_deltas.min(initial=0) >= 0:
        return 0.0
    best_splits = np.flatnonzero(error_deltas == error_deltas.min())
    max_margin_split = best_splits[np.diff(bins)[best_splits].argmax()]
    threshold = float(bins[max_margin_split] + bins[max_margin_split + 1]) / 2
    return binned.agg(avg((col("step") < threshold).cast("double"))).first()[0]
