"""Base model interface for scoring and explanations."""

from abc import ABC, abstractmethod

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fraudspark.functions.columns import FRAUD_THRESHOLD, to_indicator
from fraudspark.functions.vectors import apply_to_vectors
from fraudspark.schema import SCORE

# Scores that differ only by floating-point summation order should tie.
SCORE_DECIMALS = 9


class FraudModel(ABC):
    """Maps model inputs to a score from 0 to 1; higher is more suspicious.

    Subclass it and implement :meth:`predict` to use a custom model with the jobs in this package.
    """

    @abstractmethod
    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return a score for each row of the input matrix. Runs inside Spark tasks."""

    def mean_mixed_scores(
        self, rows: np.ndarray, background: np.ndarray, masks: np.ndarray
    ) -> np.ndarray:
        """Return the mean score over the background samples for each mask and row.

        Features selected by the mask come from the row and the rest from the background. Only features whose mask
        value changed since the previous mask are rewritten.
        """
        row_features = np.ascontiguousarray(rows.T)
        mixed = np.repeat(background.T[:, :, None], len(rows), axis=2)
        means = np.empty((len(masks), len(rows)))
        previous_mask = False
        for mean, mask in zip(means, masks):
            for feature in np.flatnonzero(mask != previous_mask):
                mixed[feature] = (
                    row_features[feature]
                    if mask[feature]
                    else background[:, feature, None]
                )
            mean[:] = (
                self.predict(mixed.reshape(len(mixed), -1).T)
                .reshape(-1, len(rows))
                .mean(axis=0)
            )
            previous_mask = mask
        return means

    def score(self) -> Column:
        """Return an expression that scores the ``inputs`` column."""
        return apply_to_vectors(self.predict, "double")

    def comparable_score(self) -> Column:
        """Return the score rounded for ranking."""
        return F.round(self.score(), SCORE_DECIMALS)

    def prediction(self, score: Column) -> Column:
        """Convert a score to a 0/1 prediction."""
        return to_indicator(score >= FRAUD_THRESHOLD)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and ``prediction`` columns to a DataFrame with an ``inputs`` column."""
        return df.withColumn(SCORE, self.score()).withColumn(
            "prediction", self.prediction(col(SCORE))
        )
