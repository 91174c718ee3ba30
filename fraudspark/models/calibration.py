"""Isotonic calibration: map scores inflated by class rebalancing to observed fraud rates."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, count, lit

from fraudspark.operators.metrics import filter_valid_scores
from fraudspark.runtime import materialize
from fraudspark.schema import LABEL, SCORE
from fraudspark.sources.versions import VersionedFolder


@dataclass(frozen=True, eq=False)
class Calibration:
    """The breakpoints of a non-decreasing, piecewise linear mapping from score to probability."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, scored_df: DataFrame) -> "Calibration":
        """Fit a least-squares isotonic regression on labelled rows. Scores are not binned; ties are pre-aggregated."""
        rates = (
            filter_valid_scores(scored_df)
            .groupBy(SCORE)
            .agg(avg(LABEL).alias("rate"), count("*").alias("n_rows"))
        )
        model = IsotonicRegression(
            featuresCol=SCORE, labelCol="rate", weightCol="n_rows"
        ).fit(materialize(rates))
        return cls(model.boundaries.toArray(), model.predictions.toArray().clip(0, 1))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Calibration":
        """Load the latest calibration saved in a folder."""
        breakpoints = (
            VersionedFolder(spark, folder).read_table().toArrow().sort_by(SCORE)
        )
        return cls(breakpoints[SCORE].to_numpy(), breakpoints["probability"].to_numpy())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Publish the breakpoints as a table, which is all that later scoring needs."""
        breakpoints = pa.table({SCORE: self.scores, "probability": self.probabilities})
        VersionedFolder(spark, folder).publish_table(spark.createDataFrame(breakpoints))

    def probability(self) -> Column:
        """Return the calibrated probability for the ``score`` column.

        Scores are clamped to the fitted range. The result is null if there are no breakpoints.
        """
        if not len(self.scores):
            return lit(None).cast("double")

        @arrow_udf("double")
        def interpolate(scores: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(scores, self.scores, self.probabilities), from_pandas=True
            )

        return interpolate(SCORE)
