"""Local linear surrogates (LIME; Ribeiro et al., KDD 2016) on quartile bins of the model inputs.

A surrogate regresses the scores of perturbed samples on "same bin as the explained row" indicators, weighted by
proximity. Features are perturbed independently, so a coefficient is simply the weighted mean gain in score
from being in that bin rather than in another. That gain is measured by scoring the same perturbed samples
in every bin of the feature, which keeps the estimate precise even for rare bins.

The perturbed samples do not depend on the row being explained; only their weights do. They are therefore scored
once, and explaining a batch of rows takes three matrix multiplications.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    get,
    inline,
    posexplode,
    stddev_pop,
    transform,
    when,
)

from fraudspark.explain.attributions import ranked
from fraudspark.functions.columns import to_indicator
from fraudspark.functions.draws import DEFAULT_SEED
from fraudspark.functions.vectors import MatrixFunction, apply_to_vectors, name_at
from fraudspark.operators.preprocessing import Feature
from fraudspark.operators.quantiles import QUARTILES, SortedColumns
from fraudspark.runtime import create_local_dataframe, spread
from fraudspark.schema import INPUTS

N_PERTURBED = 5000
N_CONDITIONS = 10
KERNEL_WIDTH_PER_FEATURE = 0.75
ROWS_PER_BATCH = 64
MAX_BINS = len(QUARTILES) + 1


@dataclass(frozen=True)
class QuartileBins:
    """Quartile discretizer with each feature's distinct quartiles as ``edges`` and ``statistics`` per non-empty bin.

    A value's bin index is the number of edges strictly below it.
    """

    edges: list[list[float]]
    statistics: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, n_features: int) -> "QuartileBins":
        """Compute bin edges and per-bin statistics from the ``inputs`` of all rows."""
        edges = [
            sorted(set(quartiles or ()))
            for quartiles in SortedColumns(df, INPUTS, n_features).quantiles(QUARTILES)
        ]
        edges_df = create_local_dataframe(
            df.sparkSession, enumerate(edges), "slot int, edges array<double>"
        )
        values_df = df.select(posexplode(INPUTS).alias("slot", "value")).join(
            broadcast(edges_df), "slot"
        )
        binned_df = values_df.withColumn(
            "bin",
            sum(
                to_indicator(get("edges", i) < col("value"))
                for i in range(len(QUARTILES))
            ),
        )
        min_value = F.min("value")
        max_value = F.max("value")
        statistics = binned_df.groupBy("slot", "bin").agg(
            coalesce(F.max(get("edges", col("bin") - 1)), min_value).alias(
                "lower_bound"
            ),
            coalesce(F.max(get("edges", "bin")), max_value).alias("upper_bound"),
            count("*").alias("n_rows"),
            when(min_value == max_value, min_value)
            .otherwise(avg("value"))
            .alias("mean_value"),
            when(min_value == max_value, 0.0)
            .otherwise(stddev_pop("value"))
            .alias("sd_value"),
        )
        return cls(edges, statistics)

    def conditions(self, features: Sequence[Feature]) -> DataFrame:
        """Return the ``condition`` on the model input and its unscaled bounds for each ``feature`` and ``bin``."""
        rows = []
        for slot, (feature, edges) in enumerate(zip(features, self.edges)):
            for bin_index, bounds in enumerate(pairwise([None, *edges, None])):
                unscaled_bounds = (
                    (
                        None
                        if edge is None
                        else round(edge * feature.spread + feature.center, 4)
                    )
                    for edge in bounds
                )
                rows.append(
                    (
                        feature.name,
                        slot,
                        bin_index,
                        _format_condition(feature.name, *bounds),
                        *unscaled_bounds,
                    )
                )
        schema = "feature string, slot int, bin int, condition string, lower_value double, upper_value double"
        return create_local_dataframe(self.statistics.sparkSession, rows, schema)


def explain_locally(
    df: DataFrame,
    predict: MatrixFunction,
    bins: QuartileBins,
    feature_names: Sequence[str],
    n_conditions: int = N_CONDITIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each row's top conditions for any ``predict``, as ``feature``, ``bin``, ``weight`` and ``place`` (rank).

    ``weight`` estimates the local increase in score from the feature being in the row's bin. All columns
    except ``inputs`` are passed through and come first.
    """
    surrogate = _Surrogate.around(bins, predict, np.random.default_rng(seed))
    n_features = len(feature_names)
    passthrough_cols = df.drop(INPUTS).columns
    fitted_df = spread(df).select(
        *passthrough_cols,
        apply_to_vectors(surrogate.effects_and_bins, "array<double>").alias("fit"),
    )
    abs_effects = transform(F.slice("fit", 1, n_features), lambda effect: F.abs(effect))
    top_conditions = F.slice(ranked(abs_effects), 1, n_conditions)
    return fitted_df.select(*passthrough_cols, "fit", inline(top_conditions)).select(
        *passthrough_cols,
        name_at(feature_names).alias("feature"),
        get("fit", col("slot") + n_features).cast("int").alias("bin"),
        get("fit", "slot").alias("weight"),
        "place",
    )


@dataclass(frozen=True, eq=False)
class _Surrogate:
    """Precomputed matrices with a row per condition (``slot * MAX_BINS + bin``) and a column per perturbed sample.

    ``met`` indicates whether the sample satisfies the condition, and ``gains`` is the increase in its score when
    the feature is set to that bin rather than another.
    """

    edges: list[list[float]]
    met: np.ndarray
    gains: np.ndarray

    @classmethod
    def around(
        cls, bins: QuartileBins, predict: MatrixFunction, rng: np.random.Generator
    ) -> "_Surrogate":
        stats_by_feature = [
            list(rows)
            for _, rows in groupby(
                sorted(bins.statistics.collect()), key=lambda row: row.slot
            )
        ]
        met, gains = np.zeros((2, len(bins.edges), MAX_BINS, N_PERTURBED))
        counts = [np.array([row.n_rows for row in rows]) for rows in stats_by_feature]
        samples = [
            np.array([_sample_truncated_normal(row, rng) for row in rows])
            for rows in stats_by_feature
        ]
        sampled_bins = [
            rng.choice(len(sizes), N_PERTURBED, p=sizes / sizes.sum())
            for sizes in counts
        ]
        perturbed = [
            np.choose(indices, bin_samples)
            for indices, bin_samples in zip(sampled_bins, samples)
        ]

        for slot, rows in enumerate(stats_by_feature):
            inputs_by_bin = (
                np.column_stack([*perturbed[:slot], column, *perturbed[slot + 1 :]])
                for column in samples[slot]
            )
            scores = np.array([predict(inputs) for inputs in inputs_by_bin])
            for i, row in enumerate(rows if len(rows) > 1 else ()):
                other_bins_mean = np.average(
                    np.delete(scores, i, 0), axis=0, weights=np.delete(counts[slot], i)
                )
                met[slot, row.bin], gains[slot, row.bin] = (
                    sampled_bins[slot] == i,
                    scores[i] - other_bins_mean,
                )
        return cls(
            bins.edges, met.reshape(-1, N_PERTURBED), gains.reshape(-1, N_PERTURBED)
        )

    def effects_and_bins(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's feature effects followed by its bin indices. Rows with identical bins share one fit."""
        row_bins = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.edges, inputs.T)
            ]
        )
        unique_conditions, inverse = np.unique(
            row_bins + MAX_BINS * np.arange(len(self.edges)),
            axis=0,
            return_inverse=True,
        )
        decay = 1 / (2 * KERNEL_WIDTH_PER_FEATURE**2 * len(self.edges))
        # Cancel each condition's own contribution to the kernel weight, since samples are scored both in and out of its bin.
        weight_correction = np.exp(-decay * self.met)
        weighted_gains = weight_correction * self.gains

        effects = []
        for conditions in np.array_split(
            unique_conditions, len(unique_conditions) // ROWS_PER_BATCH + 1
        ):
            n_matching_bins = np.eye(len(self.met))[conditions].sum(axis=1) @ self.met
            weights = np.exp(decay * n_matching_bins)
            effects.append(
                np.take_along_axis(
                    (weights @ weighted_gains.T) / (weights @ weight_correction.T),
                    conditions,
                    1,
                )
            )
        return np.hstack([np.vstack(effects)[inverse], row_bins])


def _format_condition(name: str, lower: float | None, upper: float | None) -> str:
    if upper is None:
        return name if lower is None else f"{name} > {lower:z.2f}"
    return (
        f"{name} <= {upper:z.2f}"
        if lower is None
        else f"{lower:z.2f} < {name} <= {upper:z.2f}"
    )


def _sample_truncated_normal(bin_stats: Row, rng: np.random.Generator) -> list[float]:
    """Draw ``N_PERTURBED`` values from a normal with the bin's mean and standard deviation, truncated to its bounds."""
    if not bin_stats.sd_value > 0:
        return [bin_stats.mean_value] * N_PERTURBED
    normal = NormalDist(bin_stats.mean_value, bin_stats.sd_value)
    probabilities = rng.uniform(
        normal.cdf(bin_stats.lower_bound),
        normal.cdf(bin_stats.upper_bound),
        N_PERTURBED,
    )
    return [normal.inv_cdf(p) for p in probabilities.tolist()]
