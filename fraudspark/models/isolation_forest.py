"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008): anomalies take fewer random splits to isolate."""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, size

from fraudspark.functions.columns import to_indicator
from fraudspark.functions.draws import DEFAULT_SEED, random_fraction
from fraudspark.functions.trees import SplitTree
from fraudspark.functions.vectors import to_matrix
from fraudspark.models.base import FraudModel
from fraudspark.models.ensemble import Ensemble, Tree
from fraudspark.operators.quantiles import exact_quantile
from fraudspark.runtime import materialize, get_parallelism
from fraudspark.schema import (
    ID,
    INPUTS,
    SCORE,
    validate_integer,
    validate_count_or_fraction,
    validate_positive,
)

NEUTRAL_SCORE = 0.5
AUTO_SAMPLE_SIZE = 256
# Oversample each tree's candidates by this many standard deviations so that sampling yields enough rows.
SAMPLING_MARGIN_STDDEVS = 10

_TREE_SCHEMA = (
    "tree int, feature array<bigint>, threshold array<double>, low array<bigint>, high array<bigint>, "
    "cover array<bigint>"
)


def expected_path_length(n_rows: np.ndarray | float) -> np.ndarray:
    """Return the expected number of additional random splits needed to isolate one of ``n_rows`` rows."""
    clamped = np.maximum(n_rows, 3.0)
    return np.where(
        n_rows > 2,
        2 * (np.log(clamped - 1) + np.euler_gamma) - 2 * (clamped - 1) / clamped,
        n_rows - 1.0,
    )


def build_isolation_tree(splits: SplitTree, cover: np.ndarray) -> Tree:
    """Build a tree whose leaf values are path lengths."""
    path_lengths = splits.depths() + expected_path_length(cover)
    return Tree(
        splits.feature, splits.threshold, splits.low, splits.high, cover, path_lengths
    )


@dataclass(frozen=True)
class IsolationForest(FraudModel):
    """Scores rows from 0 to 1, with shorter paths scoring higher. A score above ``cutoff`` marks an outlier."""

    ensemble: Ensemble
    cutoff: float | None = NEUTRAL_SCORE

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        expected_length = expected_path_length(self.ensemble.trees[0].cover[0])
        return 2.0 ** (-self.ensemble.mean_value(inputs) / expected_length)

    def centered_score(self) -> Column:
        """Return the score minus 0.5, which is positive for anomalous rows."""
        return self.score() - NEUTRAL_SCORE

    def prediction(self, score: Column) -> Column:
        return to_indicator(score > lit(self.cutoff))

    def calibrated(
        self, scored_df: DataFrame, contamination: float
    ) -> "IsolationForest":
        """Return a copy whose cutoff is the ``1 - contamination`` quantile of ``score`` (``None`` for empty input)."""
        return replace(self, cutoff=exact_quantile(scored_df, SCORE, 1 - contamination))


@dataclass(frozen=True)
class IsolationForestTrainer:
    """Trains an Isolation Forest. ``contamination`` is the fraction of training rows to flag as outliers.

    ``max_samples`` is the number of rows per tree, or a fraction if a float. A tree's sample must fit in one task.
    """

    n_estimators: int = 100
    max_samples: int | float | str = "auto"
    contamination: float | str = "auto"
    random_state: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        validate_integer("n_estimators", self.n_estimators)
        validate_integer("random_state", self.random_state, 0)
        if self.max_samples != "auto":
            validate_count_or_fraction("max_samples", self.max_samples, 2)
        if self.contamination != "auto":
            validate_positive("contamination", self.contamination, 0.5)

    def fit(self, rows: DataFrame) -> IsolationForest:
        """Fit on a DataFrame with ``txn_id`` and ``inputs``; labels are not used."""
        forest = self.grow(rows)
        if forest is None:
            raise ValueError("An Isolation Forest needs at least two rows")
        if self.contamination == "auto":
            return forest
        return forest.calibrated(
            materialize(rows.select(forest.score().alias(SCORE))), self.contamination
        )

    def grow(self, rows: DataFrame) -> IsolationForest | None:
        """Train the trees in parallel, each on its own sample. Return ``None`` for fewer than two rows."""
        n_rows, n_features = rows.agg(count("*"), F.max(size(INPUTS))).first()
        if n_rows < 2:
            return None
        max_samples = (
            AUTO_SAMPLE_SIZE if self.max_samples == "auto" else self.max_samples
        )
        sample_size = (
            max(int(max_samples * n_rows), 2)
            if isinstance(max_samples, float)
            else min(max_samples, n_rows)
        )
        seed = self.random_state

        def fit_tree(candidates: pa.Table) -> pa.Table:
            return _grow_tree(candidates.sort_by("draw").slice(0, sample_size), seed)

        n_tasks = min(get_parallelism(rows.sparkSession), self.n_estimators)
        candidates_df = self._candidates(rows, n_rows, sample_size).repartitionById(
            n_tasks, "tree"
        )
        tree_rows = sorted(
            candidates_df.groupBy("tree").applyInArrow(fit_tree, _TREE_SCHEMA).collect()
        )
        trees = [
            build_isolation_tree(SplitTree(*map(np.array, splits)), np.array(cover))
            for _, *splits, cover in tree_rows
        ]
        return IsolationForest(Ensemble(trees, n_features))

    def _candidates(self, rows: DataFrame, n_rows: int, sample_size: int) -> DataFrame:
        """Oversample candidate rows for each tree, which then keeps those with the lowest ``draw``.

        Trees sample from a shared pool as large as all samples combined, so the full table only needs a filter.
        """
        n_candidates = (
            sample_size
            + min(SAMPLING_MARGIN_STDDEVS * math.isqrt(sample_size), sample_size)
            + 64
        )
        pool_size = min(
            max(self.n_estimators * sample_size, 2 * sample_size + 64), n_rows
        )
        pool = rows.filter(
            random_fraction(self.random_state, "pool", ID) < pool_size / n_rows
        )
        tree_id = explode(sequence(lit(0), lit(self.n_estimators - 1))).alias("tree")
        draw = random_fraction(self.random_state, "sample", "tree", ID)
        return (
            pool.select(ID, INPUTS, tree_id)
            .withColumn("draw", draw)
            .filter(col("draw") < n_candidates / pool_size)
        )


def _grow_tree(sample: pa.Table, seed: int) -> pa.Table:
    tree_id = sample["tree"][0].as_py()
    rng = np.random.default_rng([seed, tree_id])
    max_depth = math.ceil(math.log2(len(sample)))

    def choose_split(points: np.ndarray, depth: int) -> tuple[int, float] | None:
        mins = points.min(axis=0)
        maxs = points.max(axis=0)
        splittable_features = np.flatnonzero(mins < maxs)
        if depth == max_depth or not len(splittable_features):
            return None
        feature = splittable_features[rng.integers(len(splittable_features))]
        fraction = rng.random()
        low, high = mins[feature], maxs[feature]
        return feature, min(
            max((1 - fraction) * low + fraction * high, low), np.nextafter(high, low)
        )

    splits, rows_by_node = SplitTree.grow(to_matrix(sample[INPUTS]), choose_split)
    arrays = {**vars(splits), "cover": [len(rows) for rows in rows_by_node]}
    return pa.table(
        {
            "tree": sample["tree"][:1],
            **{name: [values] for name, values in arrays.items()},
        }
    )
