"""Random forest classifier, stored as plain trees that can be saved and explained.

Small datasets are trained with MLlib. It caches a bootstrap count and a node id per row and tree, so larger ones use
:class:`BinnedForest`, which implements the same algorithm with its own random sampling.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from fraudspark.functions.draws import DEFAULT_SEED
from fraudspark.functions.trees import NO_CHILD
from fraudspark.models.base import FraudModel
from fraudspark.models.binned_forest import BinnedForest
from fraudspark.models.ensemble import Ensemble, Tree
from fraudspark.models.examples import ClassWeight, Examples, validate_class_weight
from fraudspark.operators.sampling import WEIGHT
from fraudspark.runtime import new_scratch_path
from fraudspark.schema import (
    INPUTS,
    LABEL,
    validate_choice,
    validate_integer,
    validate_count_or_fraction,
)

# The maximum tree depth that MLlib supports.
MAX_TREE_DEPTH = 30
# Row limit for MLlib, which caches about 1 KB per row for 100 trees.
MLLIB_ROWS = 250_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RandomForest(FraudModel):
    """Scores a row by averaging the fraud probability of its leaf in each tree.

    ``smallest_split`` is the minimum sample count of any internal node. It is only set on a newly fitted forest.
    """

    ensemble: Ensemble
    smallest_split: int | None = None

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return self.ensemble.mean_value(inputs)


@dataclass(frozen=True)
class RandomForestTrainer:
    """Trains a random forest. ``max_bins`` is the number of candidate thresholds per feature.

    Floats are interpreted as a fraction of the features for ``max_features``, and of the rows for ``min_samples_*``.
    """

    n_estimators: int = 100
    max_depth: int | None = 10
    max_features: int | float | str | None = "sqrt"
    min_samples_leaf: int | float = 1
    criterion: str = "gini"
    bootstrap: bool = True
    class_weight: ClassWeight = None
    random_state: int = DEFAULT_SEED
    max_bins: int = 64
    min_samples_split: int | float = 2

    def __post_init__(self) -> None:
        validate_integer("n_estimators", self.n_estimators)
        validate_integer("max_bins", self.max_bins, 2)
        validate_integer("random_state", self.random_state, 0)
        validate_count_or_fraction("min_samples_leaf", self.min_samples_leaf)
        validate_count_or_fraction("min_samples_split", self.min_samples_split, 2)
        validate_choice("criterion", self.criterion, ["gini", "entropy"])
        validate_choice("bootstrap", self.bootstrap, [True, False])
        validate_class_weight(self.class_weight)
        if self.max_features not in ("sqrt", "log2", None):
            validate_count_or_fraction("max_features", self.max_features)
        if self.max_depth is not None:
            validate_integer("max_depth", self.max_depth)
        if self.max_depth is None or self.max_depth > MAX_TREE_DEPTH:
            logger.warning(
                "max_depth is %s, but trees stop at depth %d",
                self.max_depth,
                MAX_TREE_DEPTH,
            )

    def fit(self, rows: DataFrame | Examples) -> RandomForest:
        """Fit on a DataFrame with ``txn_id``, ``inputs`` and a 0/1 label."""
        examples = Examples.of(rows)

        def to_row_count(size: int | float) -> int:
            return (
                math.ceil(size * sum(examples.class_sizes))
                if isinstance(size, float)
                else size
            )

        max_depth = min(self.max_depth or MAX_TREE_DEPTH, MAX_TREE_DEPTH)
        if sum(examples.class_sizes) > MLLIB_ROWS:
            trees, smallest_split = BinnedForest(
                n_trees=self.n_estimators,
                max_depth=max_depth,
                features_per_split=self._features_per_split(examples.n_features),
                min_leaf=to_row_count(self.min_samples_leaf),
                min_split=to_row_count(self.min_samples_split),
                criterion=self.criterion,
                bootstrap=self.bootstrap,
                weights=examples.class_weights(self.class_weight),
                seed=self.random_state,
                max_bins=self.max_bins,
            ).grow(examples)
            return RandomForest(Ensemble(trees, examples.n_features), smallest_split)

        classifier = RandomForestClassifier(
            featuresCol=INPUTS,
            labelCol=LABEL,
            weightCol=WEIGHT,
            numTrees=self.n_estimators,
            maxDepth=max_depth,
            featureSubsetStrategy=str(self._features_per_split(examples.n_features)),
            minInstancesPerNode=to_row_count(self.min_samples_leaf),
            impurity=self.criterion,
            bootstrap=self.bootstrap,
            seed=self.random_state,
            maxBins=self.max_bins,
            cacheNodeIds=True,
            checkpointInterval=MAX_TREE_DEPTH // 2,
        )
        model = classifier.fit(
            examples.weighted(self.class_weight).withColumn(
                INPUTS, array_to_vector(INPUTS)
            )
        )
        return export_forest(
            examples.blocks.sparkSession, model, to_row_count(self.min_samples_split)
        )

    def _features_per_split(self, n_features: int) -> int:
        """Resolve ``max_features`` to a feature count. This rounds down, whereas MLlib would round up."""
        count_by_strategy = {
            "sqrt": math.sqrt(n_features),
            "log2": math.log2(n_features),
            None: n_features,
        }
        max_features = (
            self.max_features * n_features
            if isinstance(self.max_features, float)
            else self.max_features
        )
        return max(int(count_by_strategy.get(max_features, max_features)), 1)


def export_forest(
    spark: SparkSession, fitted: RandomForestClassificationModel, min_split: int = 2
) -> RandomForest:
    """Convert an MLlib forest over continuous features, pruning nodes with fewer than ``min_split`` rows to leaves.

    Trees are built greedily, so pruning equals stopping early. Nodes are only accessible through the saved model.
    """
    model_path = new_scratch_path(spark, "forest")
    fitted.save(model_path)
    nodes = spark.read.parquet(f"{model_path}/data").selectExpr(
        "treeID AS tree",
        "nodeData.id AS node",
        "greatest(nodeData.split.featureIndex, 0) AS feature",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "nodeData.leftChild AS low",
        "nodeData.rightChild AS high",
        "nodeData.impurityStats[0] + nodeData.impurityStats[1] AS cover",
        "coalesce(try_divide(nodeData.impurityStats[1], cover), 0D) AS value",
        "nodeData.rawCount AS n_rows",
    )
    nodes = nodes.toArrow().to_pandas().sort_values("node")
    nodes.loc[nodes.n_rows < min_split, ["feature", "threshold", "low", "high"]] = (
        0,
        0.0,
        NO_CHILD,
        NO_CHILD,
    )
    trees = [_build_pruned_tree(tree_nodes) for _, tree_nodes in nodes.groupby("tree")]
    return RandomForest(
        Ensemble(trees, fitted.numFeatures),
        min(nodes.n_rows[nodes.low != NO_CHILD], default=None),
    )


def _build_pruned_tree(nodes: pd.DataFrame) -> Tree:
    """Build a tree from the root and the children of internal nodes, reindexing the node ids."""
    nodes = nodes[nodes.node.isin([0, *nodes.low, *nodes.high])]
    children = {
        side: pd.Index(nodes.node).get_indexer(nodes[side]) for side in ("low", "high")
    }
    return Tree(
        **{
            name: nodes[name].to_numpy()
            for name in ("feature", "threshold", "cover", "value")
        },
        **children,
    )
