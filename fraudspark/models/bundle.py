"""Save and load a fitted preprocessor and its models as Parquet tables and a manifest.

=====================  =======================================================================
``saved_features``     one row per model input: its position, fill value, center and scale
``saved_weights``      the logistic regression: one row per feature and one for the intercept
``saved_trees``        one row per tree of either forest, with its nodes, root first
``saved_background``   training rows used as the baseline for model-agnostic explanations
``saved_codes``        only with label or ordinal encoding: each text column's values and codes
``manifest.json``      feature names and count, model names, and the outlier cutoff
=====================  =======================================================================
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fraudspark.functions.trees import NO_CHILD, SplitTree
from fraudspark.models.base import FraudModel
from fraudspark.models.ensemble import Ensemble, Tree
from fraudspark.models.isolation_forest import (
    NEUTRAL_SCORE,
    IsolationForest,
    build_isolation_tree,
)
from fraudspark.models.logistic import LogisticModel
from fraudspark.models.random_forest import RandomForest
from fraudspark.operators.encoding import CodeBook
from fraudspark.operators.preprocessing import (
    Feature,
    FittedPreprocessor,
    build_onehot_features,
)
from fraudspark.runtime import map_concurrently, create_local_dataframe
from fraudspark.schema import TRANSACTION_TYPES
from fraudspark.sources import files
from fraudspark.sources.versions import PUBLISHED_MARKER, VersionedFolder

RANDOM_FOREST = "random_forest"
LOGISTIC_REGRESSION = "logistic_regression"
ISOLATION_FOREST = "isolation_forest"
INTERCEPT = "intercept"
MANIFEST = "manifest.json"

_SCHEMAS = {
    "saved_features": (
        "slot int, feature string, source string, kind string, fill_value double, center double, spread double, "
        "categories array<string>, fill_text string"
    ),
    "saved_weights": "term string, weight double",
    "saved_trees": (
        "tree_id bigint, model_name string, nodes array<struct<feature: string, threshold: double, "
        "low_child: int, high_child: int, cover: double, fraud_share: double>>"
    ),
    "saved_background": "sample_id bigint, inputs array<double>",
    "saved_codes": "source string, value string, code bigint",
}


@dataclass(frozen=True, eq=False)
class ModelBundle:
    """Fitted models keyed by type, with the preprocessor and background data for scoring and explanations."""

    preprocessor: FittedPreprocessor
    models: Mapping[str, FraudModel]
    background: np.ndarray

    def save(
        self, spark: SparkSession, folder: str, version_number: int | None = None
    ) -> None:
        """Publish the bundle as the folder's latest version."""
        with VersionedFolder(spark, folder).publishing(version_number) as version:
            self.write(spark, version.path)

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the bundle to a version directory. The caller is responsible for publishing it."""
        names = self.preprocessor.feature_names
        manifest = {
            "feature_names": names,
            "n_features": len(names),
            "models": list(self.models),
            "balance_tolerance": self.preprocessor.balance_tolerance,
            "balance_checked_types": self.preprocessor.balance_checked_types,
        }
        if ISOLATION_FOREST in self.models:
            manifest["outlier_cutoff"] = self.models[ISOLATION_FOREST].cutoff
        files.create_text(spark, f"{path}/{MANIFEST}", json.dumps(manifest, indent=2))

        logistic = self.models.get(LOGISTIC_REGRESSION)
        tables = {
            "saved_features": [
                (slot, *astuple(feature))
                for slot, feature in enumerate(self.preprocessor.features, 1)
            ],
            "saved_weights": (
                [*zip(names, logistic.weights), (INTERCEPT, logistic.intercept)]
                if logistic
                else []
            ),
            "saved_trees": [
                (tree_id, *tree) for tree_id, tree in enumerate(self._trees())
            ],
            "saved_background": enumerate(self.background.tolist()),
        }

        def write_table(name: str) -> None:
            create_local_dataframe(spark, tables[name], _SCHEMAS[name]).write.parquet(
                f"{path}/{name}.parquet"
            )

        map_concurrently(spark, write_table, tables)
        if codebooks := self.preprocessor.code_books.values():
            codes = reduce(
                DataFrame.union,
                (
                    codebook.codes.select(lit(codebook.column), "*")
                    for codebook in codebooks
                ),
            )
            codes.toDF("source", "value", "code").write.parquet(
                f"{path}/saved_codes.parquet"
            )

    def _trees(self) -> Iterator[tuple[str, list[tuple]]]:
        names = self.preprocessor.feature_names
        for model_name in (RANDOM_FOREST, ISOLATION_FOREST):
            for tree in (
                self.models[model_name].ensemble.trees
                if model_name in self.models
                else ()
            ):
                nodes = []
                for feature, threshold, low, high, cover, value in zip(
                    *(field.tolist() for field in astuple(tree))
                ):
                    split = (
                        (None,) * 4
                        if low == NO_CHILD
                        else (names[feature], threshold, low, high)
                    )
                    nodes.append(
                        (*split, cover, value if model_name == RANDOM_FOREST else None)
                    )
                yield model_name, nodes


class SavedModelBundle:
    """Lazily loads the components of a saved bundle.

    ``folder`` either contains published versions, of which the latest is used, or holds the tables directly. In
    the second case the manifest and feature definition columns are optional: without them, the standard features
    are inferred from their names.
    """

    def __init__(self, spark: SparkSession, folder: str):
        latest = VersionedFolder(spark, folder).latest()
        self._spark = spark
        self._path = latest.path if latest else folder
        has_manifest = self._has(MANIFEST)
        if not self._has(
            PUBLISHED_MARKER if has_manifest else "saved_features.parquet"
        ):
            raise FileNotFoundError(f"There are no completely saved models in {folder}")
        self._manifest = (
            json.loads(files.read_text(spark, f"{self._path}/{MANIFEST}"))
            if has_manifest
            else {}
        )
        self._models: dict[str, FraudModel] = {}

    @cached_property
    def preprocessor(self) -> FittedPreprocessor:
        onehot_features = {
            feature.name: feature
            for feature in build_onehot_features("type", TRANSACTION_TYPES)
        }
        features = []
        for row in sorted(self._table("saved_features").collect()):
            if row.kind:
                categories = tuple(row.categories)
                feature = Feature(
                    row.feature,
                    row.source,
                    row.kind,
                    categories=categories,
                    fill_text=row.fill_text,
                )
            else:
                feature = onehot_features.get(
                    row.feature, Feature(row.feature, row.feature)
                )
            features.append(
                replace(
                    feature,
                    fill_value=row.fill_value,
                    center=row.center,
                    spread=row.spread,
                )
            )
        codebooks = [
            self._code_book(feature.source)
            for feature in features
            if feature.kind in ("label", "ordinal")
        ]
        tolerance = self._manifest.get("balance_tolerance", 0.0)
        return FittedPreprocessor(
            features, tolerance, self._manifest.get("balance_checked_types"), codebooks
        )

    @property
    def feature_names(self) -> list[str]:
        return self.preprocessor.feature_names

    def background(self) -> np.ndarray:
        """Return the background samples as a matrix of model inputs."""
        return np.array(
            [row.inputs for row in sorted(self._table("saved_background").collect())]
        )

    def model(self, name: str) -> FraudModel:
        """Return the named model, loading it on first use. Raises ``LookupError`` if it was not saved."""
        if name not in self._models:
            self._models[name] = self._load(name)
        return self._models[name]

    def scored(self, transactions: DataFrame, name: str = RANDOM_FOREST) -> DataFrame:
        """Add ``inputs`` and the named model's ``score`` and ``prediction``. Also supports streaming DataFrames."""
        return self.model(name).transform(self.preprocessor.transform(transactions))

    def _load(self, name: str) -> FraudModel:
        if name == LOGISTIC_REGRESSION and self._has("saved_weights.parquet"):
            if weights := dict(self._table("saved_weights").collect()):
                return LogisticModel(
                    tuple(weights[feature] for feature in self.feature_names),
                    weights[INTERCEPT],
                )
        if name in (RANDOM_FOREST, ISOLATION_FOREST) and self._has(
            "saved_trees.parquet"
        ):
            trees_df = self._spark.read.parquet(
                f"{self._path}/saved_trees.parquet"
            ).filter(col("model_name") == name)
            node_lists = trees_df.toArrow().sort_by("tree_id")["nodes"]
            if trees := [
                _tree_from_nodes(nodes.values, name, self.feature_names)
                for nodes in node_lists
            ]:
                ensemble = Ensemble(trees, len(self.feature_names))
                return (
                    RandomForest(ensemble)
                    if name == RANDOM_FOREST
                    else IsolationForest(ensemble, self._cutoff())
                )
        raise LookupError(f"No model named {name!r} is saved in {self._path}")

    def _code_book(self, column: str) -> CodeBook:
        codes = self._table("saved_codes").filter(col("source") == column)
        return CodeBook(column, codes.drop("source").toDF("_value", "_code"))

    def _cutoff(self) -> float | None:
        return self._manifest.get("outlier_cutoff", NEUTRAL_SCORE)

    def _has(self, name: str) -> bool:
        return files.exists(self._spark, f"{self._path}/{name}")

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.schema(_SCHEMAS[name]).parquet(
            f"{self._path}/{name}.parquet"
        )


def _tree_from_nodes(
    nodes: pa.StructArray, model_name: str, feature_names: Sequence[str]
) -> Tree:
    def read_field(field: str, fill_value: int = 0) -> np.ndarray:
        return pc.struct_field(nodes, field).fill_null(fill_value).to_numpy()

    features = (
        pc.index_in(pc.struct_field(nodes, "feature"), pa.array(feature_names))
        .fill_null(0)
        .to_numpy()
    )
    splits = SplitTree(
        features,
        read_field("threshold"),
        read_field("low_child", NO_CHILD),
        read_field("high_child", NO_CHILD),
    )
    if model_name == ISOLATION_FOREST:
        return build_isolation_tree(splits, read_field("cover"))
    return Tree(
        **vars(splits), cover=read_field("cover"), value=read_field("fraud_share")
    )
