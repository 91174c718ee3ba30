"""Shared job steps for preparing a training table, fitting models and evaluating them."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from fraudspark.functions.columns import has_label, is_fraud, is_normal
from fraudspark.functions.draws import DEFAULT_SEED, random_bits
from fraudspark.models.base import FraudModel
from fraudspark.models.bundle import ModelBundle
from fraudspark.models.examples import Examples
from fraudspark.models.isolation_forest import IsolationForest, IsolationForestTrainer
from fraudspark.models.logistic import LogisticModel, LogisticTrainer
from fraudspark.operators.metrics import evaluate
from fraudspark.operators.preprocessing import (
    FittedPreprocessor,
    PreprocessingSettings,
    Preprocessor,
)
from fraudspark.operators.sampling import (
    filter_test_rows,
    filter_train_rows,
    with_split,
)
from fraudspark.plans.settings import SplitSettings, Trainer
from fraudspark.runtime import (
    materialize_and_observe,
    map_concurrently,
    create_local_dataframe,
)
from fraudspark.schema import ID, INPUTS, LABEL, SCORE, SPLIT, TEST, TRAIN
from fraudspark.sources.tracking import TrackingTable

BACKGROUND_ROWS = 50
MODELS_FOLDER = "models"
TRACKING_FOLDER = "tracking"


def split_labelled(
    transactions: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Return the labelled transactions with a train/test ``split`` column."""
    return with_split(
        transactions, settings.test_size, settings.random_state, settings.stratify
    )


@dataclass(frozen=True)
class TrainingTable:
    """``(txn_id, isfraud, split, inputs)`` rows and the preprocessor fitted on their training split.

    ``side_sizes`` (rows per split) and ``train_classes`` (training rows per class) are only set if the counts were
    collected during materialization.
    """

    preprocessor: FittedPreprocessor
    rows: DataFrame
    side_sizes: Mapping[str, int] | None = None
    train_classes: tuple[int, int] | None = None

    @classmethod
    def from_split(
        cls, split_df: DataFrame, settings: PreprocessingSettings | None = None
    ) -> "TrainingTable":
        """Build a table from labelled transactions with a ``split``, fitting the preprocessor on training rows only."""
        return cls.prepared_by(
            Preprocessor(settings).fit(filter_train_rows(split_df)), split_df
        )

    @classmethod
    def view_of(
        cls, materialized_df: DataFrame, settings: PreprocessingSettings | None = None
    ) -> "TrainingTable":
        """Like :meth:`from_split`, but compute inputs lazily to avoid copying a materialized table for each variant."""
        preprocessor = Preprocessor(settings).fit(filter_train_rows(materialized_df))
        return cls(
            preprocessor,
            preprocessor.transform(materialized_df).select(ID, LABEL, SPLIT, INPUTS),
        )

    @classmethod
    def prepared_by(
        cls, preprocessor: FittedPreprocessor, split_df: DataFrame
    ) -> "TrainingTable":
        """Apply a fitted preprocessor to labelled transactions with a ``split`` and materialize the result."""
        is_train = col(SPLIT) == TRAIN
        is_test = col(SPLIT) == TEST
        count_exprs = map(
            count_if, (is_train, is_test, is_train & is_normal(), is_train & is_fraud())
        )
        features_df = preprocessor.transform(split_df).select(ID, LABEL, SPLIT, INPUTS)
        features_df, (n_train, n_test, *train_class_counts) = materialize_and_observe(
            features_df, *count_exprs
        )
        return cls(
            preprocessor,
            features_df,
            {TRAIN: n_train, TEST: n_test},
            tuple(train_class_counts),
        )

    @classmethod
    def without_split(
        cls, transactions: DataFrame, settings: PreprocessingSettings | None = None
    ) -> "TrainingTable":
        """Build a table that uses all labelled transactions for training."""
        return cls.from_split(
            transactions.filter(has_label()).withColumn(SPLIT, lit(TRAIN)), settings
        )

    @property
    def train(self) -> DataFrame:
        return filter_train_rows(self.rows)

    @property
    def test(self) -> DataFrame:
        return filter_test_rows(self.rows)

    def size_columns(self) -> dict[str, Column]:
        """Return the split row counts as the literal columns ``n_train`` and ``n_test``."""
        counts = self.side_sizes or dict(self.rows.groupBy(SPLIT).count().collect())
        return {
            f"n_{split}": lit(counts.get(split, 0)).cast("bigint")
            for split in (TRAIN, TEST)
        }

    def examples(self) -> Examples:
        """Return the training rows as :class:`Examples` for fitting classifiers."""
        if self.train_classes is None:
            return Examples.of(self.train)
        return Examples.as_counted(
            self.train, len(self.preprocessor.features), self.train_classes
        )

    def fit(
        self,
        trainers: Mapping[str, Trainer],
        examples: Examples | None = None,
        warm_start: LogisticModel | None = None,
    ) -> ModelBundle:
        """Fit the models concurrently: Isolation Forest on the training rows, classifiers on ``examples`` if given.

        Logistic regression is initialized from the ``warm_start`` model, if given.
        """
        if not all(
            isinstance(trainer, IsolationForestTrainer) for trainer in trainers.values()
        ):
            examples = examples or self.examples()

        def fit_model(name: str) -> FraudModel:
            match trainers[name]:
                case IsolationForestTrainer() as isolation_trainer:
                    return isolation_trainer.fit(self.train)
                case LogisticTrainer() as logistic_trainer:
                    return logistic_trainer.fit(examples, warm_start)
                case classifier_trainer:
                    return classifier_trainer.fit(examples)

        models = map_concurrently(self.rows.sparkSession, fit_model, trainers)
        background = self.train.orderBy(
            random_bits(DEFAULT_SEED, "background", ID)
        ).take(BACKGROUND_ROWS)
        return ModelBundle(
            self.preprocessor, models, np.array([row[INPUTS] for row in background])
        )

    def measure(self, models: Mapping[str, FraudModel]) -> DataFrame:
        """Compute test metrics per ``model_name``. Isolation Forest is evaluated on its binary predictions."""

        def get_evaluation_score(model: FraudModel) -> Column:
            is_detector = isinstance(model, IsolationForest)
            return (
                model.prediction(model.score()).cast("double")
                if is_detector
                else model.score()
            )

        scores = {name: get_evaluation_score(model) for name, model in models.items()}
        return evaluate(stack_scores(self.test, "model_name", scores), ["model_name"])


def stack_scores(
    df: DataFrame, name_column: str, scores: Mapping[str, Column]
) -> DataFrame:
    """Unpivot multiple score expressions into ``(txn_id, isfraud, <name_column>, score)`` rows in a single pass."""
    named_scores = (
        struct(lit(name).alias(name_column), score.alias(SCORE))
        for name, score in scores.items()
    )
    return df.select(ID, LABEL, array(*named_scores).alias("scores")).select(
        ID, LABEL, inline("scores")
    )


def log_run(
    output_dir: str,
    run_id: int,
    trainers: Mapping[str, Trainer | None],
    metrics: DataFrame,
) -> None:
    """Log each model's parameters, if known, and its metrics to the tracking table under ``output_dir``."""
    spark = metrics.sparkSession
    model_rows = [
        (run_id, name, trainer and json.dumps(asdict(trainer)))
        for name, trainer in trainers.items()
    ]
    TrackingTable(spark, f"{output_dir}/{TRACKING_FOLDER}").log(
        create_local_dataframe(
            spark, model_rows, "run_id bigint, model_name string, params string"
        ),
        metrics.withColumn("run_id", lit(run_id).cast("bigint")),
    )
