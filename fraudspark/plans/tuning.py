"""Hyperparameter tuning job: cross-validate candidates of any model type, then refit and save the best."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from fraudspark.functions.balances import drop_leaky_columns
from fraudspark.models.base import FraudModel
from fraudspark.models.bundle import (
    ISOLATION_FOREST,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
)
from fraudspark.models.examples import Examples
from fraudspark.operators.preprocessing import PreprocessingSettings
from fraudspark.operators.sampling import with_folds
from fraudspark.operators.selection import best_of
from fraudspark.plans.settings import (
    DEFAULT_MODELS,
    Trainer,
    TrainingSettings,
    with_parameters,
)
from fraudspark.plans.steps import MODELS_FOLDER, TrainingTable, log_run
from fraudspark.runtime import materialize, map_concurrently, create_local_dataframe
from fraudspark.schema import (
    ID,
    LABEL,
    SPLIT,
    TEST,
    TRAIN,
    validate_choice,
    validate_required_columns,
    validate_integer,
)

TUNING_FOLDER = "tuning"
DEFAULT_N_FOLDS = 3
MAX_CONCURRENT_FOLDS = 3
DEFAULT_CANDIDATES = {
    "forest": {"model": RANDOM_FOREST},
    "forest_small": {
        "model": RANDOM_FOREST,
        "max_depth": 6,
        "min_samples_split": 50,
        "n_jobs": -1,
    },
    "logistic": {"model": LOGISTIC_REGRESSION},
    "logistic_l1": {"model": LOGISTIC_REGRESSION, "C": 0.01, "penalty": "l1"},
    "isolation": {"model": ISOLATION_FOREST, "max_samples": 0.01},
}

_RESULT_SCHEMA = (
    "candidate string, fold int, n_rows bigint, n_fraud bigint, roc_auc double, pr_auc double, objective double, "
    "smallest_split bigint"
)

logger = logging.getLogger(__name__)


class Candidate(NamedTuple):
    """A model type and a trainer configured with its hyperparameters."""

    kind: str
    trainer: Trainer


@dataclass(frozen=True)
class TuningSettings:
    """Tuning job settings. ``candidates`` is keyed by name; ties are broken in favour of the earlier entry."""

    candidates: Mapping[str, Candidate]
    folds: int = DEFAULT_N_FOLDS
    preprocessing: PreprocessingSettings = field(default_factory=PreprocessingSettings)

    def __post_init__(self) -> None:
        validate_integer("folds", self.folds, 2)

    @classmethod
    def from_config(cls, config: Mapping) -> "TuningSettings":
        """Parse the ``tuning`` and ``preprocessing`` sections. Candidate parameters override the model's defaults."""
        tuning_config = config.get("tuning") or {}
        candidates = {}
        for name in tuning_config:
            validate_choice("setting", name, ["folds", "candidates"])
        for name, candidate_config in (
            tuning_config.get("candidates") or DEFAULT_CANDIDATES
        ).items():
            parameters = dict(candidate_config or {})
            model_type = parameters.pop("model", name)
            validate_choice("model", model_type, DEFAULT_MODELS)
            candidates[name] = Candidate(
                model_type, with_parameters(DEFAULT_MODELS[model_type], parameters)
            )
        return cls(
            candidates,
            tuning_config.get("folds", DEFAULT_N_FOLDS),
            TrainingSettings.from_config(config).preprocessing,
        )


class _FoldResult(NamedTuple):
    candidate: str
    fold: int
    n_rows: int
    n_fraud: int
    roc_auc: float | None
    pr_auc: float
    objective: float | None
    smallest_split: int | None


def tune(
    transactions: DataFrame, output_dir: str, settings: TuningSettings
) -> DataFrame:
    """Cross-validate and return one row per candidate and fold, with ``is_best`` marking the highest mean ROC-AUC.

    For each fold, the preprocessor and candidates are fitted on the remaining folds without resampling. Logistic
    regression also reports its ``objective``, and random forest its ``smallest_split``. Artifacts are written to
    ``output_dir/tuning``, separate from training runs: ``tracking`` holds one run per fold, and ``models`` holds the
    best candidate refitted on all labelled rows.
    """
    validate_required_columns(transactions, [ID, LABEL])
    spark = transactions.sparkSession
    tuning_dir = f"{output_dir}/{TUNING_FOLDER}"
    folds_df = materialize(with_folds(drop_leaky_columns(transactions), settings.folds))
    trainers, results = {
        name: candidate.trainer for name, candidate in settings.candidates.items()
    }, []
    for batch in batched(range(1, settings.folds + 1), MAX_CONCURRENT_FOLDS):
        for fold, (metrics, rows) in map_concurrently(
            spark, partial(_evaluate_fold, folds_df, settings), batch
        ).items():
            log_run(tuning_dir, fold, trainers, metrics)
            results += rows

    def mean_roc_auc(name: str) -> float:
        return fmean(
            [
                row.roc_auc
                for row in results
                if row.candidate == name and row.roc_auc is not None
            ]
            or [0]
        )

    best_name = best_of({name: mean_roc_auc(name) for name in settings.candidates})
    model_type, trainer = settings.candidates[best_name]
    bundle = TrainingTable.without_split(transactions, settings.preprocessing).fit(
        {model_type: trainer}
    )
    bundle.save(spark, f"{tuning_dir}/{MODELS_FOLDER}")
    logger.info(
        "Saved the best candidate, %s, as %s in %s/%s",
        best_name,
        model_type,
        tuning_dir,
        MODELS_FOLDER,
    )
    return create_local_dataframe(spark, results, _RESULT_SCHEMA).withColumn(
        "is_best", col("candidate") == best_name
    )


def _evaluate_fold(
    dealt: DataFrame, settings: TuningSettings, fold: int
) -> tuple[DataFrame, list[_FoldResult]]:
    """Evaluate all candidates on one held-out fold and return their full metrics and report rows."""
    split_df = dealt.withColumn(
        SPLIT, when(col("fold") == fold, TEST).otherwise(TRAIN)
    ).drop("fold")
    table = TrainingTable.view_of(split_df, settings.preprocessing)
    examples = Examples.of(table.train)

    def fit_candidate(name: str) -> tuple[FraudModel, float | None, int | None]:
        model_type, trainer = settings.candidates[name]
        if model_type == LOGISTIC_REGRESSION:
            return *trainer.minimize(examples), None
        if model_type == RANDOM_FOREST:
            forest = trainer.fit(examples)
            return forest, None, forest.smallest_split
        return trainer.fit(table.train), None, None

    fit_results = map_concurrently(
        dealt.sparkSession, fit_candidate, settings.candidates
    )
    metrics = materialize(
        table.measure({name: model for name, (model, *_) in fit_results.items()})
    )
    metric_rows = metrics.select(
        "model_name", "n_rows", "n_fraud", "roc_auc", "pr_auc"
    ).collect()
    return metrics, [
        _FoldResult(name, fold, *values, *fit_results[name][1:])
        for name, *values in metric_rows
    ]
