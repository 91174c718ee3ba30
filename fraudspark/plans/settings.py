"""Training job settings and their mapping from a YAML or JSON config file."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import TypeVar

from pyspark.sql import SparkSession

from fraudspark.explain.attributions import EXPLAINER_TYPES
from fraudspark.functions.draws import DEFAULT_SEED
from fraudspark.models.bundle import (
    ISOLATION_FOREST,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
)
from fraudspark.models.isolation_forest import IsolationForestTrainer
from fraudspark.models.logistic import LogisticTrainer
from fraudspark.models.random_forest import RandomForestTrainer
from fraudspark.operators.preprocessing import PreprocessingSettings
from fraudspark.operators.rebalancing import REBALANCING_METHODS
from fraudspark.operators.sampling import DEFAULT_TEST_SIZE, ClassTarget
from fraudspark.operators.selection import QualityFloors
from fraudspark.operators.validation import ValidationRules
from fraudspark.schema import validate_choice, validate_integer
from fraudspark.sources import files

Trainer = RandomForestTrainer | LogisticTrainer | IsolationForestTrainer
Section = TypeVar("Section")

TRAINER_TYPES = {
    RANDOM_FOREST: RandomForestTrainer,
    LOGISTIC_REGRESSION: LogisticTrainer,
    ISOLATION_FOREST: IsolationForestTrainer,
}
# Parameters from other libraries that control how training runs rather than define the model.
IGNORED_PARAMETERS = ("n_jobs", "verbose", "solver", "oob_score", "warm_start")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SplitSettings:
    """Train/test split settings: the test fraction, the random seed and whether to stratify by label."""

    test_size: float = DEFAULT_TEST_SIZE
    random_state: int = DEFAULT_SEED
    stratify: bool = True


@dataclass(frozen=True)
class ImbalanceSettings:
    """Training set rebalancing settings. ``sampling_strategy`` is ``auto``, a class ratio or row counts by label."""

    method: str = "smote"
    sampling_strategy: ClassTarget | str = "auto"
    random_state: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        validate_choice("rebalancing method", self.method, REBALANCING_METHODS)

    @property
    def target(self) -> ClassTarget:
        if isinstance(self.sampling_strategy, Mapping):
            return {
                int(label): count for label, count in self.sampling_strategy.items()
            }
        return (
            1.0 if self.sampling_strategy == "auto" else float(self.sampling_strategy)
        )


@dataclass(frozen=True)
class ShapSettings:
    """SHAP settings for the best model. ``max_samples`` is ignored: all test rows are explained."""

    explainer_type: str = "tree"
    max_samples: int | None = None

    def __post_init__(self) -> None:
        validate_choice("explainer type", self.explainer_type, EXPLAINER_TYPES)
        if self.max_samples is not None:
            logger.warning(
                "Ignoring max_samples %s: every test row is explained", self.max_samples
            )


@dataclass(frozen=True)
class TrainingSettings:
    """Training job settings. Defaults to SMOTE, one unweighted random forest and lenient quality thresholds.

    If ``max_fit_rows`` is set, the classifiers are fitted on a random sample of approximately that many rebalanced
    rows. All other steps, including evaluation, still use all rows.
    """

    validation: ValidationRules = ValidationRules()
    split: SplitSettings = SplitSettings()
    preprocessing: PreprocessingSettings = field(default_factory=PreprocessingSettings)
    imbalance: ImbalanceSettings = ImbalanceSettings()
    models: Mapping[str, Trainer] = field(
        default_factory=lambda: {RANDOM_FOREST: RandomForestTrainer()}
    )
    floors: QualityFloors = QualityFloors(min_roc_auc=0.70)
    shap: ShapSettings = ShapSettings()
    data_path: str | None = None
    max_fit_rows: int | None = None

    def __post_init__(self) -> None:
        if self.max_fit_rows is not None:
            validate_integer("max_fit_rows", self.max_fit_rows)

    @classmethod
    def load(cls, spark: SparkSession, config_path: str | None) -> "TrainingSettings":
        """Load settings from a config file, using the defaults if no path is given or the file is missing."""
        if config_path is None:
            return cls()
        if not files.exists(spark, config_path):
            logger.warning(
                "There is no config file %s; using the built-in settings", config_path
            )
            return cls()
        return cls.from_config(read_config(spark, config_path))

    @classmethod
    def from_config(cls, config: Mapping) -> "TrainingSettings":
        """Build settings from a parsed config. Omitted keys keep their defaults; unknown models are skipped."""
        data, defaults = config.get("data") or {}, cls()
        return cls(
            validation=_apply_overrides(defaults.validation, data.get("validation")),
            split=_apply_overrides(
                defaults.split,
                {name: data[name] for name in vars(defaults.split) if name in data},
            ),
            preprocessing=_apply_overrides(
                defaults.preprocessing, config.get("preprocessing")
            ),
            imbalance=_apply_overrides(defaults.imbalance, config.get("imbalance")),
            models=(
                _build_trainers(config["models"])
                if config.get("models")
                else defaults.models
            ),
            floors=_apply_overrides(defaults.floors, config.get("evaluation")),
            shap=_apply_overrides(
                defaults.shap, (config.get("explainability") or {}).get("shap")
            ),
            data_path=data.get("raw_data_path"),
            max_fit_rows=data.get("max_fit_rows"),
        )


DEFAULT_MODELS = {
    RANDOM_FOREST: RandomForestTrainer(class_weight="balanced"),
    LOGISTIC_REGRESSION: LogisticTrainer(class_weight="balanced"),
    ISOLATION_FOREST: IsolationForestTrainer(contamination=0.05),
}
DEFAULT_SETTINGS = TrainingSettings(models=DEFAULT_MODELS, floors=QualityFloors())


def with_parameters(trainer: Trainer, parameters: Mapping | None) -> Trainer:
    """Return a copy of the trainer with ``parameters`` applied. Raises an error naming any unknown or invalid one."""
    return _apply_overrides(
        trainer,
        {
            name: value
            for name, value in (parameters or {}).items()
            if name not in IGNORED_PARAMETERS
        },
    )


def read_config(spark: SparkSession, path: str) -> Mapping:
    """Parse a YAML or JSON file from any file system accessible to Spark."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"The config file {path} does not exist")
    text = files.read_text(spark, path)
    if path.endswith(".json"):
        return json.loads(text) or {}
    try:
        import yaml
    except ImportError as error:
        raise ValueError(
            f"Reading {path} needs PyYAML; install it or write the config as JSON"
        ) from error
    return yaml.safe_load(text) or {}


def _apply_overrides(defaults: Section, overrides: Mapping | None) -> Section:
    for name in overrides or {}:
        validate_choice("setting", name, vars(defaults))
    return replace(defaults, **overrides or {})


def _build_trainers(model_configs: Mapping[str, Mapping | None]) -> dict[str, Trainer]:
    trainers = {}
    for name, parameters in model_configs.items():
        if name in TRAINER_TYPES:
            trainers[name] = with_parameters(TRAINER_TYPES[name](), parameters)
        else:
            logger.warning("Skipping the unknown model %r", name)
    if not trainers:
        raise ValueError(
            f"The config names no known model; choose from {', '.join(TRAINER_TYPES)}"
        )
    return trainers
