"""Inference jobs that apply saved models to new, unlabelled transactions without refitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, get

from fraudspark.explain.attributions import Attributions, has_trees
from fraudspark.explain.permutation import permutation_importance
from fraudspark.explain.surrogates import QuartileBins, explain_locally
from fraudspark.functions.columns import named
from fraudspark.models.base import SCORE_DECIMALS
from fraudspark.models.bundle import RANDOM_FOREST, SavedModelBundle
from fraudspark.operators.labels import deduplicate_feed
from fraudspark.runtime import materialize
from fraudspark.schema import ID, INPUTS, LABEL, SCORE, validate_required_columns
from fraudspark.sources.versions import VersionedFolder


def predict(
    feed: DataFrame,
    bundle: SavedModelBundle,
    output_path: str,
    model_name: str = RANDOM_FOREST,
    keep: Sequence[str] = (ID,),
) -> DataFrame:
    """Score the deduplicated feed, then publish and return the ``keep`` columns, ``score`` and ``prediction``."""
    scored = bundle.scored(_validate_and_deduplicate(feed, bundle), model_name)
    columns = map(named, dict.fromkeys([*keep, SCORE, "prediction"]))
    return VersionedFolder(feed.sparkSession, output_path).publish_table(
        scored.select(*columns)
    )


def rank_features(
    feed: DataFrame,
    bundle: SavedModelBundle,
    output_path: str,
    model_name: str = RANDOM_FOREST,
) -> DataFrame:
    """Publish and return all features ranked by mean absolute Shapley value over the feed."""
    preprocessed = bundle.preprocessor.transform(
        _validate_and_deduplicate(feed, bundle)
    ).select(ID, INPUTS)
    return VersionedFolder(feed.sparkSession, output_path).publish_table(
        explain(preprocessed, bundle, model_name).importance()
    )


def explain(
    preprocessed: DataFrame, bundle: SavedModelBundle, model_name: str = RANDOM_FOREST
) -> Attributions:
    """Compute a saved model's Shapley values for rows with an ``inputs`` column."""
    model = bundle.model(model_name)
    return Attributions.of(
        preprocessed,
        model,
        bundle.feature_names,
        None if has_trees(model) else bundle.background(),
    )


def get_alarm_rows(
    transactions: DataFrame, bundle: SavedModelBundle, model_name: str = RANDOM_FOREST
) -> DataFrame:
    """Return the transactions a saved model flags as fraudulent or anomalous, with their ``inputs`` and ``score``."""
    return bundle.scored(transactions, model_name).filter("prediction = 1")


def explain_alarms(
    transactions: DataFrame,
    bundle: SavedModelBundle,
    model_name: str = RANDOM_FOREST,
    n_reasons: int = 3,
) -> DataFrame:
    """For each classifier alarm, return the features that increased the score most, with their unscaled values."""
    alarms = bundle.preprocessor.with_feature_values(
        get_alarm_rows(transactions, bundle, model_name), "values"
    )
    top_features = explain(
        alarms.select(ID, INPUTS, SCORE, "values"), bundle, model_name
    ).strongest(n_reasons)
    return top_features.select(
        ID,
        "place",
        "feature",
        get("values", "slot").alias("feature_value"),
        "shap_value",
        SCORE,
    )


def explain_with_local_surrogate(
    transactions: DataFrame,
    history: DataFrame,
    bundle: SavedModelBundle,
    model_name: str = RANDOM_FOREST,
) -> DataFrame:
    """Use a local surrogate to find the ten human-readable conditions that most affect each transaction's score.

    Each ``condition`` bounds a model input by its historical quartiles. ``lower_value``, ``upper_value`` and the
    transaction's ``feature_value`` are in the feature's original units.
    """
    features = bundle.preprocessor.features
    predict_fn = bundle.model(model_name).predict
    bins = QuartileBins.fit(bundle.preprocessor.transform(history), len(features))
    scored = bundle.preprocessor.with_feature_values(
        bundle.scored(_validate_and_deduplicate(transactions, bundle), model_name),
        "values",
    )
    top_features = explain_locally(
        scored.select(ID, INPUTS, SCORE, "values"),
        predict_fn,
        bins,
        bundle.feature_names,
    )
    feature_value = get("values", "slot").alias("feature_value")
    return top_features.join(
        broadcast(bins.conditions(features)), ["feature", "bin"]
    ).select(
        ID,
        "place",
        "feature",
        "condition",
        "lower_value",
        "upper_value",
        feature_value,
        "weight",
        SCORE,
    )


def compute_holdout_importance(
    holdout: DataFrame,
    bundle: SavedModelBundle,
    model_name: str = RANDOM_FOREST,
    scoring: str = "average_precision",
) -> DataFrame:
    """Rank features by permutation importance on labelled holdout rows."""
    model = bundle.model(model_name)
    rows = materialize(bundle.preprocessor.transform(holdout).select(ID, LABEL, INPUTS))
    return permutation_importance(
        rows,
        lambda inputs: model.predict(inputs).round(SCORE_DECIMALS),
        bundle.feature_names,
        scoring,
    )


def _validate_and_deduplicate(feed: DataFrame, bundle: SavedModelBundle) -> DataFrame:
    validate_required_columns(feed, [ID, *bundle.preprocessor.source_columns])
    return deduplicate_feed(feed)
