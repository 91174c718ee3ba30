"""Unscaled features for anomaly detection and similarity search, with no fitting or imputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from fraudspark.operators.preprocessing import Feature, build_onehot_features
from fraudspark.schema import INPUTS, MONEY_COLUMNS, TRANSACTION_TYPES

MONEY_FEATURES = tuple(Feature(name, name) for name in MONEY_COLUMNS)
RAW_NUMERIC_FEATURES = (Feature("step", "step"), *MONEY_FEATURES)

# Drop the first one-hot category, since the remaining indicators imply it.
RAW_FEATURES = (
    *RAW_NUMERIC_FEATURES,
    *build_onehot_features("type", TRANSACTION_TYPES[1:]),
)


def with_raw_inputs(
    transactions: DataFrame, features: Sequence[Feature] = RAW_FEATURES
) -> DataFrame:
    """Drop transactions with a missing numeric feature and add the unscaled feature vector as ``inputs``."""
    complete_df = transactions
    for feature in features:
        if feature.kind == "number":
            complete_df = complete_df.filter(feature.value().isNotNull())
    return complete_df.withColumn(
        INPUTS, array(*(feature.value() for feature in features))
    )
