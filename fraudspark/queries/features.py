"""Feature engineering, scaling, encoding and imputation queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudspark.functions.balances import (
    NUMERIC_FEATURES,
    drop_leaky_columns,
    with_balance_features,
)
from fraudspark.functions.columns import has_label
from fraudspark.functions.vectors import vector_to_columns
from fraudspark.operators.encoding import CodeBook
from fraudspark.operators.imputation import (
    impute_numeric,
    fill_text,
    fit_means,
    fit_mode,
)
from fraudspark.operators.preprocessing import Preprocessor
from fraudspark.operators.scaling import (
    apply_scalers,
    fit_scalers,
    robust_scaler_params,
    sketch_quartiles,
)
from fraudspark.runtime import (
    new_scratch_path,
    map_concurrently,
    create_local_dataframe,
)
from fraudspark.schema import ID, LABEL, MONEY_COLUMNS
from fraudspark.sources.tables import DataFolder
from fraudspark.sources.versions import VersionedFolder

ENCODED_COLUMNS = ("type", "namedest")


def balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add balance changes and error flags to the history, dropping leaky and identifying columns."""
    features_df = with_balance_features(
        drop_leaky_columns(DataFolder(spark, data_dir).history())
    )
    return features_df.select(
        *(name for name in features_df.columns if name != LABEL), LABEL
    )


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the history's numeric features to mean 0 and standard deviation 1."""
    numeric_df = _select_numeric_features(DataFolder(spark, data_dir).history())
    return apply_scalers(
        numeric_df, fit_scalers(numeric_df, NUMERIC_FEATURES, "standard")
    )


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the history's numeric features using their exact median and interquartile range."""
    numeric_df = _select_numeric_features(DataFolder(spark, data_dir).history())
    return apply_scalers(
        numeric_df, fit_scalers(numeric_df, NUMERIC_FEATURES, "robust")
    )


def scale_robust_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles in one pass, write the robust-scaled history, and return the quartile statistics."""
    numeric_df = _select_numeric_features(DataFolder(spark, data_dir).history())
    sketches = sketch_quartiles(numeric_df, NUMERIC_FEATURES)
    scalers = {
        name: robust_scaler_params(sketch.quartiles, sketch.mean)
        for name, sketch in sketches.items()
    }
    VersionedFolder(spark, new_scratch_path(spark, "scaled")).publish_table(
        apply_scalers(numeric_df, scalers)
    )
    report_rows = [
        (
            name,
            sketch.n_values,
            *(
                [*sketch.quartiles, scalers[name].spread]
                if sketch.n_values
                else [None] * 4
            ),
        )
        for name, sketch in sketches.items()
    ]
    schema = "feature string, n_values bigint, p25 double, median double, p75 double, spread double"
    return create_local_dataframe(spark, report_rows, schema)


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the feed's numeric features using ranges fitted on the history."""
    data = DataFolder(spark, data_dir)
    return apply_scalers(
        _select_numeric_features(data.feed()),
        fit_scalers(
            _select_numeric_features(data.history()), NUMERIC_FEATURES, "minmax"
        ),
    )


def encode_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the feed's transaction types using the vocabulary fitted on the history."""
    data = DataFolder(spark, data_dir)
    indicators_df = CodeBook.fit(data.history(), "type").indicator_rows(data.feed())
    return indicators_df.withColumn("indicator", col("indicator").cast("double"))


def encode_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy-encode the history's transaction types, dropping the redundant first category."""
    history_df = DataFolder(spark, data_dir).history()
    return (
        CodeBook.fit(history_df, "type")
        .indicator_rows(history_df, drop_first=True)
        .drop("slot")
    )


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the history's transaction types and recipients as consecutive integers."""
    history_df = DataFolder(spark, data_dir).history()
    return _encode_columns(history_df, history_df, CodeBook.encode_strictly)


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the feed's types and recipients with codes fitted on the history; unseen values map to -1."""
    data = DataFolder(spark, data_dir)
    return _encode_columns(data.history(), data.feed(), CodeBook.encode)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing amounts and balances in the feed with their historical means."""
    data = DataFolder(spark, data_dir)
    return impute_numeric(
        data.feed().select(ID, *MONEY_COLUMNS), fit_means(data.history(), MONEY_COLUMNS)
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing transaction types in the feed with the most frequent type in the history."""
    data = DataFolder(spark, data_dir)
    return fill_text(
        data.feed().select(ID, "type"), "type", fit_mode(data.history(), "type")
    )


def preprocess_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table by imputing, scaling and encoding the labelled history."""
    labelled_df = DataFolder(spark, data_dir).history().filter(has_label())
    preprocessor = Preprocessor().fit(labelled_df)
    return preprocessor.transform(labelled_df).select(
        ID, *vector_to_columns(preprocessor.feature_names), LABEL
    )


def preprocess_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the feed with a preprocessor fitted on the labelled history."""
    data = DataFolder(spark, data_dir)
    preprocessor = Preprocessor().fit(data.history().filter(has_label()))
    return preprocessor.transform(data.feed()).select(
        ID, *vector_to_columns(preprocessor.feature_names)
    )


def _select_numeric_features(transactions_df: DataFrame) -> DataFrame:
    return with_balance_features(transactions_df).select(ID, *NUMERIC_FEATURES)


def _encode_columns(
    fit_df: DataFrame, df: DataFrame, encode: Callable[[CodeBook, DataFrame], DataFrame]
) -> DataFrame:
    df = df.select(ID, *ENCODED_COLUMNS)
    for codebook in map_concurrently(
        df.sparkSession, lambda column: CodeBook.fit(fit_df, column), ENCODED_COLUMNS
    ).values():
        df = encode(codebook, df)
    return df.drop(*ENCODED_COLUMNS)
