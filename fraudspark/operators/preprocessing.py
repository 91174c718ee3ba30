"""Transaction preprocessing: feature derivation, imputation, scaling and categorical encoding.

Fitting produces a short list of features whose parameters are inlined as literals, so the transform is a single
projection that supports both batch and streaming DataFrames. Only category codes require lookup tables.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby, product

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, concat, equal_null, lit, when
from pyspark.sql.types import NumericType, StringType

from fraudspark.functions.balances import (
    BALANCE_SOURCE_COLUMNS,
    DERIVED_FEATURES,
    drop_leaky_columns,
    override_checked_types,
    with_balance_features,
)
from fraudspark.functions.columns import constant_array, finite_or_null, named
from fraudspark.operators.encoding import (
    UNSEEN_CODE,
    CodeBook,
    fit_categories,
    unseen_category_error,
)
from fraudspark.operators.imputation import fit_mode
from fraudspark.operators.scaling import SCALING_METHODS, ScalerParams, fit_scalers
from fraudspark.schema import (
    ID,
    INPUTS,
    LABEL,
    SPLIT,
    TRANSACTION_TYPES,
    validate_choice,
    validate_required_columns,
)

ENCODING_METHODS = ("onehot", "label", "ordinal")
# Columns with more one-hot indicators than this are encoded in a loop to limit the size of the generated code.
MAX_UNROLLED_INDICATORS = 64


@dataclass(frozen=True)
class PreprocessingSettings:
    """Configuration for feature preprocessing.

    ``known_categories`` fixes a column's one-hot categories, so that misspelt values do not become features.
    All other vocabularies, including those for label and ordinal encoding, are learned from the training data.
    ``balance_checked_types`` overrides the types whose ``orig`` or ``dest`` balance must change by the amount.
    """

    scaling_method: str = "robust"
    encoding_method: str = "onehot"
    numerical_imputation: str = "mean"
    categorical_imputation: str = "none"
    create_balance_features: bool = True
    balance_tolerance: float = 0.0
    known_categories: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {"type": TRANSACTION_TYPES}
    )
    balance_checked_types: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        validate_choice("scaling method", self.scaling_method, SCALING_METHODS)
        validate_choice("encoding method", self.encoding_method, ENCODING_METHODS)
        validate_choice("numerical imputation", self.numerical_imputation, ["mean"])
        validate_choice(
            "categorical imputation",
            self.categorical_imputation,
            ["none", "most_frequent"],
        )
        override_checked_types(self.balance_checked_types)


@dataclass(frozen=True)
class Feature:
    """Definition of one model input computed from the ``source`` column.

    ``kind`` is ``number``, ``empty`` (a numeric column with no values at fit time) or an encoding method.
    A ``onehot`` feature is an indicator for one category; other encodings look up a code in a :class:`CodeBook`.
    """

    name: str
    source: str
    kind: str = "number"
    fill_value: float = 0.0
    center: float = 0.0
    spread: float = 1.0
    categories: tuple[str, ...] = ()
    fill_text: str | None = None

    @property
    def code_column(self) -> str:
        """Name of the temporary column that holds the category code."""
        return f"_code_of_{self.name}"

    def text(self) -> Column:
        """Return the categorical source column, with nulls replaced by ``fill_text`` if it is set."""
        return (
            named(self.source)
            if self.fill_text is None
            else coalesce(named(self.source), lit(self.fill_text))
        )

    def value(self) -> Column:
        """Return the feature before numeric imputation and scaling. Missing numeric values are null."""
        if self.kind not in ENCODING_METHODS:
            return finite_or_null(self.source)
        category = self.text()
        if self.kind == "onehot":
            return equal_null(category, lit(self.categories[0])).cast("double")
        unseen_fallback = (
            unseen_category_error(self.source, category)
            if self.kind == "label"
            else lit(UNSEEN_CODE)
        )
        code = coalesce(named(self.code_column), unseen_fallback)
        return when(category.isNull(), UNSEEN_CODE).otherwise(code).cast("double")

    def model_input(self) -> Column:
        """Return the imputed and scaled feature, which is never null."""
        if self.kind == "empty":
            return lit(0.0)
        imputed = (
            coalesce(self.value(), lit(self.fill_value))
            if self.kind == "number"
            else self.value()
        )
        return (
            imputed
            if (self.center, self.spread) == (0, 1)
            else (imputed - self.center) / self.spread
        )


class FittedPreprocessor(Model):
    """Adds the ``inputs`` vector to transactions. The features and their order are fixed at fit time."""

    def __init__(
        self,
        features: Sequence[Feature],
        balance_tolerance: float = 0.0,
        balance_checked_types: Mapping[str, Sequence[str]] | None = None,
        code_books: Sequence[CodeBook] = (),
    ):
        super().__init__()
        self.features = tuple(features)
        self.balance_tolerance = balance_tolerance
        self.balance_checked_types = dict(balance_checked_types or {})
        self.code_books = {code_book.column: code_book for code_book in code_books}

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def source_columns(self) -> list[str]:
        """Input columns required to compute the features."""
        direct_sources = [
            feature.source
            for feature in self.features
            if feature.source not in DERIVED_FEATURES
        ]
        return list(
            dict.fromkeys(
                [
                    *direct_sources,
                    *(BALANCE_SOURCE_COLUMNS if self._derives_balances else ()),
                ]
            )
        )

    def with_feature_values(
        self, transactions: DataFrame, output_column: str
    ) -> DataFrame:
        """Add a vector of the feature values before numeric imputation and scaling."""
        return self._with_vector(transactions, output_column, Feature.value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._with_vector(dataset, INPUTS, Feature.model_input)

    @property
    def _derives_balances(self) -> bool:
        return any(feature.source in DERIVED_FEATURES for feature in self.features)

    def _with_vector(
        self,
        transactions: DataFrame,
        output_column: str,
        to_column: Callable[[Feature], Column],
    ) -> DataFrame:
        validate_required_columns(transactions, self.source_columns)
        passthrough_columns = [
            named(column) for column in transactions.columns if column != output_column
        ]
        if self._derives_balances:
            balance_sides = override_checked_types(self.balance_checked_types)
            transactions = with_balance_features(
                transactions, self.balance_tolerance, balance_sides
            )
        for feature in self.features:
            if code_book := self.code_books.get(feature.source):
                transactions = code_book.with_codes(
                    transactions, feature.text(), feature.code_column
                )
        return transactions.select(
            *passthrough_columns,
            _assemble_vector(self.features, to_column).alias(output_column),
        )


class Preprocessor(Estimator):
    """Learns a :class:`FittedPreprocessor` from training data; usable as a ``pyspark.ml`` pipeline stage."""

    def __init__(self, settings: PreprocessingSettings | None = None):
        super().__init__()
        self.settings = settings or PreprocessingSettings()

    def transform(self, dataset: DataFrame) -> DataFrame:
        """Always raise ``ValueError``; use the model returned by ``fit`` to transform data."""
        raise ValueError(
            "The preprocessor is not fitted; call fit() and transform with its result"
        )

    def fit_variants(
        self,
        dataset: DataFrame,
        scaling_methods: Sequence[str],
        encoding_methods: Sequence[str],
    ) -> dict[tuple[str, str], FittedPreprocessor]:
        """Fit a preprocessor for each combination of scaling and encoding method, fitting each method only once."""
        settings = self.settings
        for scaling in scaling_methods:
            validate_choice("scaling method", scaling, SCALING_METHODS)
        for encoding in encoding_methods:
            validate_choice("encoding method", encoding, ENCODING_METHODS)
        train_df = drop_leaky_columns(dataset)
        if settings.create_balance_features:
            balance_sides = override_checked_types(settings.balance_checked_types)
            train_df = with_balance_features(
                train_df, settings.balance_tolerance, balance_sides
            )
        numeric_columns, categorical_columns = infer_feature_columns(train_df)

        numeric_features = {}
        categorical_features = {}
        code_books = {}
        for scaling in scaling_methods:
            numeric_features[scaling] = [
                _build_numeric_feature(*fitted)
                for fitted in fit_scalers(train_df, numeric_columns, scaling).items()
            ]
        for encoding in encoding_methods:
            categorical_features[encoding] = [
                feature
                for column in categorical_columns
                for feature in self._text_features(train_df, column, encoding)
            ]
            code_books[encoding] = [
                CodeBook.fit(train_df, column)
                for column in categorical_columns
                if encoding != "onehot"
            ]
        balance_args = settings.balance_tolerance, settings.balance_checked_types
        return {
            (scaling, encoding): FittedPreprocessor(
                numeric_features[scaling] + categorical_features[encoding],
                *balance_args,
                code_books[encoding],
            )
            for scaling, encoding in product(scaling_methods, encoding_methods)
        }

    def _fit(self, dataset: DataFrame) -> FittedPreprocessor:
        scaling = self.settings.scaling_method
        encoding = self.settings.encoding_method
        return self.fit_variants(dataset, [scaling], [encoding])[scaling, encoding]

    def _text_features(self, df: DataFrame, column: str, method: str) -> list[Feature]:
        mode = (
            fit_mode(df, column)
            if self.settings.categorical_imputation == "most_frequent"
            else None
        )
        if method == "onehot":
            categories = self.settings.known_categories.get(column) or fit_categories(
                df, column
            )
            return build_onehot_features(column, categories, mode)
        return [Feature(column, column, method, fill_text=mode)]


def infer_feature_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    """Infer the numeric and categorical columns from the schema, excluding the id, label and split columns."""
    fields = [
        column for column in df.schema if column.name.lower() not in (ID, LABEL, SPLIT)
    ]
    return (
        [column.name for column in fields if isinstance(column.dataType, NumericType)],
        [column.name for column in fields if isinstance(column.dataType, StringType)],
    )


def build_onehot_features(
    column: str, categories: Sequence[str], fill_text: str | None = None
) -> list[Feature]:
    """Build one indicator feature per category, named like ``type_cash_in``, with index suffixes if names collide."""
    names = [
        f"{column}_{category}".lower().replace("-", "_") for category in categories
    ]
    if len(set(names)) < len(names):
        names = [f"{name}_{index}" for index, name in enumerate(names)]
    return [
        Feature(name, column, "onehot", categories=(category,), fill_text=fill_text)
        for name, category in zip(names, categories)
    ]


def _assemble_vector(
    features: Sequence[Feature], to_column: Callable[[Feature], Column]
) -> Column:
    arrays, unrolled = [], []
    for _, source_features in groupby(features, lambda feature: feature.source):
        source_features = list(source_features)
        if len(source_features) <= MAX_UNROLLED_INDICATORS:
            unrolled += map(to_column, source_features)
        else:
            arrays += [array(*unrolled), _onehot_array(source_features)]
            unrolled = []
    return concat(*arrays, array(*unrolled)) if arrays else array(*unrolled)


def _onehot_array(source_features: Sequence[Feature]) -> Column:
    categories = constant_array(
        [feature.categories[0] for feature in source_features], "string"
    )
    return F.transform(
        categories,
        lambda category: equal_null(source_features[0].text(), category).cast("double"),
    )


def _build_numeric_feature(name: str, scaler_params: ScalerParams | None) -> Feature:
    if scaler_params is None:
        return Feature(name, name, "empty")
    return Feature(
        name,
        name,
        "number",
        scaler_params.mean,
        scaler_params.center,
        scaler_params.spread,
    )
