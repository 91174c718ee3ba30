"""Tests for balance features, scalers, encoders, the preprocessor and profiling sketches, using hand-computed cases."""

import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline

from fraudspark.functions.balances import with_balance_features
from fraudspark.operators.encoding import CodeBook
from fraudspark.operators.imputation import fit_mode
from fraudspark.operators.preprocessing import PreprocessingSettings, Preprocessor
from fraudspark.operators.scaling import apply_scalers, fit_scalers
from fraudspark.queries import features, features_sql, profiles
from fraudspark.runtime import create_local_dataframe
from tests.support import read_latest_scratch_table, to_sorted_pandas

BALANCES_SCHEMA = (
    "type string, amount double, oldbalanceorg double, newbalanceorig double, "
    "oldbalancedest double, newbalancedest double"
)
CATEGORIES_SCHEMA = "txn_id bigint, kind string"


def preprocessor(**settings) -> Preprocessor:
    return Preprocessor(
        PreprocessingSettings(create_balance_features=False, **settings)
    )


def make_categories_df(spark, *values):
    return create_local_dataframe(spark, enumerate(values), CATEGORIES_SCHEMA)


def test_balance_error_flags(spark):
    flags_by_row = {
        ("TRANSFER", 100, 500, 400, 0, 100): (0, 0),
        ("TRANSFER", 100, 100, 0, 0, 0): (0, 1),
        ("CASH-OUT", 100, 50, 0, 0, 0): (1, 0),
        ("PAYMENT", 100, 50, 50, 0, 0): (0, 0),
        ("CASH_OUT", 100, 50, 0, 0, 0): (0, 0),
        ("TRANSFER", 100, None, 0, 0, 100): (1, 0),
        ("CASH-OUT", 0.1, 0.3, 0.2, 0, 0): (1, 0),
    }
    df = create_local_dataframe(spark, flags_by_row, BALANCES_SCHEMA)
    flag_cols = ["orig_balance_error", "dest_balance_error"]
    expected = list(flags_by_row.values())
    assert with_balance_features(df).select(flag_cols).collect() == expected
    assert with_balance_features(df, tolerance=0.005).select(flag_cols).collect() == [
        *expected[:-1],
        (0, 0),
    ]


@pytest.mark.parametrize(
    ("method", "first", "last"),
    [
        ("standard", [-0.502219, -0.447214, 0], [2.234643, 2.236068, 0]),
        ("robust", [-1, 0, 0], [38.6, 1, 0]),
        ("minmax", [0, 0, 0], [1, 1, 0]),
    ],
)
def test_scalers_preserve_rare_flags_and_map_constant_columns_to_zero(
    spark, method, first, last
):
    rows = [(value, int(value == 100), 0.1, math.nan) for value in (1, 2, 3, 4, 5, 100)]
    df = create_local_dataframe(
        spark, rows, "wide double, rare int, constant double, empty double"
    )
    scaled = apply_scalers(df, fit_scalers(df, df.columns, method)).collect()
    assert list(scaled[0]) == pytest.approx([*first, None], abs=1e-6)
    assert list(scaled[-1]) == pytest.approx([*last, None], abs=1e-6)


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({}, [[0, 1, 0], [0, 0, 0], [0, 0, 0]]),
        (
            {"categorical_imputation": "most_frequent"},
            [[0, 1, 0], [0, 0, 0], [0, 0, 1]],
        ),
        ({"encoding_method": "ordinal"}, [[1], [-1], [-1]]),
    ],
)
def test_fitted_encoders_handle_unseen_and_null_categories(spark, settings, expected):
    fitted = preprocessor(**settings).fit(
        make_categories_df(spark, "b", "b", "B", "A", None)
    )
    assert [
        row.inputs
        for row in fitted.transform(
            make_categories_df(spark, "B", "new", None)
        ).collect()
    ] == expected
    assert len(set(fitted.feature_names)) == len(expected[0])


def test_label_encoding_error_reports_unseen_category(spark):
    train_df = make_categories_df(spark, "a", "b")
    test_df = make_categories_df(spark, "a", "surprise")
    with pytest.raises(SparkRuntimeException, match="kind: surprise"):
        CodeBook.fit(train_df, "kind").encode_strictly(test_df).collect()
    with pytest.raises(SparkRuntimeException, match="kind: surprise"):
        preprocessor(encoding_method="label").fit(train_df).transform(test_df).collect()


def test_misspelled_type_gets_label_code_but_all_zero_one_hot_vector(spark):
    df = make_categories_df(spark, "TRANSFER", "transfer").withColumnRenamed(
        "kind", "type"
    )
    for method, expected in {
        "label": [[0], [1]],
        "onehot": [[0, 0, 0, 0, 1], [0] * 5],
    }.items():
        fitted = preprocessor(encoding_method=method).fit(df)
        assert [row.inputs for row in fitted.transform(df).collect()] == expected


def test_encodes_high_cardinality_column(spark):
    train_df = make_categories_df(spark, *(f"k{i:05}" for i in range(20_000)))
    test_df = make_categories_df(spark, "k12345", "new")
    indicators_df = CodeBook.fit(train_df, "kind").indicator_rows(test_df)
    assert indicators_df.count() == 40_000
    assert indicators_df.where("indicator = 1").collect() == [
        (0, "kind_k12345", 12_345, 1)
    ]

    ordinal_df, one_hot_df = (
        preprocessor(encoding_method=method).fit(train_df).transform(test_df)
        for method in ("ordinal", "onehot")
    )
    assert [row.inputs for row in ordinal_df.collect()] == [[12_345], [-1]]
    np.testing.assert_array_equal(
        [row.inputs for row in one_hot_df.collect()],
        np.arange(20_000) == [[12_345], [-1]],
    )


def test_preprocessor_supports_custom_type_spelling(spark):
    df = create_local_dataframe(
        spark,
        [("CASH_OUT", 100, 50, 0, 0, 0), ("CASH_OUT", 50, 50, 0, 0, 0)],
        BALANCES_SCHEMA,
    )
    settings = PreprocessingSettings(
        "minmax", known_categories={}, balance_checked_types={"orig": ["CASH_OUT"]}
    )
    fitted = Preprocessor(settings).fit(df)
    feature_rows = [
        dict(zip(fitted.feature_names, row.inputs))
        for row in fitted.transform(df).collect()
    ]
    assert [
        (row["type_cash_out"], row["orig_balance_error"]) for row in feature_rows
    ] == [(1, 1), (1, 0)]


def test_mode_breaks_ties_by_smallest_value(spark):
    assert (
        fit_mode(
            make_categories_df(spark, "b", "b", "B", "B", "A", None, None, None), "kind"
        )
        == "B"
    )


def test_transform_uses_fitted_column_roles_and_order(spark):
    schema = "txn_id bigint, isfraud bigint, `a.b` double, empty double, count int, seen boolean"
    train_df = create_local_dataframe(
        spark, [(1, 0, 0.0, None, 0, True), (2, 1, 10.0, None, 4, False)], schema
    )
    fitted = Pipeline(stages=[preprocessor(scaling_method="minmax")]).fit(train_df)

    test_df = create_local_dataframe(
        spark,
        [(8, "x", 3.0, None)],
        "count int, extra string, empty double, `a.b` double",
    )
    assert fitted.transform(test_df).first().inputs == [0.5, 0.0, 2.0]
    with pytest.raises(ValueError, match="a.b, count"):
        fitted.transform(test_df.select("empty"))


def test_approx_quartiles_are_within_rank_error_bound(spark, tables):
    unscaled = (
        tables.sql(features_sql.BALANCE_FEATURES).to_pandas().sort_values("txn_id")
    )
    sketches = features.scale_robust_approx(spark, tables.path).collect()
    scaled = to_sorted_pandas(read_latest_scratch_table(spark, "scaled"), "txn_id")
    assert len(sketches) == 9
    for sketch in sketches:
        np.testing.assert_allclose(
            scaled[sketch.feature],
            (unscaled[sketch.feature] - sketch.median) / sketch.spread,
        )
        values = np.sort(unscaled[sketch.feature].dropna())
        last_index = len(values) - 1
        assert (sketch.n_values, sketch.spread) == (
            len(values),
            (sketch.p75 - sketch.p25) or 1,
        )
        for q, estimate in {
            0.25: sketch.p25,
            0.5: sketch.median,
            0.75: sketch.p75,
        }.items():
            assert (
                values[math.floor((q - 0.001) * last_index)]
                <= estimate
                <= values[math.ceil((q + 0.001) * last_index)]
            )


def test_approx_cardinalities_are_close_to_exact_counts(spark, tables):
    transactions = tables.pandas("transactions")
    estimates = {
        name: counts
        for name, *counts in profiles.cardinality_approx(spark, tables.path).collect()
    }
    assert estimates == {
        name: [
            transactions[name].count(),
            pytest.approx(transactions[name].nunique(), rel=0.02),
        ]
        for name in ("type", "nameorig", "namedest")
    }
