"""Tests for rank-order language profiles, using a worked example and held-out documents."""

import zlib

import pytest

from fraudspark.llm import queries
from fraudspark.llm.language_id import LanguageProfiles
from fraudspark.runtime import create_local_dataframe
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    make_documents_df_with_ids,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import to_sorted_pandas

TRAINING_SCHEMA = "lang string, text string"


def test_out_of_place_distance_matches_worked_example(spark):
    profiles = LanguageProfiles.fit(
        create_local_dataframe(
            spark, [("ab", "a a a b b"), ("xy", "x y")], TRAINING_SCHEMA
        ),
        size=5,
    )
    # "ab" profile: a, _a, a_, _a_, b. Text profile: b, _b, b_, _b_. Rank distance is 4 for b, 5 per missing n-gram.
    predictions_df = profiles.predict(make_documents_df(spark, ["B!"]))
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score") == [
        ("ab", pytest.approx(1 - 19 / 20))
    ]


def test_handles_edge_case_texts_ties_and_extra_columns(spark):
    training_rows = [("el", "καλημέρα κόσμε")] * 2 + [
        ("en", "hello"),
        (None, "zzz"),
        ("none", None),
        ("digits", "123"),
    ]
    profiles = LanguageProfiles.fit(
        with_conflicting_columns(
            create_local_dataframe(spark, training_rows, TRAINING_SCHEMA)
        )
    )
    rows = [
        (None, None),
        (1, ""),
        (2, "1 + 2 ½"),
        (3, "ΚΑΛΗ"),
        (3, "ΚΑΛΗ"),
        (4, "hello " * 200_000),
        (5, "zzz"),
    ]
    predictions_df = profiles.predict(
        with_conflicting_columns(make_documents_df_with_ids(spark, rows))
    )
    assert profiles.languages == ("el", "en")
    assert predictions_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "lang_pred",
        "score",
    ]
    assert [
        (lang, score > 0)
        for _, lang, score in collect_sorted_tuples(
            predictions_df, "doc_id", "lang_pred", "score"
        )
    ] == [
        *[("und", False)] * 3,
        *[("el", True)] * 2,
        ("en", True),
        ("el", False),
    ]


def test_predicts_undetermined_with_empty_training_set(spark):
    predictions_df = LanguageProfiles.fit(
        create_local_dataframe(spark, [], TRAINING_SCHEMA)
    ).predict(make_documents_df(spark, ["hello"]))
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score") == [("und", 0.0)]


def test_held_out_accuracy(spark, corpus):
    predictions = to_sorted_pandas(
        queries.language_identification(spark, corpus.path), "doc_id"
    ).merge(corpus.pandas("documents"))
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98
    assert (
        len(predictions) == len(corpus.arrow("documents"))
        and predictions.score.between(0, 1).all()
    )
