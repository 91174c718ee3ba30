"""Tests for Bradley-Terry ranking, quantile thresholding, and accuracy on held-out labels."""

import pytest
from pyspark.sql.functions import struct

from fraudspark.llm import queries
from fraudspark.llm.quality import QualityRanker, classify_by_quantile, score_quality
from fraudspark.runtime import create_local_dataframe
from tests.llm.support import (
    make_documents_df,
    make_documents_df_with_ids,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import to_sorted_pandas

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_corrupted_text(seed: int, interval: int = 1) -> str:
    """Generate synthetic low-quality text by appending symbols to one in every ``interval`` words."""
    return " ".join(
        word + "###" * (i % interval == 0)
        for i, word in enumerate(generate_text(seed, 100).split())
    )


def test_ranks_unseen_texts_from_pairwise_preferences(spark):
    texts = [
        generate_corrupted_text(seed, interval)
        for seed in range(30)
        for interval in (1, 4, 16)
    ]
    pairs = [
        (3 * seed + level + 1, 3 * (seed + 1) + level)
        for seed in range(20)
        for level in (0, 1)
    ]
    preferences_df = create_local_dataframe(
        spark, [*pairs, (None, 1), (999, 1)], "winner_id long, loser_id long"
    )
    docs_df = make_documents_df(spark, texts)
    _, strengths = zip(
        *collect_sorted_tuples(
            QualityRanker.fit(docs_df, preferences_df).strengths(docs_df),
            "row_key.doc_id",
            "strength",
        )
    )
    worst, middle, best = (strengths[63 + level :: 3] for level in range(3))
    assert max(worst) < min(middle) and max(middle) < min(best)


@pytest.mark.parametrize(
    ("share", "passing"),
    [(0, [1, 2, 3, 4, 5]), (0.4, [2, 3, 4, 5]), (0.6, [4, 5]), (1, [])],
)
def test_quantile_threshold_includes_ties(spark, share, passing):
    strengths_df = create_local_dataframe(
        spark,
        enumerate([None, -900.0, 1.0, 1.0, 2.0, 900.0]),
        "doc_id long, strength double",
    )
    actual = to_sorted_pandas(
        classify_by_quantile(
            strengths_df.withColumn("row_key", struct("doc_id")), share
        ),
        "doc_id",
    )
    assert (
        actual.doc_id[actual.predicted == 1].tolist()
        == passing
        == actual.doc_id[actual.score >= 0.7].tolist()
    )
    assert actual.score.is_monotonic_increasing and actual.score.between(0, 1).all()


def test_handles_biased_label_sample_and_edge_case_rows(spark):
    high_quality_rows = [
        *((doc_id, generate_text(doc_id, 100)) for doc_id in range(200)),
        (None, generate_text("no id", 100)),
        (7, generate_text(7, 100)),
    ]
    low_quality_rows = [
        *((doc_id, generate_corrupted_text(doc_id)) for doc_id in range(200, 230)),
        (300, None),
        (301, " \n"),
        (302, "### " * 300_000),
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id in range(180, 220)] * 2 + [
        (None, 0),
        (1, None),
        (2, 7),
        (999, 1),
    ]
    scored_df = score_quality(
        with_conflicting_columns(
            make_documents_df_with_ids(spark, high_quality_rows + low_quality_rows)
        ),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
    )
    actual = collect_sorted_tuples(scored_df, "doc_id", "predicted")
    assert len(actual) == len(high_quality_rows + low_quality_rows) and all(
        predicted == ((doc_id or 0) < 200) for doc_id, predicted in actual
    )


def test_rejects_only_blank_texts_with_single_class_labels(spark):
    scored_df = score_quality(
        make_documents_df(spark, [generate_corrupted_text(0), "", generate_text(0, 9)]),
        create_local_dataframe(spark, [(2, 1)], LABELS_SCHEMA),
    )
    assert collect_sorted_tuples(scored_df, "doc_id", "score", "predicted") == [
        (0, 0.7, 1),
        (1, 0.0, 0),
        (2, 0.7, 1),
    ]


def test_predicts_held_out_labels_without_leakage(spark, corpus, tmp_path):
    scores = to_sorted_pandas(queries.quality_scores(spark, corpus.path), "doc_id")
    labels = corpus.pandas("labels").merge(scores)
    assert (labels.predicted == labels.quality)[labels.held_out].mean() > 0.97
    assert ((scores.score >= 0.7) == scores.predicted).all() and len(scores) == len(
        corpus.arrow("documents")
    )

    flipped_labels = labels.assign(quality=labels.quality ^ labels.held_out.astype(int))
    flipped_labels[["doc_id", "quality"]].to_parquet(tmp_path / "labels.parquet")
    corpus.pandas("documents").to_parquet(tmp_path / "documents.parquet")
    assert to_sorted_pandas(
        queries.quality_scores(spark, str(tmp_path)), "doc_id"
    ).equals(scores)
