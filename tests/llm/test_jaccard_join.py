"""Tests comparing the grouped prefix-filter join with brute-force all-pairs Jaccard similarity."""

import random

import pytest

from fraudspark.llm import queries
from fraudspark.llm.jaccard_join import JaccardJoin
from tests.llm import brute_force
from tests.llm.support import (
    make_documents_df,
    make_near_duplicate,
    make_documents_df_with_ids,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

RESULT_COLUMNS = "doc_id", "n_shingles", "component_id"


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 40_000)
    texts = [
        *(
            None,
            "",
            " \n\t",
            "One",
            "one\n",
            "ONE two",
            "one two",
            "Él",
            "él",
            "a b c d",
            "a b c d e",
        ),
        *("x " * 900, "x " * 5),
        *(
            numbered_words(0, 104),
            numbered_words(0, 84),
            numbered_words(1000, 1104),
            numbered_words(1000, 1083),
        ),
        *(numbered_words(2000 + 8 * step, 2100 + 8 * step) for step in range(25)),
        *(
            make_near_duplicate(generate_text("family", 120), seed, 1 + seed % 4)
            for seed in range(260)
        ),
        *(f"{passage} {generate_text(seed, seed)}" for seed in range(30)),
        *[generate_text("copied", 50)] * 300,
        *(generate_text(seed, 80) for seed in range(30)),
        *(long_text, make_near_duplicate(long_text, 0, 400)),
    ]
    return random.Random(0).sample(texts, len(texts))


@pytest.fixture(scope="module")
def join(spark, texts) -> JaccardJoin:
    return JaccardJoin.of(
        with_conflicting_columns(make_documents_df(spark, texts)), block_size=12_000
    )


def test_components_match_brute_force_when_clusters_span_many_blocks(join, texts):
    assert collect_sorted_tuples(
        join.components(), *RESULT_COLUMNS
    ) == brute_force.jaccard_components(dict(enumerate(texts)))


def test_equivalence_classes_and_edges_cover_all_similar_pairs(join, texts):
    min_id_by_shingles = {
        frozenset(brute_force.shingles(text)): doc_id
        for doc_id, text in reversed(list(enumerate(texts)))
    }
    shingle_sets = map(frozenset, map(brute_force.shingles, texts))
    expected_membership = [
        (doc_id, min_id_by_shingles[shingles] if shingles else doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert (
        collect_sorted_tuples(join.membership(), "doc_id", "class_id")
        == expected_membership
    )

    expected_edges = brute_force.jaccard_edges(
        {doc_id: texts[doc_id] for doc_id in min_id_by_shingles.values()}
    )
    assert collect_sorted_tuples(join.links()) == sorted(
        (*pair, similarity) for pair, similarity in expected_edges.items()
    )
    assert 0.8 in expected_edges.values()


def test_indexes_near_duplicates_with_same_prefix_and_size_as_one_group(spark):
    join = JaccardJoin.of(
        make_documents_df(
            spark, [f"{generate_text('base', 100)} own{i}" for i in range(300)]
        )
    )
    assert (
        join.members.count() == 300
        and join.postings.select("group").distinct().count() == 1
    )


def test_custom_parameters_with_only_frequent_shingles(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcdef", k=rng.randint(1, 12))) for _ in range(250)]
    components_df = JaccardJoin.of(
        make_documents_df(spark, texts), shingle_words=2, percent=60, block_size=5000
    ).components()
    assert collect_sorted_tuples(
        components_df, *RESULT_COLUMNS
    ) == brute_force.jaccard_components(dict(enumerate(texts)), 2, 60)


def test_handles_null_ids_and_duplicate_rows(spark):
    text = numbered_words(0, 54)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (9, f"{text} more"),
        (None, "alone"),
        (None, None),
    ]
    expected = [
        (None, 0, None),
        (None, 1, None),
        (None, 50, 5),
        (5, 50, 5),
        (5, 50, 5),
        (9, 51, 5),
    ]
    assert (
        collect_sorted_tuples(
            JaccardJoin.of(make_documents_df_with_ids(spark, rows)).components(),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_query_matches_brute_force(spark, corpus, corpus_texts):
    assert collect_sorted_tuples(
        queries.jaccard_components(spark, corpus.path)
    ) == brute_force.jaccard_components(corpus_texts)
