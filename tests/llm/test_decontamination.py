"""Tests comparing winnowing-based decontamination with a brute-force n-gram lookup."""

import hashlib
import random

import pytest

from fraudspark.llm import queries
from fraudspark.llm.decontamination import find_contamination
from fraudspark.runtime import create_local_dataframe
from tests.llm.brute_force import contamination
from tests.llm.support import (
    make_documents_df,
    make_documents_df_with_ids,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

RESULT_COLUMNS = "doc_id", "n_words", "hit_words", "item_ids", "contaminated"
ITEMS_SCHEMA = "item_id bigint, text string"


def test_finds_matches_at_every_offset_and_handles_edge_case_items(spark):
    words = generate_text("item", 60).split()
    items = [(9, " ".join(words)), (10, " ".join(words[20:40]))]
    items += [(10, "Él dit: OUI"), (None, "nameless"), (3, None), (4, "?!")]
    texts = [
        *(
            None,
            "",
            "...",
            "él dit oui",
            "Él-DIT_oui",
            "a NAMELESS one",
            "nameless " * 3000,
            generate_text("long", 50_000),
        ),
        *(
            f"{generate_text(start, start)} {' '.join(words[start : start + 13]).upper()}"
            for start in range(48)
        ),
        *(
            f"{' '.join(words[start : start + 12])} {generate_text(start, 9)}"
            for start in range(48)
        ),
        *(
            f"{' '.join(words[:13])} {generate_text('filler', n_words - 13)}"
            for n_words in (260, 261)
        ),
    ]
    result_df = find_contamination(
        with_conflicting_columns(make_documents_df(spark, texts)),
        create_local_dataframe(spark, items * 2, ITEMS_SCHEMA),
    )
    expected = contamination(dict(enumerate(texts)), items)
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == expected
    assert [row[-1] for row in expected[-2:]] == [True, False]


@pytest.mark.parametrize("gram", [1, 4, 9])
def test_finds_all_matches_with_many_hash_ties(spark, gram):
    rng = random.Random(gram)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(100)]
    items = [
        (item_id, " ".join(rng.choices("ab", k=item_id))) for item_id in range(6, 18)
    ]
    result_df = find_contamination(
        make_documents_df(spark, texts),
        create_local_dataframe(spark, items, ITEMS_SCHEMA),
        window=9,
        gram=gram,
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == contamination(
        dict(enumerate(texts)), items, 9
    )


def test_handles_null_ids_duplicate_rows_and_empty_benchmark(spark):
    docs_df = make_documents_df_with_ids(
        spark, [(None, "one two"), (None, "three"), (1, "one two"), (1, "one two")]
    )
    result_df = find_contamination(
        docs_df, create_local_dataframe(spark, [(7, "two")], ITEMS_SCHEMA)
    )
    assert collect_sorted_tuples(result_df, "doc_id", "n_hit") == [
        (None, 0),
        (None, 1),
        (1, 1),
        (1, 1),
    ]
    assert (
        collect_sorted_tuples(
            find_contamination(
                docs_df, create_local_dataframe(spark, [], ITEMS_SCHEMA)
            ),
            "contaminated",
        )
        == [(False,)] * 4
    )


def test_salts_skewed_passage_and_finds_all_matches(spark):
    passage = generate_text("passage", 20)
    texts = [f"{generate_text(seed, seed % 7)} {passage}" for seed in range(900)] + [
        generate_text("clean", 40)
    ]
    items = [(1, passage), (2, f"{generate_text('lead', 5)} {passage}")]
    result_df = find_contamination(
        make_documents_df(spark, texts),
        create_local_dataframe(spark, items, ITEMS_SCHEMA),
    )
    assert "salt" in get_physical_plan(result_df)
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == contamination(
        dict(enumerate(texts)), items
    )


def test_query_matches_brute_force(spark, corpus, corpus_texts):
    items = [
        (item["item_id"], item["text"])
        for item in corpus.arrow("benchmark").to_pylist()
    ]
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, hit_positions, item_ids, contaminated in contamination(
            corpus_texts, items
        )
    ]
    assert (
        collect_sorted_tuples(queries.benchmark_contamination(spark, corpus.path))
        == expected
    )
    assert any(row[-1] for row in expected)
