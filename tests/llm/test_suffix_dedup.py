"""Tests comparing substring deduplication with a brute-force sliding-window lookup."""

import hashlib
import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudspark.llm import queries, suffix_dedup
from fraudspark.llm.previous_factors import (
    common_prefix_lengths,
    longest_previous_factors,
    build_suffix_arrays,
)
from fraudspark.llm.suffix_dedup import (
    remove_duplicate_substrings,
    find_duplicate_spans,
)
from tests.llm.brute_force import without_repeats
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    make_near_duplicate,
    make_documents_df_with_ids,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def random_texts(n_texts: int) -> list[str]:
    rng = random.Random(n_texts)
    return ["".join(rng.choices("abé", k=rng.randrange(120))) for _ in range(n_texts)]


def collect_results(df) -> dict[int, tuple]:
    return {
        row.doc_id: (row.kept_bytes, list(map(tuple, row.removed_spans)))
        for row in df.collect()
    }


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 200]), min_size=6, max_size=6),
        min_size=1,
        max_size=30,
    )
)
def test_longest_previous_factors_match_brute_force(rows):
    matrix = np.array(rows, np.uint8)
    for offset, suffix_array in build_suffix_arrays(matrix, 4):
        suffixes = [bytes(row[offset:]) for row in rows]
        assert [suffixes[row_idx] for row_idx in suffix_array] == sorted(suffixes)
        factors = longest_previous_factors(
            suffix_array, common_prefix_lengths(matrix[suffix_array, offset:])
        )
        for row_idx, length, source_idx in zip(suffix_array, *factors):
            prefix_lengths = [
                len(commonprefix([suffixes[row_idx], previous]))
                for previous in suffixes[:row_idx]
            ]
            assert length == max(prefix_lengths, default=0) and (
                length == 0 or prefix_lengths[source_idx] == length
            )


@pytest.mark.parametrize("keep_first", [True, False])
def test_handles_shared_passages_duplicates_periodic_texts_and_edge_cases(
    spark, keep_first
):
    passage = generate_text("passage", 200)
    long_text = generate_text("long", 40_000)
    texts = [
        *(
            None,
            "",
            "short",
            "short",
            "a" * 400,
            "b" * 401,
            "ab" * 3000,
            "漢字" * 500,
            long_text,
        ),
        *(
            f"<{passage[:400]}>",
            f"[{passage[:400]}]",
            f"<{passage[500:899]}>",
            f"[{passage[500:899]}]",
        ),
        *(
            passage[900:1100],
            passage[1100:],
            f"{long_text[5000:6000]}#{long_text[5500:7000]}",
        ),
        *(
            make_near_duplicate(generate_text("family", 400), seed, seed % 5)
            for seed in range(30)
        ),
        *(
            f"{generate_text(seed, seed % 40)} {generate_text('common', 90)} {generate_text(-seed, 10)}"
            for seed in range(300)
        ),
    ]
    cleaned_df = remove_duplicate_substrings(
        with_conflicting_columns(make_documents_df(spark, texts)), keep_first=keep_first
    )
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "kept_bytes",
        "removed_spans",
    ]
    assert collect_results(cleaned_df) == without_repeats(
        dict(enumerate(texts)), 400, keep_first
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_deduplicates_random_texts_from_small_alphabet(spark, monkeypatch, keep_first):
    monkeypatch.setattr(suffix_dedup, "WINDOWS_AT_ONCE", 100)
    texts = random_texts(150)
    expected = without_repeats(dict(enumerate(texts)), 13, keep_first)
    assert (
        collect_results(
            remove_duplicate_substrings(make_documents_df(spark, texts), 13, keep_first)
        )
        == expected
    )


def test_spans_match_brute_force_with_skewed_anchors(spark):
    texts = random_texts(100)
    spans = find_duplicate_spans(
        make_documents_df(spark, texts), 12, pieces_per_task=3
    ).collect()
    for keep_first in (True, False):
        expected = without_repeats(dict(enumerate(texts)), 12, keep_first)
        removed_spans = [span for span in spans if span.is_later or not keep_first]
        removed_offsets = {
            (span.row_key.doc_id, offset)
            for span in removed_spans
            for offset in range(span.start, span.end)
        }
        assert removed_offsets == {
            (doc_id, offset)
            for doc_id, (_, expected_spans) in expected.items()
            for span in expected_spans
            for offset in range(*span)
        }


def test_null_ids_sort_first_and_identical_rows_both_count_as_first_occurrence(spark):
    rows = [
        (None, "0123456789"),
        (1, "0123456789!"),
        (2, "abcdefghij"),
        (2, "abcdefghij"),
        (3, "xabcdefghi"),
    ]
    cleaned_df = remove_duplicate_substrings(make_documents_df_with_ids(spark, rows), 8)
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == [
        rows[0],
        (1, "!"),
        rows[2],
        rows[3],
        (3, "x"),
    ]


def test_query_matches_brute_force(spark, corpus, corpus_texts):
    expected = []
    for doc_id, (kept_bytes, removed_spans) in without_repeats(
        corpus_texts, 400, keep_first=False
    ).items():
        n_bytes = len(corpus_texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(removed_spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert (
        collect_sorted_tuples(queries.suffix_array_dedup(spark, corpus.path))
        == expected
    )
