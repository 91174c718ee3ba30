"""Tests for quotient filters and exact deduplication."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudspark.llm import exact_dedup, queries
from fraudspark.llm.queries_sql import EXACT_DUPLICATES
from fraudspark.llm.quotient_filter import QuotientFilter
from tests.llm.support import (
    make_documents_df,
    make_documents_df_with_ids,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"
FINGERPRINTS = st.lists(
    st.integers(0, 2**64 - 1) | st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)
)


def find_duplicates_with_duckdb(table: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        return pa.table(connection.register("documents", table).sql(EXACT_DUPLICATES))


@settings(deadline=None)
@given(st.lists(FINGERPRINTS, min_size=1, max_size=4))
def test_merging_filters_of_any_size_preserves_counts(partitions):
    filters = [
        QuotientFilter.build(
            *np.unique(np.array(partition, np.uint64), return_counts=True)
        )
        for partition in partitions
    ]
    fingerprints, counts = QuotientFilter.merge(filters).entries()
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(
        Counter(sum(partitions, [])).items()
    )


def test_finds_duplicates_across_partitions_and_shards(spark):
    fingerprints_df = spark.range(200_000, numPartitions=5).selectExpr(
        "xxhash64(id % 199000) AS fingerprint"
    )
    assert collect_sorted_tuples(
        exact_dedup.find_duplicate_fingerprints(fingerprints_df)
    ) == collect_sorted_tuples(spark.range(1000).selectExpr("xxhash64(id)"))


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [(1, "éé"), (2, "é é"), (3, "é\né"), (None, "é\té"), (4, "é\xa0é")]
    rows += [(5, None), (6, ""), (7, " "), (8, "x"), (8, "x")]
    assert collect_sorted_tuples(
        exact_dedup.find_exact_duplicates(
            with_conflicting_columns(make_documents_df_with_ids(spark, rows))
        ),
        *RESULT_COLUMNS,
    ) == [
        (None, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (5, 7, 3, False),
        (6, 7, 3, False),
        (7, 7, 3, True),
        (8, 8, 2, True),
        (8, 8, 2, True),
    ]


def test_resolves_fingerprint_collisions_by_comparing_bytes(spark, monkeypatch):
    original_normalize = exact_dedup._normalised

    def normalize_with_constant_fingerprint(
        batch: pa.RecordBatch, ignored: bytes
    ) -> tuple:
        return original_normalize(batch, ignored)[0], np.ones(len(batch), int)

    monkeypatch.setattr(exact_dedup, "_normalised", normalize_with_constant_fingerprint)
    result_df = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, ["a", "b", "a"])
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == [
        (0, 0, 2, True),
        (1, 1, 1, True),
        (2, 0, 2, False),
    ]


def test_handles_large_duplicate_group_and_long_texts(spark):
    long_text = generate_text("long", 100_000)
    duplicates = ["copy" + " " * (n % 7) for n in range(2000)]
    docs_df = make_documents_df(
        spark, [long_text, f"{long_text} ", f"{long_text}.", *duplicates]
    )
    assert_same_rows(
        exact_dedup.find_exact_duplicates(docs_df),
        find_duplicates_with_duckdb(docs_df.toArrow()),
    )


def test_query_matches_duckdb(spark, corpus):
    assert_same_rows(
        queries.exact_dedup(spark, corpus.path),
        find_duplicates_with_duckdb(corpus.arrow("documents")),
    )
