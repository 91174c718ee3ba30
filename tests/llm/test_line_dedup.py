"""Tests for boilerplate removal based on per-site line frequencies."""

from fraudspark.llm import queries
from fraudspark.llm.line_dedup import remove_boilerplate
from fraudspark.runtime import create_local_dataframe
from tests.llm.brute_force import without_boilerplate
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    ordered,
    collect_sorted_tuples,
    with_conflicting_columns,
)

PAGES_SCHEMA = "doc_id bigint, source string, text string"


def test_removes_line_only_from_sites_where_it_exceeds_max_ratio(spark):
    pages = [
        (1, "small", "Menu\nfirst\n\n  Menu \r"),
        (2, "small", "Menu\n\nsecond"),
        (3, "small", "Menu"),
        (4, "large", "Menu\nagain\nagain\nagain"),
        (5, "large", "Menu"),
        (6, "large", "third"),
        (7, "large", None),
        (8, "single", "Menu"),
    ]
    cleaned_df = remove_boilerplate(
        create_local_dataframe(spark, pages, PAGES_SCHEMA), max_ratio=0.5, min_pages=2
    )
    assert collect_sorted_tuples(
        cleaned_df, "doc_id", "text", "n_lines", "n_lines_removed"
    ) == [
        (1, "first\n", 4, 2),
        (2, "\nsecond", 3, 1),
        (3, "", 1, 1),
        (4, "Menu\nagain\nagain\nagain", 4, 0),
        (5, "Menu", 1, 0),
        (6, "third", 1, 0),
        (7, None, 0, 0),
        (8, "Menu", 1, 0),
    ]


def test_handles_skewed_site_nulls_duplicate_rows_and_long_page(spark):
    pages = [
        *(
            (page_num, "hot", f"Header\nbody {page_num}\nrare {page_num % 100}")
            for page_num in range(900)
        ),
        *((None, None, f"No site\nbody {page_num}") for page_num in range(3)),
        *[(900, "hot", "Header\nrepeated")] * 2,
        (901, "hot", ""),
        (
            902,
            "hot",
            "\n".join(f"Header\nline {line_num}" for line_num in range(50_000)),
        ),
    ]
    cleaned_df = remove_boilerplate(
        with_conflicting_columns(create_local_dataframe(spark, pages, PAGES_SCHEMA))
    )
    assert cleaned_df.columns == [
        "doc_id",
        "source",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_lines",
        "n_lines_removed",
    ]
    assert collect_sorted_tuples(cleaned_df, "doc_id", "source", "text") == ordered(
        without_boilerplate(pages)
    )


def test_query_matches_brute_force(spark, corpus):
    pages = [
        (page["doc_id"], page["source"], page["text"])
        for page in corpus.arrow("documents").to_pylist()
    ]
    actual = collect_sorted_tuples(
        queries.boilerplate_removal(spark, corpus.path), "doc_id", "source", "text"
    )
    assert actual == ordered(without_boilerplate(pages)) != ordered(pages)
