"""Tests for each corpus pipeline stage and for every query on empty tables."""

import inspect

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fraudspark.llm import queries
from fraudspark.llm.tables import materialize_parquet
from fraudspark.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    make_near_duplicate,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
]


def test_each_stage_removes_expected_content(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    texts = {
        doc_id: f"{generate_text(doc_id, 150)}\nThanks for reading."
        for doc_id in range(20)
    }
    # Synthetic spam to exercise the quality filter.
    texts |= {doc_id: "BUY!! NOW!! " * doc_id for doc_id in range(20, 30)}
    texts |= {
        30: None,
        31: "",
        40: texts[1],
        41: make_near_duplicate(generate_text(2, 150), 0, 1),
        50: f"{generate_text(50, 120)} {benchmark_text}",
    }
    texts |= {60: generate_text("long", 20_000), None: generate_text("no id", 150)}
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*texts.items(), (3, texts[3])]
    ]
    docs_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    )
    labels = [
        (doc_id, int(doc_id not in range(20, 30))) for doc_id in [*range(10, 28), 60]
    ]
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_local_dataframe(
        spark, [(0, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs.append(
            materialize_parquet(
                stage(
                    spark,
                    stage_outputs[-1] if stage_outputs else docs_df,
                    str(tmp_path),
                ),
                name,
            )
        )
    clean_ids = [None, *range(20)]
    assert [
        [doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")]
        for df in stage_outputs
    ] == [
        [*clean_ids[:5], *clean_ids[4:], 40, 41, 50, 60],
        [*clean_ids[:5], *clean_ids[4:], 40, 41, 50, 60],
        [*clean_ids, 50, 60],
        [*clean_ids, 60],
        [*clean_ids, 60],
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_outputs[:-1])
    assert collect_sorted_tuples(
        stage_outputs[-2].filter("doc_id = 0"), "text", "n_chars"
    ) == [(generate_text(0, 150), len(generate_text(0, 150)))]


def test_end_to_end_run_matches_brute_force(spark, corpus):
    high_quality_ids = {
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            queries.quality_scores(spark, corpus.path).filter("predicted = 1"), "doc_id"
        )
    }
    pages = corpus.arrow("documents").select(["doc_id", "source", "text"]).to_pylist()
    cleaned_pages = brute_force.without_boilerplate(
        [tuple(page.values()) for page in pages if page["doc_id"] in high_quality_ids]
    )
    texts = {doc_id: text for doc_id, _, text in cleaned_pages}
    texts = {
        component_id: texts[component_id]
        for *_, component_id in brute_force.jaccard_components(texts)
    }
    items = [
        (item["item_id"], item["text"])
        for item in corpus.arrow("benchmark").to_pylist()
    ]
    contamination_results = brute_force.contamination(texts, items)
    expected = [
        (doc_id, True)
        for doc_id, *_, contaminated in contamination_results
        if not contaminated
    ]
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run(spark, corpus.path), "doc_id", "round_trips"
        )
        == expected
    )


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_returns_empty_result_for_empty_tables(spark, corpus, tmp_path, query):
    for table_name in ("documents", "pages", "labels", "benchmark"):
        pq.write_table(corpus.arrow(table_name)[:0], tmp_path / f"{table_name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
