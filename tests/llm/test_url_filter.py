"""Tests for filter-list and mined URL rules. All hosts and labels are synthetic."""

import random
from itertools import combinations, product

import duckdb
import pyarrow as pa
import pytest

from fraudspark.llm import queries
from fraudspark.llm.queries_sql import LISTED_URL_RULES
from fraudspark.llm.url_filter import (
    classify_urls,
    match_listed_rules,
    match_mined_rules,
    mine_rules,
)
from fraudspark.operators import lookups
from fraudspark.runtime import create_local_dataframe
from tests.llm.support import collect_sorted_tuples, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan

LABELS_SCHEMA = "url string, verdict string"
FILTER_LIST_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id bigint, url string"


@pytest.fixture(scope="module")
def baskets() -> list[tuple[set[str], str]]:
    """Return labelled sets of path tokens; only sets containing both "free" and "chips" are blocked."""
    rng = random.Random(0)
    token_sets = [
        set(rng.sample(["free", "chips", "fish", "news", "blog", "shop"], 3))
        for _ in range(300)
    ]
    return [
        (tokens, "block" if {"free", "chips"} <= tokens else "allow")
        for tokens in token_sets
    ]


@pytest.fixture(scope="module")
def mined(spark, baskets):
    labels = [
        (f"http://h{i}/{'-'.join(tokens)}", verdict)
        for i, (tokens, verdict) in enumerate(baskets)
    ]
    invalid_labels = [
        (None, "block"),
        ("http://h/free", None),
        ("http://h/free", "maybe"),
    ]
    return mine_rules(
        create_local_dataframe(spark, labels * 2 + invalid_labels, LABELS_SCHEMA),
        min_support=0.05,
        min_confidence=0.85,
    )


def test_mined_rules_match_brute_force(mined, baskets):
    rules = {}
    for size in (1, 2, 3):
        for itemset in combinations(
            sorted(set().union(*(tokens for tokens, _ in baskets))), size
        ):
            verdicts = [
                verdict for tokens, verdict in baskets if tokens.issuperset(itemset)
            ]
            for verdict in set(verdicts):
                if (
                    support_count := verdicts.count(verdict)
                ) >= 15 and support_count / len(verdicts) >= 0.85:
                    rules[itemset] = (
                        verdict,
                        support_count / 300,
                        support_count / len(verdicts),
                    )
    expected = [
        ([f"path:{token}" for token in itemset], *rule)
        for itemset, rule in rules.items()
        if all(
            rules[subset][-1] < rule[-1]
            for subset in combinations(itemset, len(itemset) - 1)
            if subset in rules
        )
    ]
    assert collect_sorted_tuples(
        mined, "tokens", "verdict", "support", "confidence"
    ) == sorted(expected)
    assert ["path:chips", "path:free"] in [rule[0] for rule in expected]


def test_classify_urls_uses_longest_listed_rule_then_falls_back_to_mined_rules(
    spark, mined
):
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.NET/en/A?q=/x#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?next=http://a.org/fr/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://É.cabinet/a\nb", "É.cabinet", "/a\nb", None, "allow"),
        ("http://a.org/fr/free-chips", "a.org", "/fr/free-chips", "org/fr/", "allow"),
        ("http://a.org/Chips/for_FREE", "a.org", "/Chips/for_FREE", None, "block"),
        ("http://chips.org/free", "chips.org", "/free", None, "allow"),
        (f"http://{'a.' * 50_000}net/", f"{'a.' * 50_000}net", "/", "net/", "block"),
    ]
    pages = [(None, "http://net/")] * 600 + [
        (page_id, url) for page_id, (url, *_) in enumerate(cases)
    ]
    listed_rules_df = create_local_dataframe(
        spark, [*queries.URL_LIST * 2, (None, "/", "block")], FILTER_LIST_SCHEMA
    )
    classified_df = classify_urls(
        with_conflicting_columns(create_local_dataframe(spark, pages, PAGES_SCHEMA)),
        listed_rules_df,
        mined,
    )
    expected = [(None, "net", "/", "net/", "block")] * 600
    expected += [(page_id, *case[1:]) for page_id, case in enumerate(cases)]
    assert (
        collect_sorted_tuples(
            classified_df, "page_id", "host", "path", "rule", "verdict"
        )
        == expected
    )


def test_non_broadcast_rule_joins_salt_skewed_domain_and_anchor_keys(
    spark, mined, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    skewed_urls = sorted(f"http://h{i}.net/free/chips" for i in range(2000))
    urls_df = create_local_dataframe(
        spark,
        [(url,) for url in [*skewed_urls, "http://a.info/other", None]],
        "url string",
    )
    for matched_df in (
        match_listed_rules(
            urls_df, create_local_dataframe(spark, queries.URL_LIST, FILTER_LIST_SCHEMA)
        ),
        match_mined_rules(urls_df, mined),
    ):
        assert "_salt" in get_physical_plan(
            matched_df
        ) and "Broadcast" not in get_physical_plan(matched_df)
        assert collect_sorted_tuples(matched_df, "url", "verdict") == [
            (url, "block") for url in skewed_urls
        ]


def test_long_shared_path_does_not_cause_combinatorial_explosion(spark):
    shared_path = "/".join(f"part{i}" for i in range(60))
    labels = [
        (f"http://h{i}/{shared_path}/{verdict}", verdict)
        for i in range(20)
        for verdict in ("allow", "block")
    ]
    actual = collect_sorted_tuples(
        mine_rules(create_local_dataframe(spark, labels, LABELS_SCHEMA)),
        "tokens",
        "verdict",
    )
    assert actual == [(["path:allow"], "allow"), (["path:block"], "block")]


@pytest.mark.parametrize("n_long, n_short", [(8, 0), (5, 3), (2, 6)])
def test_token_pair_is_mined_for_any_mix_of_long_and_short_urls(spark, n_long, n_short):
    filler = "/".join(f"part{i}" for i in range(14))
    paths = [(f"{filler}/free/chips", "block")] * n_long + [
        ("free/chips", "block")
    ] * n_short
    paths += [("free", "allow"), ("chips", "allow")] * 8 + [(filler, "allow")]
    labels = [
        (f"http://h{i}/{path}", verdict) for i, (path, verdict) in enumerate(paths)
    ]
    actual = collect_sorted_tuples(
        mine_rules(create_local_dataframe(spark, labels, LABELS_SCHEMA), min_urls=8),
        "tokens",
        "verdict",
        "support",
    )
    # When all eight blocked URLs are long, each filler token also forms a rule with "chips" and with "free".
    pairs = [
        ("chips", "free"),
        *product(("chips", "free"), filler.split("/") if n_long == 8 else []),
    ]
    assert actual == sorted(
        ([f"path:{token}" for token in pair], "block", 8 / 25) for pair in pairs
    )


def test_url_verdicts_match_reference_sql(spark, corpus):
    classified_df = queries.url_verdicts(spark, corpus.path)
    with duckdb.connect() as connection:
        expected = pa.table(
            connection.register("pages", corpus.arrow("pages")).sql(LISTED_URL_RULES)
        )
    listed_verdicts_df = classified_df.selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL) AS verdict"
    )
    assert_same_rows(listed_verdicts_df, expected)
    assert collect_sorted_tuples(
        classified_df.filter("rule IS NULL").select("verdict").distinct()
    ) == [("allow",), ("block",)]
