"""URL filtering by a curated list of hosts and paths, and by association rules mined from labelled URLs."""

import math
import string
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_max,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from fraudspark.llm.tables import count_by_key, salted_join, checkpoint_step
from fraudspark.operators.lookups import join_lookup

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = ("host", "path", "query")
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Classify each page's ``url`` using the listed rules, falling back to the mined rules and then to ``allow``.

    Returns one row per row of ``pages``: ``page_id``, ``host``, ``path``, the listed ``rule`` that was applied,
    ``verdict``, and the ``tokens`` and ``confidence`` of the best matching mined rule. A null URL or one without
    ``://`` has an empty host and path and matches nothing. Other columns are ignored. Each distinct URL is
    classified once, and the join back to pages is salted for very frequent URLs.
    """
    pages = pages.select("page_id", coalesce("url", lit("")).alias("url"))
    urls = count_by_key(pages, "url")
    mined_matches = match_mined_rules(urls, mined_rules).withColumnRenamed(
        "verdict", "mined_verdict"
    )
    classified_urls = checkpoint_step(
        urls.join(match_listed_rules(urls, listed_rules), "url", "left").join(
            mined_matches, "url", "left"
        )
    )
    return salted_join(pages, classified_urls, ["url"], ["page_id"]).select(
        "page_id",
        _extract_host().alias("host"),
        _extract_url_part("path").alias("path"),
        "rule",
        coalesce("verdict", "mined_verdict", lit(ALLOW)).alias("verdict"),
        "tokens",
        "confidence",
    )


def match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return ``(url, rule, verdict)`` for each distinct URL that matches a listed rule ``(host, path, verdict)``.

    A rule matches by path prefix on its host and all subdomains. The longest rule takes precedence, with ties broken
    by the longer host, then by ``block``. Rules containing a null are ignored. If the list is too large to
    broadcast, skewed domains such as ``com`` are salted for the join.
    """
    rules = listed_rules.select(
        _lower_ascii(col("host")).alias("domain"), col("path").alias("start"), "verdict"
    ).dropna()
    (max_depth,) = rules.agg(F.max(array_size(split("domain", r"\.")))).first()
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -n) for n in range(1, (max_depth or 1) + 1))
        )
    )
    parsed = urls.select(
        "url", _extract_host().alias("host"), _extract_url_part("path").alias("path")
    )
    probes = parsed.withColumn("domain", explode(domains))
    matches = join_lookup(
        probes, rules, ["domain"], spread_by="url", how="inner"
    ).filter(startswith("path", "start"))
    rule = concat("domain", "start")
    best_rule = F.max(
        struct(length(rule), length("domain"), "verdict", rule.alias("rule"))
    )
    return (
        matches.groupBy("url")
        .agg(best_rule.alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.95,
    min_urls: int = 3,
    max_tokens: int = 3,
    max_tree_depth: int = 12,
) -> DataFrame:
    """Mine and checkpoint rules ``(tokens, anchor, verdict, support, confidence)`` from ``(url, verdict)`` labels.

    A token is a lowercase alphanumeric run prefixed with its URL part, such as ``host:casino``. FP-growth finds
    frequent itemsets of up to ``max_tokens`` tokens. An itemset becomes a rule if the URLs that contain it and have
    the verdict meet ``min_urls``, ``min_support`` (as a fraction of all labelled URLs) and ``min_confidence`` (as a
    fraction of URLs containing it), and no sub-rule with one token fewer is at least as confident. ``anchor`` is
    the rule's rarest token.

    A URL template with n tokens has 2^n frequent subsets, so URLs with more than ``max_tree_depth`` frequent tokens
    are excluded from the FP-tree and mined with Apriori. This does not affect the result: support and confidence are
    computed over all tokens of all URLs. Duplicate labels count once, and verdicts other than ``allow`` and
    ``block`` are ignored.
    """
    labelled_urls = (
        labelled_urls.filter(col("verdict").isin(ALLOW, BLOCK))
        .select("url", "verdict")
        .dropna()
        .distinct()
    )
    labelled_urls = checkpoint_step(
        labelled_urls.select("url", (col("verdict") == BLOCK).alias("is_blocked"))
    )
    n_labelled = labelled_urls.count()
    min_count = max(math.ceil(min_support * n_labelled), min_urls, 1)

    url_tokens = labelled_urls.withColumn("token", explode(_tokenize_url()))
    frequent_tokens = count_by_key(url_tokens, "token", at_least=min_count)
    by_url = salted_join(url_tokens, frequent_tokens, ["token"], ["url"]).groupBy(
        "url", "is_blocked"
    )
    baskets = checkpoint_step(
        by_url.agg(sort_array(collect_list("token")).alias("held")).drop("url")
    )
    basket_counts = checkpoint_step(
        baskets.groupBy("held").agg(
            count("*").alias("n"), count_if("is_blocked").alias("n_blocked")
        )
    )

    # An itemset in ``min_count`` URLs occurs in over ``margin`` long baskets or at least ``min_count - margin`` short ones.
    is_long = array_size("held") > max_tree_depth
    n_long = basket_counts.filter(is_long).agg(F.sum("n")).first()[0] or 0
    margin = min(n_long, min_count // 2)
    itemsets = _mine_itemsets_fp_growth(
        baskets.filter(~is_long), min_count - margin, max_tokens
    )
    if n_long > margin:
        itemsets = itemsets.union(
            _mine_itemsets_apriori(
                basket_counts.filter(is_long), margin + 1, max_tokens
            )
        )

    itemset_tokens = itemsets.withColumn("token", explode("tokens"))
    anchor = F.min(struct("n_rows", "token"))["token"].alias("anchor")
    candidates = checkpoint_step(
        itemset_tokens.join(frequent_tokens, "token").groupBy("tokens").agg(anchor)
    )
    counts = _match_baskets(basket_counts, candidates).groupBy("tokens", "anchor")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("n_blocked").alias("n_blocked"))
    n_majority = greatest("n_blocked", col("n") - col("n_blocked"))
    rules = counts.filter(
        (n_majority >= min_count) & (n_majority / col("n") >= min_confidence)
    ).select(
        "tokens",
        "anchor",
        when(2 * col("n_blocked") > col("n"), BLOCK).otherwise(ALLOW).alias("verdict"),
        (n_majority / n_labelled).alias("support"),
        (n_majority / col("n")).alias("confidence"),
    )
    return checkpoint_step(_drop_redundant_rules(rules))


def match_mined_rules(urls: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Return ``(url, verdict, tokens, confidence)`` for each distinct URL containing all tokens of a mined rule.

    The most confident rule takes precedence, with ties broken by higher support, then fewer tokens, then ``block``.
    """
    best_rule = F.max(
        struct("confidence", "support", -array_size("tokens"), "verdict", "tokens")
    ).alias("best")
    matches = (
        _match_baskets(urls.select("url", _tokenize_url().alias("held")), mined_rules)
        .groupBy("url")
        .agg(best_rule)
    )
    return matches.select("url", "best.verdict", "best.tokens", "best.confidence")


def _mine_itemsets_fp_growth(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Use FP-growth to find itemsets that occur in at least ``min_count`` baskets, as sorted ``tokens`` arrays."""
    n_baskets = baskets.count()
    if n_baskets < min_count:
        return baskets.select(col("held").alias("tokens")).limit(0)
    # FP-growth rounds minSupport up to a count; subtract 0.5 so floating-point error cannot raise it by one.
    itemsets = (
        FPGrowth(itemsCol="held", minSupport=(min_count - 0.5) / n_baskets)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(array_size("items") <= max_tokens).select(
        sort_array("items").alias("tokens")
    )


def _mine_itemsets_apriori(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Use Apriori to find frequent itemsets in baskets weighted by URL count ``n``, adding one token per level."""
    levels = []
    matched_baskets = baskets.withColumn("tokens", array().cast("array<string>"))
    for _ in range(max_tokens):
        extensions = matched_baskets.withColumn("token", explode("held")).filter(
            "forall(tokens, earlier -> earlier < token)"
        )
        counts = extensions.groupBy(
            array_append("tokens", col("token")).alias("tokens")
        ).agg(F.sum("n").alias("n"))
        levels.append(
            checkpoint_step(counts.filter(col("n") >= min_count).select("tokens"))
        )
        matched_baskets = _match_baskets(
            baskets, levels[-1].withColumn("anchor", array_max("tokens"))
        )
    return reduce(lambda acc, level: acc.union(level), levels)


def _match_baskets(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join baskets to rules on the anchor token, keeping pairs where the basket contains all of the rule's tokens.

    Anchors are frequent by definition, so the rules are broadcast if small enough and the join is salted otherwise.
    """
    probes = baskets.withColumn("anchor", explode("held"))
    candidates = join_lookup(
        probes, rules, ["anchor"], spread_by=struct(*baskets.columns), how="inner"
    )
    return candidates.filter(array_size(array_except("tokens", "held")) == 0)


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    token_subsets = explode(
        transform("tokens", lambda token: array_remove("tokens", token))
    )
    sub_rules = rules.select(
        col("tokens").alias("shorter"), col("confidence").alias("to_beat")
    )
    redundant_rules = (
        rules.withColumn("shorter", token_subsets)
        .join(sub_rules, "shorter")
        .filter("confidence <= to_beat")
    )
    return rules.join(redundant_rules.select("tokens"), "tokens", "anti")


def _extract_url_part(part: str) -> Column:
    return regexp_extract("url", _URL_PATTERN, _URL_PARTS.index(part) + 1)


def _extract_host() -> Column:
    return _lower_ascii(_extract_url_part("host"))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _tokenize_url() -> Column:
    def tokenize_part(part: str) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(part)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(concat(*map(tokenize_part, _URL_PARTS)))
