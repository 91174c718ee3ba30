"""Boilerplate removal based on per-site line frequency, using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from fraudspark.llm.hashing import WHITE_SPACE
from fraudspark.llm.tables import (
    ROW_KEY,
    join_to_documents,
    count_by_key,
    salted_join,
    checkpoint_step,
    row_key,
    unpack_doc_with_columns,
)


def remove_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of a host's pages and on at least ``min_pages`` of them.

    Returns every row and column of ``docs``, with ``text`` cleaned and ``n_lines`` and ``n_lines_removed`` added.
    ``min_pages`` protects small sites, where every line has a high ratio.

    Lines are split on ``\\n`` and trimmed before comparison. A line is counted once per page, and all occurrences
    of a boilerplate line on that host are removed. Blank lines are always kept. Every row counts as a page,
    including duplicates and rows with null text, which stays null and has no lines. Rows with a null host are
    treated as one site. A page containing only boilerplate is returned with empty text.

    Counting uses only line hashes, and texts are shuffled once, by document. Skew from large hosts or very
    frequent lines is handled by pre-aggregation and salting.
    """
    join_key = row_key(host_col)
    lines = split("text", "\n")
    pages = checkpoint_step(
        docs.select(
            join_key,
            xxhash64(host_col).alias("site"),
            transform(lines, _line_hash).alias("hashes"),
        )
    )

    occurrences = pages.select(
        ROW_KEY, "site", posexplode("hashes").alias("place", "line")
    )
    boilerplate = _find_boilerplate_lines(pages, max_ratio, min_pages)
    matches = salted_join(
        occurrences, boilerplate, ["site", "line"], [ROW_KEY, "place"]
    )
    removals = matches.groupBy(ROW_KEY).agg(collect_set("place").alias("removed"))

    annotated_docs = join_to_documents(docs, removals, key=join_key).withColumn(
        "lines", split("doc.text", "\n")
    )
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "removed"
    )
    cleaned_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    return unpack_doc_with_columns(
        annotated_docs,
        text=when(col("removed").isNull(), col("doc.text")).otherwise(cleaned_text),
        n_lines=zeroifnull(array_size("lines")).cast("bigint"),
        n_lines_removed=zeroifnull(array_size("removed")).cast("bigint"),
    )


def _line_hash(line: Column) -> Column:
    trimmed = btrim(line, lit(WHITE_SPACE.decode()))
    return when(trimmed != "", xxhash64(trimmed))


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return ``(site, line, n_rows)`` for each boilerplate line, where ``n_rows`` counts the pages containing it."""
    page_lines = pages.select(
        "site", explode(array_distinct("hashes")).alias("line")
    ).dropna()
    line_counts = (
        page_lines.groupBy("site", "line")
        .agg(count("*").alias("n_pages"))
        .filter(col("n_pages") >= min_pages)
    )
    with_totals = salted_join(
        line_counts, count_by_key(pages, "site"), ["site"], ["line"]
    )
    frequent_lines = with_totals.filter(col("n_pages") / col("n_rows") > max_ratio)
    return checkpoint_step(
        frequent_lines.select("site", "line", col("n_pages").alias("n_rows"))
    )
