"""Benchmark decontamination by winnowing: join corpus and benchmark on sparse fingerprints, then extend the matches."""

import string
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    inline,
    sequence,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from fraudspark.llm.batches import Columns, map_texts
from fraudspark.llm.hashing import Words, hash_ngrams, mix64, winnow
from fraudspark.llm.ragged import Ragged, ranges, run_starts
from fraudspark.llm.sieve import Sieve
from fraudspark.llm.tables import (
    ROW_KEY,
    ROW_KEY_FIELD,
    count_by_key,
    salted_join,
    checkpoint_step,
    row_key,
)

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters + string.digits
)

# ``words`` spans all windows that selected the fingerprint. ``start`` is the word offset of that span in the text,
# and ``lead`` is the offset of the fingerprinted n-gram within the span.
_FINGERPRINT_TYPE = (
    "struct<hash: long, window: int, start: int, lead: int, words: array<binary>>"
)
_FINGERPRINTS_SCHEMA = f"n_words long, fingerprints array<{_FINGERPRINT_TYPE}>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 8,
    min_percent: int = 5,
) -> DataFrame:
    """Find every occurrence in ``docs`` of ``window`` consecutive words of a ``benchmark`` item ``(item_id, text)``.

    Returns one row per row of ``docs``, with ``row_key``, ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions
    of the matched words), ``n_hit``, ``item_ids`` (sorted as strings) and ``contaminated``, which is true if there is
    a match and at least ``min_percent`` percent of the words are matched.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A non-empty item with fewer than
    ``window`` words is treated as a single window. A null text has no words. Duplicate item ids are listed once, and
    items with a null id still match but are not listed. Duplicate rows get identical results; other columns are
    ignored.

    Each window is fingerprinted by the minimum hash of its n-grams of ``gram`` words, so matching windows always share
    a fingerprint. Candidate matches are extended in both directions by comparing the actual words, which makes the
    result exact. The corpus is scanned once. Only fingerprints that pass a bounded-size prefilter are shuffled, never
    the full text. Fingerprints shared by many documents are salted to avoid join skew.
    """
    if not 0 < gram <= window:
        raise ValueError(
            f"gram must be between 1 and the window of {window} words, not {gram}"
        )
    items = benchmark.select(col("item_id").cast("string"), "text")
    items = map_texts(
        items,
        partial(_fingerprint_items, window, gram),
        f"item_id string, {_FINGERPRINTS_SCHEMA}",
    )
    item_fingerprints = checkpoint_step(
        items.select("item_id", inline("fingerprints")).distinct()
    )
    windows = sorted(
        row.window for row in item_fingerprints.select("window").distinct().collect()
    )

    scan = partial(
        _fingerprint_documents,
        windows or [window],
        gram,
        Sieve.of(item_fingerprints, "hash"),
    )
    scanned = checkpoint_step(
        map_texts(
            docs.select(row_key(), "text"),
            scan,
            f"{ROW_KEY_FIELD}, {_FINGERPRINTS_SCHEMA}",
        )
    )
    matches = _extend_matches(
        scanned.select(ROW_KEY, inline("fingerprints")), item_fingerprints
    )

    spans = sort_array(collect_set(struct("first", "last")))
    hit_words = array_distinct(
        flatten(transform(spans, lambda span: sequence(span["first"], span["last"])))
    )
    hits = matches.groupBy(ROW_KEY).agg(
        hit_words.alias("hits"), sort_array(collect_set("item_id")).alias("items")
    )
    n_hit = zeroifnull(array_size("hits")).cast("long")
    return (
        scanned.drop("fingerprints")
        .join(hits, ROW_KEY, "left")
        .select(
            ROW_KEY,
            f"{ROW_KEY}.doc_id",
            "n_words",
            coalesce("hits", array()).alias("hit_words"),
            n_hit.alias("n_hit"),
            coalesce("items", array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def _extend_matches(doc_df: DataFrame, item_df: DataFrame) -> DataFrame:
    """Join document and item fingerprints, then extend each match over the surrounding equal words.

    Returns ``(row_key, item_id, first, last)`` for matches that span at least one full window.
    """

    def common_prefix_length(template: str) -> Column:
        left = template.format("doc")
        right = template.format("item")
        return expr(
            f"int(array_position(zip_with({left}, {right}, (a, b) -> a <=> b) || array(false), false)) - 1"
        )

    n_backward = common_prefix_length("reverse(slice({0}.words, 1, {0}.lead))")
    n_forward = common_prefix_length("slice({0}.words, {0}.lead + 1, size({0}.words))")
    position = col("doc.start") + col("doc.lead")
    keys = ["hash", "window"]
    items = item_df.select(
        *keys, "item_id", struct("lead", "words").alias("item")
    ).join(count_by_key(doc_df, *keys), keys)
    doc_df = doc_df.select(
        *keys, ROW_KEY, struct("start", "lead", "words").alias("doc")
    )
    pairs = salted_join(doc_df, checkpoint_step(items), keys, [ROW_KEY, "doc.start"])
    span_cols = (position - n_backward).alias("first"), (
        position + n_forward - 1
    ).alias("last")
    return pairs.filter(n_backward + n_forward >= col("window")).select(
        ROW_KEY, "item_id", *span_cols
    )


def _fingerprint_items(window: int, gram: int, batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"], SEPARATORS)
    hashes = words.hashes()
    window_sizes = np.clip(words.starts.lengths, 1, window)
    tables = []
    for size in np.unique(window_sizes).tolist():
        starts = words.starts.windows(size)
        tables.append(
            _select_fingerprints(
                words,
                hashes,
                starts.values[window_sizes[starts.owners()] == size],
                size,
                gram,
            )
        )
    return {"item_id": batch["item_id"], **_group_by_text(words, tables)}


def _fingerprint_documents(
    windows: Sequence[int], gram: int, sieve: Sieve, batch: pa.RecordBatch
) -> Columns:
    words = Words.of(batch["text"], SEPARATORS)
    hashes = words.hashes()
    tables = [
        _select_fingerprints(
            words, hashes, words.starts.windows(size).values, size, gram, sieve
        )
        for size in windows
    ]
    return {ROW_KEY: batch[ROW_KEY], **_group_by_text(words, tables)}


def _select_fingerprints(
    words: Words,
    hashes: np.ndarray,
    starts: np.ndarray,
    window: int,
    gram: int,
    sieve: Sieve | None = None,
) -> pa.Table:
    """Apply winnowing to the windows at ``starts``. Adjacent windows selecting the same n-gram share a fingerprint."""
    gram = min(gram, window)
    ngram_hashes = hash_ngrams(hashes, gram)
    selected = winnow(ngram_hashes, window - gram + 1)[starts]
    first_windows = run_starts(selected)
    n_windows = np.diff(first_windows, append=len(starts))
    # The high bits of minimum hashes are biased towards zero, so rehash them for a uniform distribution.
    keys = mix64(ngram_hashes[selected[first_windows]]).view(np.int64)
    if sieve:
        is_candidate = sieve.passes(keys)
        first_windows = first_windows[is_candidate]
        n_windows = n_windows[is_candidate]
        keys = keys[is_candidate]

    context = ranges(starts[first_windows], n_windows + window - 1)
    text_indices = words.starts.owners_at(starts[first_windows])
    return pa.table(
        {
            "owner": text_indices,
            "hash": keys,
            "window": np.full(len(keys), window),
            "start": starts[first_windows] - words.starts.offsets[text_indices],
            "lead": selected[first_windows] - starts[first_windows],
            "words": Ragged(words.spelled(context.values), context.offsets).to_lists(),
        }
    )


def _group_by_text(words: Words, tables: list[pa.Table]) -> Columns:
    table = pa.concat_tables(tables).sort_by("owner")
    fields = table.drop_columns("owner")
    structs = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in fields.columns], fields.column_names
    )
    grouped = Ragged.of_owners(
        structs, table["owner"].to_numpy(), words.starts.n_sequences
    )
    return {"n_words": words.starts.lengths, "fingerprints": grouped.to_lists()}
