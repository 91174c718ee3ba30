"""Exact substring deduplication using suffix arrays and longest previous factors.

A full suffix array would be many times the size of the corpus, so only the parts that can contain a duplicate are
built. A *window* is a substring of the minimum match length. Its *anchor* is the half-length substring with the
smallest hash, so equal windows share an anchor. Consecutive windows with the same anchor form a *segment* (also
called a piece). This partitions the suffix array by anchor, and most of it can be skipped:

1. Segments whose anchor occurs only once contain no duplicates and are dropped.
2. Identical segments, which make up the interior of long duplicates, are deduplicated by hash, keeping the first.
3. The distinct segments of each anchor are fetched and suffix-sorted. A window covered by its longest previous
   factor is a later occurrence, and the factor's source is an earlier one.
4. If an anchor has too many distinct segments for one task, they are exploded into windows and handled as in step 2.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from fraudspark.llm.batches import Columns, map_groups, map_texts, apply_to_columns
from fraudspark.llm.hashing import hash_ngrams, mix64, winnow
from fraudspark.llm.previous_factors import (
    common_prefix_lengths,
    longest_previous_factors,
    build_suffix_arrays,
)
from fraudspark.llm.ragged import Ragged, ranges, run_starts
from fraudspark.llm.tables import (
    ROW_KEY,
    ROW_KEY_FIELD,
    join_to_documents,
    count_by_key,
    salted_join,
    checkpoint_step,
    row_key,
    unpack_doc_with_columns,
)

MIN_BYTES = 400
SEGMENTS_PER_TASK = 2**15
WINDOWS_AT_ONCE = 2**19

_SPAN_SCHEMA = f"{ROW_KEY_FIELD}, start int, end int"
_POSITION_COLUMNS = [ROW_KEY, "start"]


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, keep_first: bool = True
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls first), then by offset. If ``keep_first`` is false, the first
    occurrence is removed too. Matches are computed on the original input. They may overlap or occur within one
    document, but never cross document boundaries.

    Returns every row and column of ``docs`` with ``kept_bytes``, ``removed_spans`` (the maximal removed ranges as
    ``start`` and exclusive ``end``) and ``text`` set to the remaining text, with U+FFFD for partially removed
    characters. Null text is treated as empty. Duplicate rows match each other but neither counts as later, so both
    keep their text with ``keep_first`` and both lose it otherwise.
    """
    spans = find_duplicate_spans(docs, min_bytes)
    spans = spans.filter("is_later") if keep_first else spans
    sorted_spans = sort_array(collect_set(struct("start", "end")))
    removals = checkpoint_step(
        spans.groupBy(ROW_KEY).agg(
            sorted_spans["start"].alias("starts"), sorted_spans["end"].alias("ends")
        )
    )

    result_type = "struct<kept: binary, spans: array<struct<start: int, end: int>>>"
    result = apply_to_columns(
        docs.sparkSession, _remove_spans, result_type, "doc.text", "starts", "ends"
    )
    return unpack_doc_with_columns(
        join_to_documents(docs, removals).withColumn("result", result),
        text=make_valid_utf8(col("result.kept").cast("string")),
        kept_bytes=col("result.kept"),
        removed_spans=col("result.spans"),
    )


def find_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    pieces_per_task: int = SEGMENTS_PER_TASK,
) -> DataFrame:
    """Return spans ``(row_key, start, end, is_later)`` that together cover exactly the duplicated windows.

    Spans may overlap. Those flagged ``is_later`` cover exactly the windows that have an earlier occurrence.
    """
    if min_bytes < 2:
        raise ValueError(f"min_bytes must be at least 2, not {min_bytes}")
    texts = docs.select(row_key(), "text")
    schema = f"{_SPAN_SCHEMA}, lead int, anchor long, content long, copies int"
    all_segments = checkpoint_step(
        map_texts(texts, partial(_split_into_segments, min_bytes), schema)
    )
    intra_doc_spans = all_segments.filter("copies = 0").select(
        *_POSITION_COLUMNS, "end", lit(True).alias("is_later")
    )
    segments = all_segments.filter("copies > 0")

    repeated_anchors = checkpoint_step(
        segments.groupBy("anchor")
        .agg(F.sum("copies").alias("n_rows"))
        .filter("n_rows > 1")
    )
    duplicate_spans, distinct_segments = _deduplicate_segments(
        salted_join(segments, repeated_anchors, ["anchor"], _POSITION_COLUMNS).drop(
            "n_rows"
        )
    )

    candidate_anchors = count_by_key(distinct_segments, "anchor", at_least=2)
    candidates = _with_bytes(
        salted_join(
            distinct_segments, candidate_anchors, ["anchor"], _POSITION_COLUMNS
        ),
        texts,
    )
    is_skewed = col("n_rows") > pieces_per_task
    find_factor_spans = partial(_previous_factor_spans, min_bytes)
    factor_spans = map_groups(
        candidates.filter(~is_skewed),
        ["anchor", *_POSITION_COLUMNS],
        find_factor_spans,
        f"{_SPAN_SCHEMA}, is_later boolean",
    )
    spans = intra_doc_spans.union(duplicate_spans).union(factor_spans)
    if candidate_anchors.filter(is_skewed).count():
        spans = spans.union(
            _deduplicate_segments(
                _explode_windows(candidates.filter(is_skewed), min_bytes)
            )[0]
        )
    return spans


def _deduplicate_segments(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of all duplicated segments, and the first occurrence of each distinct segment."""
    pieces = checkpoint_step(pieces)
    dedup_keys = ["anchor", "content"]
    location = struct(*_POSITION_COLUMNS, "end", "lead")
    groups = checkpoint_step(
        pieces.groupBy(dedup_keys).agg(
            F.min(location).alias("first"), F.sum("copies").alias("n_rows")
        )
    )
    duplicates = salted_join(
        pieces, groups.filter("n_rows > 1"), dedup_keys, _POSITION_COLUMNS
    )
    return duplicates.select(
        *_POSITION_COLUMNS, "end", (location > col("first")).alias("is_later")
    ), groups.select("anchor", "first.*")


def _explode_windows(pieces: DataFrame, min_bytes: int) -> DataFrame:
    return pieces.withColumn(
        "shift", expr(f"explode(sequence(0, end - start - {min_bytes}))")
    ).selectExpr(
        ROW_KEY,
        "start + shift AS start",
        f"start + shift + {min_bytes} AS end",
        "lead - shift AS lead",
        "anchor",
        f"xxhash64(substring(bytes, shift + 1, {min_bytes})) AS content",
        "1 AS copies",
    )


def _with_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    fields = "start int, end int, lead int, anchor long, n_rows long"
    field_names = [field.split()[0] for field in fields.split(",")]

    def extract_bytes(batch: pa.RecordBatch) -> Columns:
        data = batch["text"].cast(pa.binary()).to_pylist()
        doc_indices = np.repeat(np.arange(len(batch)), batch["pieces"].value_lengths())
        segment_columns = dict(zip(field_names, batch["pieces"].flatten().flatten()))
        spans = zip(
            doc_indices,
            segment_columns["start"].to_numpy(),
            segment_columns["end"].to_numpy(),
        )
        segment_bytes = [data[doc_index][start:end] for doc_index, start, end in spans]
        return {
            ROW_KEY: batch[ROW_KEY].take(doc_indices),
            **segment_columns,
            "bytes": segment_bytes,
        }

    segments_by_doc = pieces.groupBy(ROW_KEY).agg(
        collect_list(struct(*field_names)).alias("pieces")
    )
    source_docs = texts.join(segments_by_doc, ROW_KEY).dropDuplicates([ROW_KEY])
    return checkpoint_step(
        map_texts(
            source_docs, extract_bytes, f"{ROW_KEY_FIELD}, {fields}, bytes binary"
        )
    )


def _split_into_segments(min_bytes: int, batch: pa.RecordBatch) -> Columns:
    """Return one row per segment, with its anchor offset (``lead``) and count within the document (``copies``).

    Duplicates within a document are resolved here so that periodic text does not produce a row per period.
    Each run of consecutive duplicates is collapsed into one row with ``copies = 0``.
    """
    texts = Ragged.of_bytes(batch["text"])
    chunks = (
        _find_anchored_segments(texts, chunk_start, min_bytes)
        for chunk_start in range(0, len(texts.values) + 1, WINDOWS_AT_ONCE)
    )
    starts, ends, anchor_offsets, anchors = map(np.concatenate, zip(*chunks))
    doc_indices = texts.owners_at(starts)

    data = memoryview(texts.values)
    spans = zip(starts.tolist(), ends.tolist())
    content_hashes = np.array(
        [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans], np.uint64
    )
    _, first_indices, counts = np.unique(
        content_hashes + mix64(doc_indices.view(np.uint64)),
        return_index=True,
        return_counts=True,
    )
    copies = np.zeros(len(starts), int)
    copies[first_indices] = counts

    rows = run_starts(doc_indices, np.where(copies > 0, starts, -1))
    doc_offsets = texts.offsets[doc_indices[rows]]
    return {
        ROW_KEY: batch[ROW_KEY].take(doc_indices[rows]),
        "start": starts[rows] - doc_offsets,
        "end": np.maximum.reduceat(ends, rows) - doc_offsets,
        "lead": anchor_offsets[rows],
        "anchor": anchors[rows],
        "content": content_hashes[rows].view(np.int64),
        "copies": copies[rows],
    }


def _find_anchored_segments(
    texts: Ragged, chunk_start: int, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the starts, ends, anchor offsets and anchor hashes of the segments in one chunk of windows."""
    chunk = texts.between(chunk_start, chunk_start + WINDOWS_AT_ONCE + min_bytes - 1)
    ngram_hashes = hash_ngrams(
        mix64(np.arange(256, dtype=np.uint64))[chunk.values], min_bytes // 2
    )
    windows = chunk.windows(min_bytes).values
    anchors = winnow(ngram_hashes, min_bytes - min_bytes // 2 + 1)[windows]
    first_indices = run_starts(anchors)
    starts = windows[first_indices]
    anchors = anchors[first_indices]
    ends = starts + np.diff(first_indices, append=len(windows)) + min_bytes - 1
    return (
        chunk_start + starts,
        chunk_start + ends,
        anchors - starts,
        ngram_hashes[anchors].view(np.int64),
    )


def _previous_factor_spans(min_bytes: int, pieces: pa.Table) -> Columns:
    """Find earlier and later occurrences of duplicated windows in segments sorted by position within each anchor.

    Segments are stored as matrix rows with their anchors aligned, so equal windows start in the same column.
    """
    data = Ragged.of_bytes(pieces["bytes"])
    anchor_offsets = pieces["lead"].to_numpy()
    first_columns = anchor_offsets.max() - anchor_offsets
    last_columns = first_columns + data.lengths - min_bytes
    n_columns = int(last_columns.max()) + 1
    columns = np.arange(n_columns + min_bytes - 1)
    matrix = np.zeros((len(pieces), len(columns)), np.uint8)
    matrix[
        (columns >= first_columns[:, None])
        & (columns < last_columns[:, None] + min_bytes)
    ] = data.values

    earlier_mask, later_mask = masks = np.zeros((2, len(pieces), n_columns), bool)
    for column, order in build_suffix_arrays(matrix, n_columns):
        rows = order[((first_columns <= column) & (column <= last_columns))[order]]
        lengths, sources = longest_previous_factors(
            rows, common_prefix_lengths(matrix[rows, column : column + min_bytes])
        )
        later_mask[rows[lengths == min_bytes], column] = True
        earlier_mask[sources[lengths == min_bytes], column] = True

    # All windows in a segment overlap, so its first and last matches bound a single span.
    is_later, rows = np.nonzero(masks.any(axis=2))
    match_mask = masks[is_later, rows]
    base_offsets = pieces["start"].to_numpy()[rows] - first_columns[rows]
    return {
        ROW_KEY: pieces[ROW_KEY].take(rows),
        "start": base_offsets + match_mask.argmax(axis=1),
        "end": base_offsets
        + n_columns
        - 1
        - match_mask[:, ::-1].argmax(axis=1)
        + min_bytes,
        "is_later": is_later.astype(bool),
    }


def _remove_spans(column: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans and remove them from each text. Spans must be sorted by start."""
    texts, starts = Ragged.of_bytes(column), Ragged.of_lists(starts)
    doc_indices = starts.owners()
    doc_offsets = texts.offsets[doc_indices]
    starts, ends = doc_offsets + starts.values, np.maximum.accumulate(
        doc_offsets + Ragged.of_lists(ends).values
    )
    first_indices = run_starts(doc_indices, np.cumsum(starts > np.roll(ends, 1)))
    starts, ends, doc_offsets = (
        starts[first_indices],
        np.maximum.reduceat(ends, first_indices),
        doc_offsets[first_indices],
    )

    keep_mask = np.ones(len(texts.values), bool)
    keep_mask[ranges(starts, ends - starts).values] = False
    bounds = [
        (positions - doc_offsets).astype(np.int32) for positions in (starts, ends)
    ]
    spans = Ragged.of_owners(
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
        doc_indices[first_indices],
        texts.n_sequences,
    )
    return pa.StructArray.from_arrays(
        [texts.keep(keep_mask).to_bytes(), spans.to_lists()], ["kept", "spans"]
    )
