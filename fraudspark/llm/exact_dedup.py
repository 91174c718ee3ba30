"""Exact deduplication: count fingerprints with quotient filters, then compare bytes only for duplicate fingerprints."""

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    count,
    isnull,
    lit,
    sha2,
    struct,
    when,
    zeroifnull,
)

from fraudspark.llm.batches import Columns, map_batches, map_texts
from fraudspark.llm.hashing import WHITE_SPACE
from fraudspark.llm.quotient_filter import FILTER_SCHEMA, QuotientFilter
from fraudspark.llm.ragged import run_starts
from fraudspark.llm.sieve import Sieve
from fraudspark.llm.tables import salted_join, checkpoint_step

FINGERPRINTS_PER_SHARD = 2**16


def find_exact_duplicates(docs: DataFrame, ignored: bytes = WHITE_SPACE) -> DataFrame:
    """Group texts that are identical after removing the ASCII characters in ``ignored``.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of
    the normalised text). Each group keeps the text with the most code points, breaking ties by smallest ``doc_id``.

    Null text is treated as empty, and a null ``doc_id`` sorts last in ties. Duplicate rows are counted separately
    but get the same ``kept`` value because they share an id. Other columns are ignored.

    Fingerprints only select candidates for comparison, so hash collisions affect runtime but not correctness.
    Duplicates are pre-aggregated per partition, so even a very large group shuffles only one text per task.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"),
        "text",
        zeroifnull(char_length("text")).alias("n_chars"),
    )
    digests = checkpoint_step(
        map_texts(
            texts.drop("n_chars"),
            partial(_hash_documents, ignored),
            "doc_id long, fingerprint long, text_sha256 string",
        )
    )
    duplicate_filter = Sieve.of(
        checkpoint_step(find_duplicate_fingerprints(digests)), "fingerprint"
    )

    candidates = map_texts(
        texts,
        partial(_select_duplicate_candidates, ignored, duplicate_filter),
        "doc_id long, n_chars int, content binary",
    )
    sort_key = struct(-col("n_chars"), isnull("doc_id"), "doc_id")
    content_groups = candidates.groupBy("content").agg(
        count("*").alias("n_rows"), F.min(sort_key).alias("best")
    )
    duplicate_groups = checkpoint_step(
        content_groups.filter("n_rows > 1").select(
            sha2("content", 256).alias("text_sha256"), "n_rows", "best"
        )
    )

    keep_id = when(isnull("n_rows"), col("doc_id")).otherwise(col("best.doc_id"))
    return salted_join(
        digests, duplicate_groups, ["text_sha256"], ["doc_id"], "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("n_rows", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
    )


def find_duplicate_fingerprints(rows: DataFrame) -> DataFrame:
    """Return the ``fingerprint`` values that occur more than once in a checkpointed DataFrame.

    Each partition builds one quotient filter per fingerprint shard, and the filters are then merged by shard. The
    shard count is chosen to keep each merged filter to a few megabytes.
    """
    n_shards = max(math.ceil(rows.count() / FINGERPRINTS_PER_SHARD), 1)
    filters = map_batches(
        rows.select("fingerprint"),
        partial(_build_filters, n_shards),
        f"shard long, {FILTER_SCHEMA}",
    )
    return filters.groupBy("shard").applyInArrow(_merge_filters, "fingerprint long")


def _normalised(
    batch: pa.RecordBatch, ignored: bytes
) -> tuple[list[bytes], np.ndarray]:
    contents = [
        (text or b"").translate(None, ignored)
        for text in batch["text"].cast(pa.binary()).to_pylist()
    ]
    return contents, np.fromiter(
        map(xxhash.xxh3_64_intdigest, contents), np.uint64
    ).view(np.int64)


def _hash_documents(ignored: bytes, batch: pa.RecordBatch) -> Columns:
    contents, fingerprints = _normalised(batch, ignored)
    digests = [hashlib.sha256(content).hexdigest() for content in contents]
    return {
        "doc_id": batch["doc_id"],
        "fingerprint": fingerprints,
        "text_sha256": digests,
    }


def _select_duplicate_candidates(
    ignored: bytes, repeated: Sieve, batch: pa.RecordBatch
) -> Columns:
    contents, fingerprints = _normalised(batch, ignored)
    indices = np.flatnonzero(repeated.passes(fingerprints))
    candidate_contents = [contents[index] for index in indices]
    return {
        "doc_id": batch["doc_id"].take(indices),
        "n_chars": batch["n_chars"].take(indices),
        "content": candidate_contents,
    }


def _build_filters(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    column = pa.chunked_array([batch["fingerprint"] for batch in batches], pa.int64())
    if not len(column):
        return
    fingerprints, counts = np.unique(
        column.to_numpy().view(np.uint64), return_counts=True
    )
    shards = (fingerprints % n_shards).astype(np.int64)
    order = np.argsort(shards, kind="stable")
    shard_starts = run_starts(shards[order])
    filters = [
        QuotientFilter.build(fingerprints[indices], counts[indices])
        for indices in np.split(order, shard_starts[1:])
    ]
    yield {
        "shard": shards[order[shard_starts]],
        **dict(zip(QuotientFilter._fields, zip(*filters))),
    }


def _merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged = QuotientFilter.build(*np.empty((2, 0), np.uint64))
    for batch in batches:
        batch_filters = (
            QuotientFilter(**row)
            for row in batch.select(QuotientFilter._fields).to_pylist()
        )
        merged = QuotientFilter.merge([merged, *batch_filters])
    fingerprints, counts = merged.entries()
    yield pa.record_batch({"fingerprint": fingerprints[counts > 1].view(np.int64)})
