"""Per-document word shingle sets, sorted by exact document frequency in ascending order.

Texts are hash-partitioned into shards of a few megabytes. Each shard pre-aggregates its shingle counts and shuffles
them to hash buckets, which return totals only for shingles found in multiple documents. A very frequent shingle thus
costs one entry per shard. Most shingles are unique, cost four bytes and are never paired with a document ID.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64, zeroifnull

from fraudspark.llm.batches import Columns, make_table_builder, text_slices
from fraudspark.llm.hashing import WHITE_SPACE, Words, hash_ngrams, mix64
from fraudspark.llm.ragged import Ragged, run_starts
from fraudspark.llm.tables import ROW_KEY, ROW_KEY_FIELD, checkpoint_step, row_key
from fraudspark.runtime import get_parallelism

SHARD_BYTES = 4 * 2**20
ROW_BYTES = 64

_MESSAGE_SCHEMA = "shard int, bucket int, remainders binary, counts binary"
_SET_SCHEMA = (
    f"{ROW_KEY_FIELD}, size long, digest binary, n_prefix int, shared array<long>"
)


def build_ordered_shingle_sets(
    docs: DataFrame, width: int, threshold_percent: int
) -> DataFrame:
    """Checkpoint each document's ``row_key``, set ``size``, 128-bit set ``digest``, ``shared`` and ``n_prefix``.

    Two sets whose Jaccard similarity reaches ``threshold_percent`` share a shingle in their prefixes: the
    ``size - ceil(size * threshold_percent / 100) + 1`` rarest shingles of each. Shingles unique to one document sort
    first and are omitted. ``shared`` lists the remaining hashes, of which ``n_prefix`` are in the prefix, and is
    empty if ``n_prefix`` is zero.
    """
    n_tasks = get_parallelism(docs.sparkSession)
    (n_bytes,) = docs.agg(F.sum(zeroifnull(octet_length("text")) + ROW_BYTES)).first()
    n_shards = max(math.ceil((n_bytes or 0) / SHARD_BYTES), n_tasks)

    def repartition_and_group(df: DataFrame, id_column: str) -> GroupedData:
        # Hash partitioning would assign several shards or buckets to some tasks and leave others idle.
        return df.repartitionById(n_tasks, id_column).groupBy(id_column)

    # Both passes over the texts reuse this shuffle.
    texts = docs.select(row_key(), "text")
    shards = repartition_and_group(
        texts.withColumn("shard", pmod(xxhash64(ROW_KEY), n_shards).cast("int")),
        "shard",
    )

    to_message_table = make_table_builder(_MESSAGE_SCHEMA)
    to_set_table = make_table_builder(_SET_SCHEMA)
    to_addresses = partial(_hashes_to_addresses, n_buckets=n_shards)
    partial_counts = shards.applyInArrow(
        lambda shard: to_message_table(
            _count_shard_shingles(shard, width, to_addresses)
        ),
        _MESSAGE_SCHEMA,
    )
    totals = repartition_and_group(partial_counts, "bucket").applyInArrow(
        lambda bucket: to_message_table(_sum_bucket_counts(bucket)), _MESSAGE_SCHEMA
    )
    cogrouped = shards.cogroup(repartition_and_group(totals, "shard"))
    return checkpoint_step(
        cogrouped.applyInArrow(
            lambda shard, messages: to_set_table(
                _order_shingles(shard, messages, width, threshold_percent, to_addresses)
            ),
            _SET_SCHEMA,
        )
    )


def hash_shingles(column: pa.ChunkedArray, width: int) -> Ragged:
    """Return each text's sorted, distinct ``width``-word shingle hashes. A shorter text's words form one shingle."""
    shingle_sets = []
    for text_slice in text_slices(column):
        words = Words.of(column[text_slice], WHITE_SPACE)
        hashes = words.hashes()
        shingles = hash_ngrams(hashes, width)
        for start, length in zip(
            words.starts.offsets.tolist(), words.starts.lengths.tolist()
        ):
            if length >= width:
                sorted_shingles = np.sort(shingles[start : start + length - width + 1])
                shingle_sets.append(sorted_shingles[run_starts(sorted_shingles)])
            else:
                shingle_sets.append(
                    hash_ngrams(hashes[start : start + length], max(length, 1))
                )
    return Ragged.of_lengths(
        np.concatenate(shingle_sets), np.fromiter(map(len, shingle_sets), int)
    )


def _hashes_to_addresses(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each hash to an address with the bucket ID in the high 32 bits and a remainder in the low 32 bits.

    The bucket count scales with the data, so the collision rate stays at about one shingle in 7,000. A collision
    only overestimates the shingle's frequency, and does so equally for all documents.
    """
    return ((hashes >> 32) * n_buckets >> 32 << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def _pack_messages(
    shards: np.ndarray, buckets: np.ndarray, remainders: np.ndarray, counts: np.ndarray
) -> Columns:
    """Pack consecutive entries with the same shard and bucket into one row."""
    group_starts = run_starts(shards, buckets)
    offsets = np.append(group_starts, len(counts))
    remainders, counts = (
        Ragged(values.astype(np.uint32), offsets).to_bytes()
        for values in (remainders, counts)
    )
    return {
        "shard": shards[group_starts],
        "bucket": buckets[group_starts],
        "remainders": remainders,
        "counts": counts,
    }


def _unpack_messages(
    messages: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    remainders, counts = (
        Ragged.of_bytes(messages[name], np.uint32) for name in ("remainders", "counts")
    )
    shards, buckets = (
        np.array(messages[name], np.int64).repeat(counts.lengths)
        for name in ("shard", "bucket")
    )
    return shards, buckets, remainders.values, counts.values


def _count_shard_shingles(
    shard: pa.Table, width: int, to_addresses: Callable
) -> Columns:
    addresses, counts = np.unique(
        to_addresses(hash_shingles(shard["text"], width).values), return_counts=True
    )
    return _pack_messages(
        np.full(len(counts), shard["shard"][0].as_py()),
        addresses >> 32,
        addresses,
        counts,
    )


def _sum_bucket_counts(bucket: pa.Table) -> Columns:
    shards, buckets, remainders, counts = _unpack_messages(bucket)
    shingle_ids, _ = pd.factorize(remainders)
    totals = np.minimum(np.bincount(shingle_ids, counts), np.iinfo(np.uint32).max)[
        shingle_ids
    ]
    is_shared = totals > 1
    return _pack_messages(
        shards[is_shared], buckets[is_shared], remainders[is_shared], totals[is_shared]
    )


def _order_shingles(
    shard: pa.Table,
    messages: pa.Table,
    width: int,
    threshold_percent: int,
    to_addresses: Callable,
) -> Columns:
    shingle_sets = hash_shingles(shard["text"], width)
    _, buckets, remainders, doc_freqs = _unpack_messages(messages)
    freq_indices = pd.Index(buckets << 32 | remainders).get_indexer(
        to_addresses(shingle_sets.values)
    )

    min_overlaps = np.maximum(-(-shingle_sets.lengths * threshold_percent // 100), 1)
    n_prefix = np.maximum(
        shingle_sets.keep(freq_indices >= 0).lengths - min_overlaps + 1, 0
    )
    keep_mask = (freq_indices >= 0) & np.repeat(n_prefix > 0, shingle_sets.lengths)
    shared = shingle_sets.keep(keep_mask)
    order = np.argsort(
        shared.owners() << 32 | doc_freqs[freq_indices[keep_mask]], kind="stable"
    )

    cumulative_sums = [
        np.cumulative_sum(hashes, include_initial=True)
        for hashes in (mix64(shingle_sets.values), mix64(~shingle_sets.values))
    ]
    digests = np.column_stack(
        [np.diff(sums[shingle_sets.offsets]) for sums in cumulative_sums]
    )
    return {
        ROW_KEY: shard[ROW_KEY],
        "size": shingle_sets.lengths,
        "digest": Ragged(digests.ravel(), 2 * np.arange(len(digests) + 1)).to_bytes(),
        "n_prefix": n_prefix,
        "shared": Ragged(
            shared.values[order].view(np.int64), shared.offsets
        ).to_lists(),
    }
