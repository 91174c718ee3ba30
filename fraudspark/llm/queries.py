"""Queries that run each corpus operator on a full table in a data folder and summarise it as counts and digests."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    zeroifnull,
)

from fraudspark.llm import warc
from fraudspark.llm.batches import apply_to_columns
from fraudspark.llm.bpe import ByteBpe
from fraudspark.llm.decontamination import find_contamination
from fraudspark.llm.exact_dedup import find_exact_duplicates
from fraudspark.llm.jaccard_join import JaccardJoin
from fraudspark.llm.language_id import LanguageProfiles
from fraudspark.llm.line_dedup import remove_boilerplate
from fraudspark.llm.quality import score_quality
from fraudspark.llm.suffix_dedup import remove_duplicate_substrings
from fraudspark.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    match_listed_rules,
    mine_rules,
)
from fraudspark.runtime import new_scratch_path, create_local_dataframe
from fraudspark.sources.tables import DataFolder

# Curated URL rules as (host, path prefix, verdict).
URL_LIST = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels are never used for training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by linking those with at least 80% Jaccard similarity on 5-word shingles."""
    components = JaccardJoin.of(
        DataFolder(spark, data_dir).table("documents")
    ).components()
    return components.select("doc_id", "n_shingles", "component_id")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    tokenizer = ByteBpe.load()
    decoded = tokenizer.decode(
        tokenizer.encode(
            DataFolder(spark, data_dir).table("documents").select("doc_id", "text")
        )
    )
    return decoded.select(
        "doc_id",
        array_size("token_ids").cast("long").alias("n_tokens"),
        apply_to_columns(spark, _hash_token_ids, "string", "token_ids").alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of every duplicated 400-byte substring and summarise the result per document."""
    documents = DataFolder(spark, data_dir).table("documents")
    docs_with_size = documents.select(
        "doc_id", "text", zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
    )
    return remove_duplicate_substrings(docs_with_size, keep_first=False).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        array_size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives and read them back, resolving revisit records to their original payloads."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(DataFolder(spark, data_dir).table("pages"), archive_dir)
    records = warc.read_records(spark, archive_dir).selectExpr(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        "payload_bytes",
        "payload_sha1",
        "IF(record_type = 'metadata', payload, NULL) AS payload",
    )
    payload_record = coalesce("original", "response")
    return warc.assemble_captures(records).select(
        warc.extract_page_id("metadata").alias("page_id"),
        payload_record["payload_bytes"].alias("payload_bytes"),
        payload_record["payload_sha1"].alias("payload_digest"),
        "response.record_type",
        warc.extract_page_id("original_metadata").alias("refers_to"),
        (1 + array_size("requests") + array_size("metadata")).alias("n_records"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and summarise the matching items."""
    data = DataFolder(spark, data_dir)
    return find_contamination(data.table("documents"), data.table("benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page, using URLs matched by the curated rules as labels to mine rules for the rest."""
    pages = DataFolder(spark, data_dir).table("pages")
    curated_rules = create_local_dataframe(
        spark, URL_LIST, "host string, path string, verdict string"
    )
    classified = classify_urls(
        pages, curated_rules, mine_rules(match_listed_rules(pages, curated_rules))
    )
    mined_rule = array_join("tokens", " ").alias("mined_rule")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", mined_rule, "confidence"
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 2% of the documents from the same source."""
    return remove_boilerplate(
        DataFolder(spark, data_dir)
        .table("documents")
        .select("doc_id", "source", "text")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the document to keep in each group of texts that differ only in whitespace."""
    return find_exact_duplicates(DataFolder(spark, data_dir).table("documents"))


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document using profiles fitted on the training split."""
    documents = DataFolder(spark, data_dir).table("documents")
    predictions = LanguageProfiles.fit(documents.filter(~is_held_out())).predict(
        documents.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document using a ranker fitted on the training split's labels."""
    data = DataFolder(spark, data_dir)
    scores = score_quality(
        data.table("documents"), data.table("labels").filter(~is_held_out())
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in lists
        ],
        pa.string(),
    )
