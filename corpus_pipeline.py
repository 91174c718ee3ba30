"""Pipeline from raw documents to training token ids: filter, clean, deduplicate, decontaminate and encode.

Every stage takes a session, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns, including extra
ones, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, char_length, coalesce, col, lit, struct

from fraudspark.llm.bpe import ByteBpe
from fraudspark.llm.decontamination import find_contamination
from fraudspark.llm.jaccard_join import JaccardJoin
from fraudspark.llm.line_dedup import remove_boilerplate
from fraudspark.llm.quality import score_quality
from fraudspark.llm.queries import is_held_out
from fraudspark.llm.tables import (
    ROW_KEY,
    join_to_documents,
    materialize_parquet,
    unpack_doc_with_columns,
    exclude_documents,
)
from fraudspark.sources.tables import DataFolder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    labels = DataFolder(spark, sf_dir).table("labels").filter(~is_held_out())
    return exclude_documents(docs, score_quality(docs, labels).filter("predicted = 0"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. No rows are dropped; null text stays null."""
    cleaned = remove_boilerplate(
        docs.select("doc_id", "source", "text", struct("*").alias("doc"))
    )
    return unpack_doc_with_columns(
        cleaned, text=col("text"), n_chars=char_length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate on id and text.

    Documents without words belong to no cluster and are kept. A document with a null id is also kept, unless it
    duplicates a document that has an id.
    """
    components = JaccardJoin.of(docs).components()
    duplicates = components.filter(
        "component_id IS NOT NULL AND doc_id IS DISTINCT FROM component_id"
    )
    canonical_docs = join_to_documents(docs, duplicates.select(ROW_KEY), "anti")
    return canonical_docs.dropDuplicates([ROW_KEY]).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Rows with null text are kept."""
    return exclude_documents(
        docs,
        find_contamination(docs, DataFolder(spark, sf_dir).table("benchmark")).filter(
            "contaminated"
        ),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a round-trip check per row. Null text is treated as empty."""
    tokenizer = ByteBpe.load()
    return tokenizer.decode(tokenizer.encode(docs.select("doc_id", "text"))).select(
        "doc_id",
        "token_ids",
        array_size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = DataFolder(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), name)
    return docs
