"""Deduplicate redelivered transactions and merge late-arriving fraud reports into the labelled history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from fraudspark.functions.columns import has_label
from fraudspark.operators.lookups import join_lookup
from fraudspark.schema import ID, LABEL


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Return one row per transaction, assuming rows with the same id are exact duplicates."""
    return feed.dropDuplicates([ID])


def report_ordering_struct() -> Column:
    """Return a struct whose maximum is the latest report, with ties broken by the highest report id.

    A report with a null timestamp sorts as the earliest.
    """
    return struct("reported_at", "report_id", LABEL)


def get_latest_labels(reports: DataFrame) -> DataFrame:
    """Return the latest reported label for each transaction, ignoring reports without a 0/1 label."""
    return (
        reports.filter(has_label())
        .groupBy(ID)
        .agg(F.max(report_ordering_struct())[LABEL].alias(LABEL))
    )


def label_feed(feed: DataFrame, reports: DataFrame) -> DataFrame:
    """Join the deduplicated feed to the latest labels, dropping unlabelled transactions."""
    return deduplicate_feed(feed).join(get_latest_labels(reports), ID)


def get_unseen_labelled_feed(
    history: DataFrame, feed: DataFrame, reports: DataFrame
) -> DataFrame:
    """Apply :func:`label_feed` and exclude transactions in the history, which a model may already have seen."""
    return label_feed(feed, reports).join(history.select(ID), ID, "left_anti")


def merge_labels(history: DataFrame, feed: DataFrame, labels: DataFrame) -> DataFrame:
    """Upsert into the history: update existing labels and insert newly labelled feed transactions.

    ``action`` records whether a row was ``kept``, ``relabelled`` or ``inserted``. For a transaction in both
    tables, the history's values take precedence. A small label table is broadcast to avoid shuffling the history.
    """
    joined_df = join_lookup(
        history, labels.select(ID, col(LABEL).alias("verdict")), [ID]
    )
    new_label = col("verdict")
    action = when(
        new_label.isNull() | new_label.eqNullSafe(col(LABEL)), "kept"
    ).otherwise("relabelled")
    updated_df = joined_df.withColumns(
        {LABEL: coalesce(new_label, LABEL), "action": action}
    ).select(*history.columns, "action")

    unmatched_labels_df = labels.select(ID, LABEL).join(
        joined_df.filter(new_label.isNotNull()).select(ID), ID, "left_anti"
    )
    inserts_df = (
        deduplicate_feed(feed)
        .drop(LABEL)
        .join(unmatched_labels_df, ID)
        .withColumn("action", lit("inserted"))
    )
    return updated_df.unionByName(
        inserts_df.select(*set(inserts_df.columns) & set(updated_df.columns)),
        allowMissingColumns=True,
    )
