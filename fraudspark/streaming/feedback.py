"""Streaming jobs that use fraud reports to track each transaction's current label and evaluate model predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fraudspark.functions.columns import to_indicator, has_label
from fraudspark.models.bundle import RANDOM_FOREST, SavedModelBundle
from fraudspark.operators.labels import report_ordering_struct
from fraudspark.operators.metrics import CONFUSION_CELLS, with_precision_recall_f1
from fraudspark.schema import ID, LABEL
from fraudspark.sources.ranged_table import RangePartitionedTable
from fraudspark.sources.versions import VersionedFolder
from fraudspark.streaming.jobs import (
    StreamJob,
    add_to_totals,
    deduplicate_stream,
    upsert_events,
    empty_like,
)


def current_label_table(reports_df: DataFrame, output_path: str) -> StreamJob:
    """Maintain the latest label for each transaction. A late-arriving older report does not overwrite it."""
    deduplicated_df = deduplicate_stream(reports_df.filter(has_label()), "report_id")
    events_df = deduplicated_df.select(
        ID,
        report_ordering_struct().alias("current"),
        lit(1).cast("bigint").alias("n_reports"),
    )
    labels_table = RangePartitionedTable(
        reports_df.sparkSession, f"{output_path}/table"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_events(
            labels_table,
            batch_id,
            batch_df,
            [F.max("current").alias("current"), F.sum("n_reports").alias("n_reports")],
        )

    def read_labels() -> DataFrame:
        labels_df = (
            labels_table.read() if labels_table.exists() else empty_like(events_df)
        )
        return labels_df.select(
            ID, f"current.{LABEL}", "current.report_id", "n_reports"
        )

    return StreamJob(
        reports_df.sparkSession,
        events_df.writeStream.outputMode("update").foreachBatch(process_batch),
        output_path,
        read_labels,
    )


def daily_confusion(
    feed_df: DataFrame,
    reports_df: DataFrame,
    bundle: SavedModelBundle,
    output_path: str,
    model_name: str = RANDOM_FOREST,
) -> StreamJob:
    """Maintain a model's confusion matrix per received date. Transactions and reports may arrive in any order.

    A transaction's state is the column-wise maximum of its events, so duplicates and ordering do not affect it.
    Each batch retracts the affected transactions from their previous cells and adds them to their new ones.
    """
    spark = feed_df.sparkSession
    predictions_df = bundle.scored(feed_df, model_name).selectExpr(
        ID, "date(received_at) AS received_date", "prediction"
    )
    labels_df = reports_df.filter(has_label()).select(
        ID, report_ordering_struct().alias("report")
    )
    events_df = predictions_df.unionByName(labels_df, allowMissingColumns=True)
    state_aggregates = [
        F.max(name).alias(name) for name in events_df.columns if name != ID
    ]
    outcomes_table = RangePartitionedTable(spark, f"{output_path}/outcomes")
    totals_folder = VersionedFolder(spark, f"{output_path}/table")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = upsert_events(outcomes_table, batch_id, batch_df, state_aggregates)
        previous_df = outcomes_table.find(updates_df, before=batch_id) or empty_like(
            updates_df
        )
        current_df = (
            updates_df.unionByName(previous_df).groupBy(ID).agg(*state_aggregates)
        )
        add_to_totals(
            totals_folder,
            batch_id,
            "received_date",
            _cells(current_df, 1).unionByName(_cells(previous_df, -1)),
        )

    def read_confusion_matrix() -> DataFrame:
        return with_precision_recall_f1(
            totals_folder.read_table()
            if totals_folder.latest()
            else _cells(empty_like(events_df), 1)
        ).drop("f1_score")

    return StreamJob(
        spark,
        events_df.writeStream.foreachBatch(process_batch),
        output_path,
        read_confusion_matrix,
    )


def _cells(outcomes_df: DataFrame, sign: int) -> DataFrame:
    """Return each scored transaction with ``sign`` in its confusion matrix cell (or ``n_pending``) and 0 elsewhere."""
    cell_index = 2 * col(f"report.{LABEL}") + col("prediction")
    cell_conditions: dict[str, Column] = {
        name: cell_index == index for index, name in enumerate(CONFUSION_CELLS)
    }
    cell_conditions["n_pending"] = cell_index.isNull()
    counts = [
        (sign * to_indicator(condition)).cast("bigint").alias(name)
        for name, condition in cell_conditions.items()
    ]
    return outcomes_df.dropna(subset=["prediction"]).select("received_date", *counts)
