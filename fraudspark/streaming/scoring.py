"""Score the streaming transaction feed with saved models."""

from pyspark.sql import DataFrame

from fraudspark.models.bundle import (
    ISOLATION_FOREST,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    SavedModelBundle,
)
from fraudspark.operators.labels import deduplicate_feed
from fraudspark.schema import ID, SCORE
from fraudspark.sources.keyed_table import KeyedTable
from fraudspark.sources.versions import VersionedFolder
from fraudspark.streaming.jobs import (
    StreamJob,
    deduplicate_stream,
    empty_like,
    build_totals_job,
)


def live_predictions(
    feed: DataFrame,
    bundle: SavedModelBundle,
    output_path: str,
    model_name: str = RANDOM_FOREST,
) -> StreamJob:
    """Upsert one prediction per transaction. A redelivery overwrites the existing row, so the query is stateless."""
    spark = feed.sparkSession
    predictions_df = bundle.scored(feed, model_name).select(
        ID, "received_at", SCORE, "prediction"
    )
    table = KeyedTable(
        spark, f"{output_path}/table", predictions_df.schema.toNullable().toDDL(), [ID]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(deduplicate_feed(batch_df), batch_id)

    return StreamJob(
        spark,
        predictions_df.writeStream.foreachBatch(upsert_batch),
        output_path,
        table.read,
    )


def outlier_alerts(
    feed: DataFrame, bundle: SavedModelBundle, output_path: str
) -> StreamJob:
    """Append one alert per transaction that the Isolation Forest flags as an outlier. Only alerts are kept in state."""
    spark = feed.sparkSession
    if_score = bundle.model(ISOLATION_FOREST).centered_score().alias("if_score")
    outliers_df = (
        bundle.preprocessor.transform(feed)
        .select(ID, "nameorig", "namedest", if_score)
        .filter("if_score > 0")
    )
    batches = VersionedFolder(spark, f"{output_path}/table")

    def read_alerts() -> DataFrame:
        paths = [version.path for version in batches.newest_first()]
        return (
            spark.read.schema(outliers_df.schema).parquet(*paths)
            if paths
            else empty_like(outliers_df)
        )

    writer = (
        deduplicate_stream(outliers_df, ID)
        .writeStream.outputMode("update")
        .foreachBatch(batches.publish_table)
    )
    return StreamJob(spark, writer, output_path, read_alerts)


def hourly_alarm_rate(
    feed: DataFrame,
    bundle: SavedModelBundle,
    output_path: str,
    model_name: str = LOGISTIC_REGRESSION,
) -> StreamJob:
    """Maintain the alarm rate and mean score per transaction hour. Late rows count towards their event-time hour."""
    scored_df = bundle.scored(feed.filter("step IS NOT NULL"), model_name).select(
        ID, "step", SCORE, "prediction"
    )
    counts_df = deduplicate_stream(scored_df, ID).selectExpr(
        "step", "1L AS n_rows", "bigint(prediction) AS n_alarms", SCORE
    )
    output_exprs = (
        "step",
        "n_rows",
        "n_alarms",
        "n_alarms / n_rows AS alarm_rate",
        "score / n_rows AS mean_score",
    )
    return build_totals_job(
        counts_df,
        "step",
        output_path,
        lambda totals_df: totals_df.selectExpr(*output_exprs),
    )
