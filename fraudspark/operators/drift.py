"""Measure distribution drift with the population stability index (PSI) over the deciles of a baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    get,
    greatest,
    lit,
    log,
    posexplode,
    try_divide,
)

from fraudspark.functions.columns import to_indicator
from fraudspark.functions.vectors import name_at
from fraudspark.operators.quantiles import SortedColumns
from fraudspark.runtime import create_local_dataframe

N_BINS = 10
# Keeps the PSI finite when a bin is empty in one of the tables.
MIN_BIN_FRACTION = 1e-4


def compute_psi_by_bin(
    history: DataFrame, feed: DataFrame, vector_col: str, feature_names: Sequence[str]
) -> DataFrame:
    """Return the ``upper_bound``, history and feed counts, and feature-level ``psi`` per feature and non-empty bin.

    Edges are the distinct history values at the exact decile positions, rounded down, and a value's bin is the
    number of edges below it. The result is empty if either input is empty. Only counts are shuffled.
    """
    sorted_columns = SortedColumns(history, vector_col, len(feature_names))
    n_rows = sorted_columns.count(0)
    positions = [i * (n_rows - 1) // N_BINS for i in range(1, N_BINS) if n_rows]
    deciles = sorted_columns.values_at(
        (slot, position) for slot in range(len(feature_names)) for position in positions
    )
    edges = [
        (slot, sorted({deciles[slot, position] for position in positions}))
        for slot in range(len(feature_names))
    ]
    edges = broadcast(
        create_local_dataframe(
            history.sparkSession, edges, "slot int, edges array<double>"
        )
    )

    combined_df = history.select(vector_col, lit(False).alias("is_new")).union(
        feed.select(vector_col, lit(True))
    )
    exploded_df = combined_df.select(
        "is_new", posexplode(vector_col).alias("slot", "value")
    ).join(edges, "slot")
    binned_df = exploded_df.withColumn(
        "bin",
        sum(to_indicator(get("edges", i) < col("value")) for i in range(N_BINS - 1)),
    )
    counts_df = binned_df.groupBy("slot", "bin").agg(
        F.max(get("edges", "bin")).alias("upper_bound"),
        count_if(~col("is_new")).alias("n_history"),
        count_if("is_new").alias("n_feed"),
    )

    feature_window = Window.partitionBy("slot")
    fractions = {
        source: try_divide(f"n_{source}", F.sum(f"n_{source}").over(feature_window))
        for source in ("history", "feed")
    }
    expected, actual = (greatest(source, lit(MIN_BIN_FRACTION)) for source in fractions)
    psi = F.sum((actual - expected) * log(actual / expected)).over(feature_window)
    return (
        counts_df.withColumns(fractions)
        .dropna(subset=list(fractions))
        .select(
            name_at(feature_names).alias("feature"),
            "bin",
            "upper_bound",
            "n_history",
            "n_feed",
            psi.alias("psi"),
        )
    )
