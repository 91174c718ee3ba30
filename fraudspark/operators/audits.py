"""Audits of the dataset's fraud signals: the upstream flag, balance errors and the account takeover pattern."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from fraudspark.functions.balances import SIDES, with_finite_money
from fraudspark.functions.columns import (
    finite_or_null,
    has_label,
    null_as_false,
    is_fraud,
)
from fraudspark.operators.running import MIN, with_running_aggregates
from fraudspark.schema import ID, LABEL

LARGE_TRANSFER_THRESHOLD = 200_000
ROUNDING_TOLERANCE = 0.005


def audit_upstream_flag(
    transactions: DataFrame, threshold: float = LARGE_TRANSFER_THRESHOLD
) -> DataFrame:
    """Cross-tabulate the upstream flag against the large-transfer rule it should follow, with fraud stats per group."""
    is_large_transfer = null_as_false(
        (col("type") == "TRANSFER") & (finite_or_null("amount") > threshold)
    )
    flag = col("isflaggedfraud")
    flag_state = (
        when(flag == 1, "flagged").when(flag == 0, "clear").otherwise("unknown")
    )
    counts_df = (
        transactions.filter(has_label())
        .groupBy(
            is_large_transfer.alias("large_transfer"), flag_state.alias("flag_state")
        )
        .agg(count("*").alias("n_rows"), count_if(is_fraud()).alias("n_fraud"))
    )
    summary_df = counts_df.agg(
        collect_list(struct("*")).alias("cells"), F.sum("n_fraud").alias("all_fraud")
    )
    return summary_df.select(inline("cells"), "all_fraud").select(
        *counts_df.columns,
        try_divide("n_fraud", "n_rows").alias("fraud_rate"),
        try_divide("n_fraud", "all_fraud").alias("share_of_fraud"),
    )


def audit_balance_errors(
    transactions: DataFrame, tolerance: float = ROUNDING_TOLERANCE
) -> DataFrame:
    """Count missing values, rounding errors and true balance mismatches by side, type and label."""
    side_structs = [
        struct(
            lit(side.name).alias("side"),
            side.is_checked().alias("checked"),
            F.abs(side.gap()).alias("gap"),
        )
        for side in SIDES
    ]
    abs_error = col("gap")
    return (
        with_finite_money(transactions.filter(has_label()))
        .select("type", LABEL, inline(array(*side_structs)))
        .filter("checked")
        .groupBy("side", "type", LABEL)
        .agg(
            count("*").alias("n_rows"),
            count_if(abs_error.isNull()).alias("n_missing"),
            count_if((abs_error > 0) & (abs_error <= tolerance)).alias("n_rounding"),
            count_if(abs_error > tolerance).alias("n_mismatch"),
        )
        .withColumn(
            "error_rate", expr("(n_missing + n_rounding + n_mismatch) / n_rows")
        )
    )


def link_transfers_to_cashouts(transactions: DataFrame) -> DataFrame:
    """Link each transfer to its recipient's next cash-out, ordered by step and id.

    This as-of join avoids generating row pairs. Both event types share one timeline per account, which is scanned
    in descending order with a running minimum over cash-outs. A high-volume agent's timeline spans multiple tasks.
    """
    is_transfer = col("type") == "TRANSFER"
    event = struct(
        "step", ID, finite_or_null("amount").alias("amount"), is_fraud().alias("fraud")
    )
    timeline_df = (
        transactions.filter(
            col("type").isin("TRANSFER", "CASH-OUT") & col("step").isNotNull()
        )
        .select(
            when(is_transfer, col("namedest"))
            .otherwise(col("nameorig"))
            .alias("account"),
            "step",
            ID,
            when(is_transfer, event).alias("transfer"),
            when(~is_transfer, event).alias("cashout"),
        )
        .filter(col("account") != "")
    )
    linked_df = with_running_aggregates(
        timeline_df, ["account"], ["step", ID], {"cashout": MIN}, descending=True
    )
    transfer = col("transfer")
    cashout = col("cashout_before")
    return linked_df.filter(transfer.isNotNull() & cashout.isNotNull()).select(
        *_pair_columns(transfer, cashout)
    )


def _pair_columns(transfer: Column, cashout: Column) -> list[Column]:
    return [
        transfer[ID].alias("transfer_id"),
        cashout[ID].alias("cashout_id"),
        (cashout["step"] - transfer["step"]).alias("hours_between"),
        null_as_false(transfer["amount"] == cashout["amount"]).alias("same_amount"),
        null_as_false(transfer["fraud"] & cashout["fraud"]).alias("both_fraud"),
    ]
