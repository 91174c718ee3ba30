"""Data profiling and data quality queries for the transaction history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fraudspark.operators import audits, profiling, sampling
from fraudspark.operators.validation import ValidationRules
from fraudspark.plans.ingest import quarantine_invalid
from fraudspark.runtime import new_scratch_path
from fraudspark.schema import ID
from fraudspark.sources.tables import DataFolder


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the history's size, label counts, missing values and fraud rate."""
    return profiling.summarize(DataFolder(spark, data_dir).history())


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the history and the feed."""
    data = DataFolder(spark, data_dir)
    history_counts_df, feed_counts_df = (
        profiling.count_missing(df).select(lit(table_name).alias("table_name"), "*")
        for table_name, df in {
            "transactions": data.history(),
            "new_transactions": data.feed(),
        }.items()
    )
    return history_counts_df.unionByName(feed_counts_df)


def cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column, which determines whether it can be encoded."""
    return profiling.estimate_cardinality(DataFolder(spark, data_dir).history())


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution overall and for the train and test splits."""
    return sampling.class_distribution(DataFolder(spark, data_dir).history())


def validate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each validation rule in the history."""
    return ValidationRules().validate(DataFolder(spark, data_dir).history())


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid transactions separately and return the quarantine reasons for each invalid row."""
    invalid_df = quarantine_invalid(
        DataFolder(spark, data_dir).history(), new_scratch_path(spark, "validated")
    )
    return invalid_df.select(ID, "reasons", "n_reasons")


def fraud_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and monetary exposure per transaction type."""
    return profiling.fraud_exposure(DataFolder(spark, data_dir).history(), ["type"])


def flag_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the upstream fraud flag with its documented rule and the label."""
    return audits.audit_upstream_flag(DataFolder(spark, data_dir).history())


def balance_error_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between balance changes and amounts, reporting rounding errors separately."""
    return audits.audit_balance_errors(DataFolder(spark, data_dir).history())


def transfer_cashout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each transfer to its recipient's next cash-out, a pattern typical of account takeover."""
    return audits.link_transfers_to_cashouts(DataFolder(spark, data_dir).history())
