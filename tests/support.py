"""Helpers for reading test tables and comparing results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fraudspark.runtime import (
    session_settings,
    get_shared_folder,
    create_local_dataframe,
)
from fraudspark.sources.versions import VersionedFolder

TABLE_NAMES = (
    "transactions",
    "new_transactions",
    "fraud_reports",
    "export_files",
    "run_models",
    "model_scores",
    "saved_features",
    "saved_weights",
    "saved_trees",
    "saved_background",
)


class LocalTables:
    """Read and query the Parquet tables in a data directory without Spark."""

    def __init__(self, data_dir: Path):
        self.path = str(data_dir)

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.path}/{name}.parquet")

    def pandas(self, name: str) -> pd.DataFrame:
        return self.arrow(name).to_pandas()

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in TABLE_NAMES:
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{self.path}/{name}.parquet'"
                )
            return pa.table(connection.sql(statement))


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas and sort it by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_cols)).reset_index(drop=True)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal column names, types, null counts and rows (in any order); doubles may differ by ``tolerance``."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )

    def summarize_columns(table: pa.Table) -> list[tuple]:
        return [
            (field.name, field.type, len(table), table[field.name].null_count)
            for field in table.schema
        ]

    assert summarize_columns(actual) == summarize_columns(expected)
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(sortable_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    pd.testing.assert_frame_equal(
        actual.sort_by(sort_keys).to_pandas(),
        expected.sort_by(sort_keys).to_pandas(),
        rtol=tolerance,
        atol=tolerance,
    )


def make_points_df(spark: SparkSession, points: np.ndarray, labels=None) -> DataFrame:
    """Build a ``(txn_id, inputs, isfraud)`` DataFrame with sequential IDs starting at 0."""
    labels = [0] * len(points) if labels is None else map(int, labels)
    rows = zip(range(len(points)), np.asarray(points, dtype=float).tolist(), labels)
    return create_local_dataframe(
        spark, rows, "txn_id bigint, inputs array<double>, isfraud bigint"
    )


def override_spark_conf(spark: SparkSession, name: str, value: str):
    """Return a context manager that temporarily overrides a Spark config value."""
    return session_settings(spark, {name: value})


def read_latest_scratch_table(spark: SparkSession, prefix: str) -> DataFrame:
    """Read the table published in the most recently modified scratch directory with the given prefix."""
    latest_dir = max(
        Path(get_shared_folder(spark), "fraudspark").glob(f"{prefix}-*"),
        key=lambda path: path.stat().st_mtime,
    )
    return VersionedFolder(spark, str(latest_dir)).read_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
