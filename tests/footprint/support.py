"""Helpers for measuring storage footprint, recording calls and generating synthetic data."""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fraudspark.runtime import get_shared_folder
from fraudspark.schema import MONEY_COLUMNS, TRANSACTION_TYPES


def measure_checkpoint_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total size in bytes of the checkpoints it writes."""
    checkpoint_dir = Path(get_shared_folder(spark))
    existing = set(checkpoint_dir.glob("*/rdd-*"))
    action()
    return sum(
        part.stat().st_size
        for rdd_dir in set(checkpoint_dir.glob("*/rdd-*")) - existing
        for part in rdd_dir.iterdir()
    )


def record_calls(monkeypatch, target: object, name: str) -> list[tuple]:
    """Spy on a function and return a list that collects the positional arguments of each subsequent call."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def random_transactions(spark: SparkSession, n_rows: int) -> DataFrame:
    """Generate synthetic transactions in which larger amounts are more likely to be fraud."""
    rng = np.random.default_rng(0)
    money_features = {name: rng.lognormal(size=n_rows) for name in MONEY_COLUMNS}
    labels = (np.log(money_features["amount"]) + rng.normal(size=n_rows) > 1.5).astype(
        np.int64
    )
    discrete_features = {
        "step": rng.integers(1, 9, n_rows),
        "type": rng.choice(TRANSACTION_TYPES, n_rows),
    }
    return spark.createDataFrame(
        pa.table(
            {
                "txn_id": np.arange(n_rows),
                **discrete_features,
                **money_features,
                "isfraud": labels,
            }
        )
    )
