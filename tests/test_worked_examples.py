"""Tests for reports and audits on small synthetic datasets with hand-computed expected results."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fraudspark.operators.drift import compute_psi_by_bin
from fraudspark.queries import features, predictions
from tests.support import make_points_df

# Columns: ID, hour, type, amount, sender and balances, recipient and balances, fraud label, upstream fraud flag.
HISTORY = [
    (1, 1, "TRANSFER", 300_000.0, "victim", 300_000.0, 0.0, "mule", 0.0, 0.0, 1, 1),
    (
        2,
        3,
        "CASH-OUT",
        300_000.0,
        "mule",
        300_000.0,
        0.0,
        "agent",
        0.0,
        300_000.0,
        1,
        0,
    ),
    (3, 3, "TRANSFER", 0.1, "saver", 0.3, 0.2, "mule", None, 0.1, 0, 0),
    (4, 9, "CASH-OUT", -0.1, "mule", 5.0, 0.0, "agent", 4.0, math.nan, 0, None),
    (5, 2, None, math.inf, "mule", 0.0, 0.0, None, 4.0, 0.0, 2, 0),
]
# Maps (model, split) to (label, score) pairs, ordered by transaction ID starting at 1.
SCORE_LOG = {
    ("iforest", "test"): [(1, 0.9), (0, 0.8), (1, 0.7), *[(0, 0.1)] * 17],
    ("lof", "test"): [(1, 2.0), (0, 1.0), (1, 0.5), (0, 2.0), *[(0, 0.5)] * 16],
    ("iforest", "train"): [(1, 0.85), (0, 0.3)],
}
# Decision stump that classifies any transaction above the typical amount as fraud.
STUMP = [
    {
        "feature": "amount",
        "threshold": 1.0,
        "low_child": 1,
        "high_child": 2,
        "cover": 2,
        "fraud_share": 0.5,
    },
    {"cover": 1, "fraud_share": 0.25},
    {"cover": 1, "fraud_share": 0.75},
]
COLUMNS_WITH_MISSING_VALUES = {
    "type",
    "amount",
    "namedest",
    "oldbalancedest",
    "newbalancedest",
    "isflaggedfraud",
}


def round_and_sort_rows(rows) -> list[tuple]:
    def round_if_numeric(value):
        return round(float(value), 6) if isinstance(value, int | float) else value

    return sorted((tuple(map(round_if_numeric, row)) for row in rows), key=repr)


def test_psi_for_identical_and_shifted_distributions(spark):
    history_df = make_points_df(spark, [[0, 0], [1, 1]] * 10)
    feed_df = make_points_df(spark, [[0, 1], [1, 5]])
    psi = 2 * (0.5 - 0.0001) * math.log(0.5 / 0.0001)
    expected_shifted = [
        ("shifted", 0, 0, 10, 0, psi),
        ("shifted", 1, 1, 10, 1, psi),
        ("shifted", 2, None, 0, 1, psi),
    ]
    actual = compute_psi_by_bin(
        history_df, feed_df, "inputs", ["equal", "shifted"]
    ).collect()
    assert round_and_sort_rows(actual) == round_and_sort_rows(
        [("equal", 0, 0, 10, 1, 0), ("equal", 1, 1, 10, 1, 0), *expected_shifted]
    )
    assert compute_psi_by_bin(
        history_df, feed_df.limit(0), "inputs", ["equal", "shifted"]
    ).isEmpty()
