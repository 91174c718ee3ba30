"""DuckDB SQL for the queries in :mod:`training`. Fitted models are tested on held-out rows instead."""

from fraudspark.queries.common_sql import LATEST_LABELS, FEED
from fraudspark.schema import LABEL, VALUE_COLUMNS

_INSERTED_VALUES = ", ".join(
    f"v.{name}" if name == LABEL else f"f.{name}" for name in VALUE_COLUMNS
)

TRAINING_TABLE_MERGE = f"""
SELECT t.* REPLACE (coalesce(v.isfraud, t.isfraud) AS isfraud),
       CASE WHEN v.isfraud IS NULL OR v.isfraud = t.isfraud THEN 'kept' ELSE 'relabelled' END AS action
FROM transactions t LEFT JOIN {LATEST_LABELS} v ON v.txn_id = t.txn_id
UNION ALL
SELECT txn_id, {_INSERTED_VALUES}, 'inserted'
FROM {FEED} f JOIN {LATEST_LABELS} v USING (txn_id) WHERE txn_id NOT IN (SELECT txn_id FROM transactions)
"""
