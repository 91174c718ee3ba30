"""DuckDB SQL for the queries in :mod:`profiles`."""

from fraudspark.queries.common_sql import (
    FEED,
    LABELLED,
    is_missing_sql,
    with_features_sql,
)
from fraudspark.schema import LABEL, REQUIRED_COLUMNS, VALUE_COLUMNS

_MISSING_CELLS = " + ".join(
    f"count(*) FILTER ({is_missing_sql(name)})" for name in VALUE_COLUMNS
)

DATASET_SUMMARY = f"""
SELECT count(*) AS n_rows, 11 AS n_columns,
       count(*) FILTER (isfraud = 0) AS n_normal, count(*) FILTER (isfraud = 1) AS n_fraud,
       n_rows - n_normal - n_fraud AS n_unlabelled, {_MISSING_CELLS} AS n_missing,
       n_fraud / nullif(n_normal + n_fraud, 0) AS fraud_rate
FROM transactions
"""

MISSING_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, '{name}' AS column_name, count(*) AS n_rows,
           count(*) FILTER ({is_missing_sql(name)}) AS n_missing, n_missing / greatest(n_rows, 1) AS share
    FROM {table}"""
    for table_name, table in {
        "transactions": "transactions",
        "new_transactions": FEED,
    }.items()
    for name in VALUE_COLUMNS
    if (table, name) != (FEED, LABEL)
)

CLASS_DISTRIBUTION = f"""
WITH sizes AS (
    SELECT count(*) AS n, count(*) FILTER (isfraud = 0) AS normal, n - (3 * n + 9) // 10 AS train,
           (2 * train * normal + n) // greatest(2 * n, 1) AS normal_train
    FROM {LABELLED}
), sides AS (
    SELECT unnest(['all', 'train', 'test']) AS split, unnest([n, train, n - train]) AS total,
           unnest([normal, normal_train, normal - normal_train]) AS normal
    FROM sizes
)
SELECT split, isfraud, CASE isfraud WHEN 0 THEN normal ELSE total - normal END AS n_rows,
       n_rows / nullif(total, 0) AS share
FROM sides, range(2) classes(isfraud)
"""

_RULES = [
    *(("missing_threshold", name, is_missing_sql(name), 0.1) for name in VALUE_COLUMNS),
    ("amount_min", "amount", "isfinite(amount) AND amount < 0", 0),
    ("class_values", "isfraud", "isfraud NOT IN (0, 1)", 0),
]

VALIDATE_VALUES = " UNION ALL ".join(f"""
    SELECT '{rule}' AS rule, '{name}' AS column_name, count(*) AS n_rows,
           count(*) FILTER ({violation_sql}) AS n_violations, n_violations / greatest(n_rows, 1) AS share,
           share <= {threshold} AS passed
    FROM transactions""" for rule, name, violation_sql, threshold in _RULES)

_MISSING_REASONS = ", ".join(
    f"CASE WHEN {is_missing_sql(name)} THEN 'missing_{name}' END"
    for name in REQUIRED_COLUMNS
)

QUARANTINE_INVALID_ROWS = f"""
SELECT txn_id,
       concat_ws(',', {_MISSING_REASONS},
                 CASE WHEN isfinite(amount) AND amount < 0 THEN 'negative_amount' END,
                 CASE WHEN isfraud NOT IN (0, 1) THEN 'bad_label' END) AS reasons,
       len(string_split(reasons, ','))::INT AS n_reasons
FROM transactions WHERE reasons != ''
"""

FRAUD_BY_TYPE = """
SELECT type, count(*) AS n_rows, count(*) FILTER (isfraud IN (0, 1)) AS n_labelled,
       count(*) FILTER (isfraud = 1) AS n_fraud, n_fraud / nullif(n_labelled, 0) AS fraud_rate,
       coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount,
       coalesce(sum(amount) FILTER (isfinite(amount) AND isfraud = 1), 0) AS fraud_amount
FROM transactions GROUP BY type
"""

FLAG_RULE_AUDIT = f"""
SELECT *, n_fraud / n_rows AS fraud_rate, n_fraud / nullif(sum(n_fraud) OVER (), 0) AS share_of_fraud
FROM (
    SELECT coalesce(type = 'TRANSFER' AND isfinite(amount) AND amount > 200000, false) AS large_transfer,
           CASE isflaggedfraud WHEN 1 THEN 'flagged' WHEN 0 THEN 'clear' ELSE 'unknown' END AS flag_state,
           count(*) AS n_rows, count(*) FILTER (isfraud = 1) AS n_fraud
    FROM {LABELLED} GROUP BY ALL
)
"""

BALANCE_ERROR_AUDIT = f"""
WITH derived AS {with_features_sql(LABELLED)},
sides AS (
    SELECT 'orig' AS side, type, isfraud, abs(balance_change_orig + amount) AS gap, orig_balance_error AS error
    FROM derived WHERE type IN ('CASH-OUT', 'TRANSFER')
    UNION ALL
    SELECT 'dest', type, isfraud, abs(balance_change_dest - amount), dest_balance_error
    FROM derived WHERE type IN ('CASH-IN', 'TRANSFER')
)
SELECT side, type, isfraud, count(*) AS n_rows, count(*) FILTER (gap IS NULL) AS n_missing,
       count(*) FILTER (gap > 0 AND gap <= 0.005) AS n_rounding, count(*) FILTER (gap > 0.005) AS n_mismatch,
       avg(error) AS error_rate
FROM sides GROUP BY ALL
"""

TRANSFER_CASHOUT_PAIRS = """
SELECT t.txn_id AS transfer_id, c.txn_id AS cashout_id, c.step - t.step AS hours_between,
       coalesce(isfinite(t.amount) AND t.amount = c.amount, false) AS same_amount,
       coalesce(t.isfraud = 1 AND c.isfraud = 1, false) AS both_fraud
FROM transactions t JOIN transactions c ON c.nameorig = t.namedest
WHERE t.type = 'TRANSFER' AND c.type = 'CASH-OUT' AND t.namedest != ''
  AND (c.step > t.step OR c.step = t.step AND c.txn_id > t.txn_id)
QUALIFY row_number() OVER (PARTITION BY t.txn_id ORDER BY c.step, c.txn_id) = 1
"""
