"""DuckDB SQL for the final output tables of the queries in :mod:`streams`."""

from fraudspark.queries.common_sql import (
    LATEST_LABELS,
    FEED,
    forest_scores_sql,
    isolation_scores_sql,
    logistic_scores_sql,
    is_missing_sql,
)
from fraudspark.schema import LABEL, VALUE_COLUMNS

STREAM_LABEL_UPSERT = f"SELECT * FROM {LATEST_LABELS}"

STREAM_PREDICT = f"SELECT txn_id, received_at, score, prediction FROM {FEED} JOIN {forest_scores_sql(FEED)} USING (txn_id)"

STREAM_OUTLIERS = f"""
SELECT txn_id, nameorig, namedest, anomaly_score - 0.5 AS if_score
FROM {FEED} JOIN {isolation_scores_sql(FEED)} USING (txn_id) WHERE if_score > 0
"""

STREAM_ALARM_RATE = f"""
SELECT step, count(*) AS n_rows, count(*) FILTER (prediction = 1) AS n_alarms, n_alarms / n_rows AS alarm_rate,
       avg(score) AS mean_score
FROM {FEED} JOIN {logistic_scores_sql(FEED)} USING (txn_id) WHERE step IS NOT NULL GROUP BY step
"""

_RULES = [
    *(
        ("missing_threshold", name, is_missing_sql(name), "n_rows")
        for name in VALUE_COLUMNS
        if name != LABEL
    ),
    ("amount_min", "amount", "isfinite(amount) AND amount < 0", "0"),
]

STREAM_VALIDATION = " UNION ALL ".join(
    f"""
    SELECT date_trunc('hour', received_at) AS hour_start, '{rule}' AS rule, '{name}' AS column_name,
           count(*) AS n_rows, count(*) FILTER ({violation_sql}) AS n_violations, 10 * n_violations <= {threshold} AS passed
    FROM {FEED} GROUP BY hour_start"""
    for rule, name, violation_sql, threshold in _RULES
)

STREAM_CONFUSION_MATRIX = f"""
SELECT received_at::DATE AS received_date,
       count(*) FILTER (isfraud = 0 AND prediction = 0) AS tn, count(*) FILTER (isfraud = 0 AND prediction = 1) AS fp,
       count(*) FILTER (isfraud = 1 AND prediction = 0) AS fn, count(*) FILTER (isfraud = 1 AND prediction = 1) AS tp,
       count(*) FILTER (isfraud IS NULL) AS n_pending,
       tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall
FROM {FEED} JOIN {forest_scores_sql(FEED)} USING (txn_id) LEFT JOIN {LATEST_LABELS} USING (txn_id)
GROUP BY received_date
"""
