"""Reference DuckDB SQL for :mod:`anomalies`. Queries not covered here are tested against brute-force results."""

from fraudspark.queries.common_sql import FEED, isolation_scores_sql

PREDICT_OUTLIERS = f"""
SELECT txn_id, anomaly_score, cutoff, coalesce(anomaly_score > cutoff, false)::INT AS is_outlier
FROM {isolation_scores_sql(FEED)},
     (SELECT quantile_cont(anomaly_score, 0.95) AS cutoff FROM {isolation_scores_sql("transactions")})
"""
