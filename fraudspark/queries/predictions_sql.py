"""DuckDB SQL for the queries in :mod:`predictions`."""

from fraudspark.queries.common_sql import (
    LATEST_LABELS,
    FEED,
    forest_scores_sql,
    logistic_scores_sql,
    metrics_sql,
    preprocessed_inputs_sql,
)

BATCH_PREDICT = f"SELECT * FROM {forest_scores_sql(FEED)}"
PREDICT_PROBA = f"SELECT * FROM {logistic_scores_sql(FEED)}"

ALARMS_BY_RECIPIENT = f"""
SELECT namedest, count(*) AS n_rows, count(*) FILTER (prediction = 1) AS n_alarms,
       count(DISTINCT nameorig) FILTER (prediction = 1) AS n_senders,
       coalesce(sum(amount) FILTER (prediction = 1 AND isfinite(amount)), 0) AS alarm_amount, max(score) AS max_score
FROM transactions JOIN {forest_scores_sql("transactions")} USING (txn_id)
WHERE namedest IS NOT NULL GROUP BY namedest HAVING n_alarms > 0
"""

_MONITORED_VALUES = " UNION ALL ".join(
    f"""SELECT {is_new} AS is_new, feature, input FROM {preprocessed_inputs_sql(table)}
    UNION ALL SELECT {is_new}, 'score', round(score, 9) FROM {forest_scores_sql(table)}"""
    for is_new, table in ((False, "transactions"), (True, FEED))
)

DRIFT_REPORT = f"""
WITH watched AS MATERIALIZED ({_MONITORED_VALUES}),
sorted AS (SELECT feature, list_sort(list(input)) AS inputs FROM watched WHERE NOT is_new GROUP BY feature),
deciles AS (
    SELECT feature, list_sort(list(DISTINCT inputs[k * (len(inputs) - 1) // 10 + 1])) AS edges
    FROM sorted, range(1, 10) steps(k) GROUP BY feature
),
counts AS (
    SELECT feature, len(list_filter(edges, lambda edge: edge < input))::INT AS bin, edges[bin + 1] AS upper_bound,
           count(*) FILTER (NOT is_new) AS n_history, count(*) FILTER (is_new) AS n_feed
    FROM watched JOIN deciles USING (feature) WHERE EXISTS (FROM new_transactions) GROUP BY ALL
),
shares AS (
    SELECT *, greatest(n_history / sum(n_history) OVER own, 0.0001) AS p,
           greatest(n_feed / sum(n_feed) OVER own, 0.0001) AS q
    FROM counts WINDOW own AS (PARTITION BY feature)
)
SELECT * EXCLUDE (p, q), sum((q - p) * ln(q / p)) OVER (PARTITION BY feature) AS psi FROM shares
"""

_LABELLED_SCORES = f"""(
    SELECT model_name, isfraud, round(score, 9) AS score
    FROM (
        SELECT 'random_forest' AS model_name, * FROM {forest_scores_sql(FEED)}
        UNION ALL SELECT 'logistic_regression', * FROM {logistic_scores_sql(FEED)}
    ) JOIN {LATEST_LABELS} USING (txn_id)
)"""

EVALUATE_SAVED_MODELS = f"""
SELECT model_name, n_rows, roc_auc, pr_auc, f1_score, precision, recall, tn, fp, fn, tp,
       coalesce(roc_auc >= 0.9 AND pr_auc >= 0.3, false) AS passes_gate
FROM {metrics_sql(_LABELLED_SCORES, "model_name")}
"""
