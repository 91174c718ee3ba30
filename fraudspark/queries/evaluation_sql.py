"""Reference DuckDB SQL for :mod:`evaluation`."""

from fraudspark.queries.common_sql import operating_points_sql, metrics_sql

_MODEL = "run_id, model_name"
_TEST_SCORES = "(SELECT * FROM model_scores WHERE split = 'test')"
_TYPED_SCORES = (
    f"(SELECT s.*, type FROM {_TEST_SCORES} s JOIN transactions USING (txn_id))"
)
_METRICS = metrics_sql(_TEST_SCORES, _MODEL)
_BEST_F1_POINTS = f"""(
    SELECT {_MODEL}, split, coalesce(next_lower, score) AS threshold, score AS optimal_threshold, precision, recall,
           2 * (precision * recall) / (precision + recall + 1e-9) AS f1
    FROM {operating_points_sql("model_scores", f"{_MODEL}, split")}
    QUALIFY row_number() OVER (PARTITION BY {_MODEL}, split ORDER BY f1 DESC, score) = 1
)"""

CONFUSION_MATRIX = (
    f"SELECT {_MODEL}, tn, fp, fn, tp, precision, recall, f1_score FROM {_METRICS}"
)
ROC_AUC = f"SELECT {_MODEL}, n_fraud, n_normal, roc_auc FROM {_METRICS}"
PR_CURVE = f"SELECT {_MODEL}, score AS threshold, tp, fp, precision, recall FROM {operating_points_sql(_TEST_SCORES, _MODEL)}"
AVERAGE_PRECISION = (
    f"SELECT {_MODEL}, pr_auc, n_fraud / n_rows AS fraud_rate FROM {_METRICS}"
)
EVALUATE_MODELS = f"SELECT {_MODEL}, roc_auc, pr_auc, f1_score, precision, recall, tn, fp, fn, tp FROM {_METRICS}"
BEST_F1_THRESHOLD = (
    f"SELECT * EXCLUDE (split) FROM {_BEST_F1_POINTS} WHERE split = 'test'"
)

ROC_CURVE = f"""
SELECT {_MODEL}, score AS threshold, fp / nullif(all_normals, 0) AS false_positive_rate,
       tp / nullif(max(tp) OVER (PARTITION BY {_MODEL}), 0) AS true_positive_rate
FROM {operating_points_sql(_TEST_SCORES, _MODEL)}
"""

ALARM_BUDGET = f"""
SELECT {_MODEL}, budget, min(score) FILTER (share <= budget) AS threshold,
       coalesce(max(tp + fp) FILTER (share <= budget), 0) AS n_alarms,
       coalesce(max(tp) FILTER (share <= budget), 0) AS n_caught,
       coalesce(max(recall) FILTER (share <= budget), 0) AS recall
FROM (SELECT *, (tp + fp) / max(tp + fp) OVER (PARTITION BY {_MODEL}) AS share FROM {operating_points_sql(_TEST_SCORES, _MODEL)}),
     unnest([0.005, 0.01, 0.02, 0.05, 0.1]::DOUBLE[]) budgets(budget)
GROUP BY {_MODEL}, budget
"""

EVALUATE_BY_TYPE = f"""
SELECT {_MODEL}, type, n_rows, n_fraud, roc_auc, pr_auc, f1_score, precision, recall
FROM {metrics_sql(_TYPED_SCORES, f"{_MODEL}, type")}
"""

QUALITY_GATE = f"""
SELECT {_MODEL}, roc_auc, pr_auc, coalesce(roc_auc >= 0.9, false) AS roc_auc_ok,
       coalesce(pr_auc >= 0.3, false) AS pr_auc_ok, roc_auc_ok AND pr_auc_ok AS passed
FROM run_models LEFT JOIN {_METRICS} USING ({_MODEL})
"""

BEST_MODEL = f"""
SELECT run_id, coalesce(winner, 'random_forest') AS model_name, best AS roc_auc, winner IS NULL AS is_fallback
FROM (
    SELECT run_id, first(model_name ORDER BY roc_auc DESC, slot, model_name) FILTER (roc_auc > 0) AS winner,
           max(roc_auc) FILTER (roc_auc > 0) AS best
    FROM run_models LEFT JOIN {_METRICS} USING ({_MODEL}) GROUP BY run_id
)
"""

ALARMS = f"""
SELECT txn_id, {_MODEL}, split, CASE WHEN isfinite(s.score) THEN s.score END AS score, threshold,
       coalesce(split = 'test' AND isfinite(s.score) AND s.score >= threshold, false)::INT AS alarm
FROM model_scores s LEFT JOIN ({BEST_F1_THRESHOLD}) USING ({_MODEL})
"""

_TEST_ALARMS = f"(SELECT s.*, alarm FROM {_TEST_SCORES} s JOIN ({ALARMS}) USING (txn_id, {_MODEL}))"

ALARM_RATE = f"""
SELECT {_MODEL}, count(*) AS n_test, count(*) FILTER (alarm = 1) AS n_alarms,
       count(*) FILTER (alarm = 1 AND isfraud = 1) AS n_caught, n_alarms / n_test AS alarm_rate
FROM {_TEST_ALARMS} GROUP BY {_MODEL}
"""

DETECTOR_AGREEMENT = f"""
SELECT run_id, i.alarm AS if_alarm, l.alarm AS lof_alarm, count(*) AS n_rows, count(*) FILTER (i.isfraud = 1) AS n_fraud
FROM {_TEST_ALARMS} i JOIN {_TEST_ALARMS} l USING (run_id, txn_id)
WHERE i.model_name = 'iforest' AND l.model_name = 'lof' GROUP BY ALL
"""

THRESHOLD_HOLDOUT_CHECK = f"""
WITH best AS MATERIALIZED {_BEST_F1_POINTS}
SELECT {_MODEL}, train_threshold, caught / greatest(alarmed, 1) AS precision, caught / greatest(frauds, 1) AS recall,
       2 * (precision * recall) / (precision + recall + 1e-9) AS f1, tuned_f1
FROM (
    SELECT {_MODEL}, on_train.optimal_threshold AS train_threshold, on_test.f1 AS tuned_f1,
           count(*) FILTER (score >= on_train.optimal_threshold AND isfraud = 1) AS caught,
           count(*) FILTER (score >= on_train.optimal_threshold) AS alarmed, count(*) FILTER (isfraud = 1) AS frauds
    FROM {_TEST_SCORES} JOIN best on_train USING ({_MODEL}) JOIN best on_test USING ({_MODEL})
    WHERE on_train.split = 'train' AND on_test.split = 'test' AND isfraud IN (0, 1) AND isfinite(score)
    GROUP BY ALL
)
"""

ANOMALY_REPORT_SINK = f"""
SELECT {_MODEL}, n_train, n_test, roc_auc, pr_auc AS pr_auc_ap, threshold, b.precision, b.recall, f1,
       CASE WHEN json_valid(params) THEN try_cast((params -> 'n_neighbors')::VARCHAR AS INT) END AS n_neighbors
FROM {_METRICS} JOIN ({BEST_F1_THRESHOLD}) b USING ({_MODEL}) LEFT JOIN run_models USING ({_MODEL})
JOIN (
    SELECT run_id, count(DISTINCT txn_id) FILTER (split = 'train') AS n_train,
           count(DISTINCT txn_id) FILTER (split = 'test') AS n_test
    FROM model_scores WHERE model_name IN ('iforest', 'lof') GROUP BY run_id
) USING (run_id)
WHERE model_name IN ('iforest', 'lof')
"""
