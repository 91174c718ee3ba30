"""DuckDB SQL subqueries shared by the reference queries."""

from collections.abc import Iterable

from fraudspark.functions.balances import NUMERIC_FEATURES
from fraudspark.schema import MONEY_COLUMNS, TRANSACTION_TYPES

INDICATORS = {
    f"type_{txn_type.lower().replace('-', '_')}": txn_type
    for txn_type in TRANSACTION_TYPES
}
FEATURES = (*NUMERIC_FEATURES, *INDICATORS)

FEED = "(SELECT DISTINCT * FROM new_transactions)"
LABELLED = "(SELECT * FROM transactions WHERE isfraud IN (0, 1))"
LATEST_LABELS = """(
    SELECT txn_id, isfraud, report_id, count(*) OVER (PARTITION BY txn_id) AS n_reports
    FROM (SELECT DISTINCT * FROM fraud_reports WHERE isfraud IN (0, 1))
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY reported_at DESC NULLS LAST, report_id DESC) = 1
)"""


def render_for_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def is_missing_sql(column: str) -> str:
    """Build a predicate that matches nulls and, for money columns, NaN or infinite values."""
    return (
        f"NOT coalesce(isfinite({column}), false)"
        if column in MONEY_COLUMNS
        else f"{column} IS NULL"
    )


def with_features_sql(table: str) -> str:
    """Build a subquery that nulls non-finite money values and adds balance features and one-hot type indicators."""
    indicators = ", ".join(
        f"coalesce(type = '{txn_type}', false)::DOUBLE AS {name}"
        for name, txn_type in INDICATORS.items()
    )
    return f"""(
    SELECT *,
           newbalanceorig - oldbalanceorg AS balance_change_orig,
           newbalancedest - oldbalancedest AS balance_change_dest,
           CASE WHEN type IN ('CASH-OUT', 'TRANSFER') AND coalesce(balance_change_orig != -amount, true)
                THEN 1 ELSE 0 END AS orig_balance_error,
           CASE WHEN type IN ('CASH-IN', 'TRANSFER') AND coalesce(balance_change_dest != amount, true)
                THEN 1 ELSE 0 END AS dest_balance_error,
           {indicators}
    FROM (SELECT * REPLACE ({render_for_each("CASE WHEN isfinite({0}) THEN {0} END AS {0}", MONEY_COLUMNS)}) FROM {table})
)"""


def preprocessed_inputs_sql(table: str) -> str:
    """Build a subquery that applies the saved preprocessor and returns ``(txn_id, feature, slot, input)``."""
    when_clauses = render_for_each("WHEN '{0}' THEN t.{0}", FEATURES, " ")
    return f"""(
    SELECT txn_id, feature, slot, (coalesce(CASE feature {when_clauses} END, fill_value) - center) / spread AS input
    FROM {with_features_sql(table)} t, saved_features
)"""


def leaf_assignments_sql(table: str, model_name: str) -> str:
    """Build a subquery returning ``(txn_id, depth, cover, fraud_share)`` for each row's leaf in each saved tree."""
    return f"""(
    WITH RECURSIVE
    inputs AS MATERIALIZED {preprocessed_inputs_sql(table)},
    flat_nodes AS MATERIALIZED (
        SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
        FROM saved_trees WHERE model_name = '{model_name}'
    ),
    walk AS (
        SELECT txn_id, tree_id, 0 AS node, 0 AS depth FROM inputs, flat_nodes WHERE slot = 1 AND node = 0
        UNION ALL
        SELECT txn_id, tree_id, CASE WHEN input <= threshold THEN low_child ELSE high_child END, depth + 1
        FROM walk JOIN flat_nodes USING (tree_id, node) JOIN inputs USING (txn_id, feature)
    )
    SELECT txn_id, depth, cover, fraud_share FROM walk JOIN flat_nodes USING (tree_id, node) WHERE feature IS NULL
)"""


def forest_scores_sql(table: str) -> str:
    """Build a subquery returning ``(txn_id, score, prediction)`` from the saved random forest."""
    return f"""(
    SELECT txn_id, avg(fraud_share) AS score, (score >= 0.5)::INT AS prediction
    FROM {leaf_assignments_sql(table, "random_forest")} GROUP BY txn_id
)"""


def isolation_scores_sql(table: str) -> str:
    """Build a subquery returning ``(txn_id, anomaly_score)`` from the saved Isolation Forest."""
    avg_path_length = "CASE WHEN {0} > 2 THEN 2 * (ln({0} - 1) + 0.5772156649015329) - 2 * ({0} - 1) / {0} ELSE {0} - 1 END"
    return f"""(
    SELECT txn_id,
           pow(2, -list_avg(list_sort(list(depth + {avg_path_length.format("cover")}))) / {avg_path_length.format(256)}) AS anomaly_score
    FROM {leaf_assignments_sql(table, "isolation_forest")} GROUP BY txn_id
)"""


def logistic_scores_sql(table: str) -> str:
    """Build a subquery returning ``(txn_id, score, prediction)`` from the saved logistic regression."""
    return f"""(
    SELECT txn_id, 1 / (1 + exp(-least(greatest(z, -700), 700))) AS score, (score >= 0.5)::INT AS prediction
    FROM (
        SELECT txn_id, sum(input * weight) + (SELECT weight FROM saved_weights WHERE term = 'intercept') AS z
        FROM {preprocessed_inputs_sql(table)} JOIN saved_weights ON term = feature GROUP BY txn_id
    )
)"""


def operating_points_sql(scores_table: str, group_by: str) -> str:
    """Build a subquery for cumulative counts, precision and recall per group at each distinct score threshold."""
    return f"""(
    SELECT *,
           (sum(frauds) OVER from_top)::BIGINT AS tp,
           (sum(normals) OVER from_top)::BIGINT AS fp,
           sum(normals) OVER (PARTITION BY {group_by}) AS all_normals,
           tp / (tp + fp) AS precision,
           coalesce(tp / nullif(sum(frauds) OVER (PARTITION BY {group_by}), 0), 0) AS recall,
           lead(score) OVER from_top AS next_lower
    FROM (
        SELECT {group_by}, score, count(*) FILTER (isfraud = 1) AS frauds, count(*) FILTER (isfraud = 0) AS normals
        FROM {scores_table} WHERE isfraud IN (0, 1) AND isfinite(score) GROUP BY ALL
    )
    WINDOW from_top AS (PARTITION BY {group_by} ORDER BY score DESC)
)"""


def metrics_sql(scores_table: str, group_by: str) -> str:
    """Build a subquery for class counts, ROC-AUC, PR-AUC, precision, recall, F1 and the confusion matrix per group."""
    return f"""(
    SELECT *,
           n_fraud + n_normal AS n_rows, n_normal - fp AS tn, n_fraud - tp AS fn,
           coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
           coalesce(tp / nullif(n_fraud, 0), 0) AS recall,
           coalesce(2 * tp / nullif(tp + fp + n_fraud, 0), 0) AS f1_score
    FROM (
        SELECT {group_by}, sum(frauds)::BIGINT AS n_fraud, sum(normals)::BIGINT AS n_normal,
               sum(frauds * (all_normals - c.fp + normals / 2)) / nullif(n_fraud * n_normal, 0) AS roc_auc,
               coalesce(sum(frauds * precision) / nullif(n_fraud, 0), 0) AS pr_auc,
               coalesce(sum(frauds) FILTER (score >= 0.5), 0)::BIGINT AS tp,
               coalesce(sum(normals) FILTER (score >= 0.5), 0)::BIGINT AS fp
        FROM {operating_points_sql(scores_table, group_by)} c GROUP BY {group_by}
    )
)"""
