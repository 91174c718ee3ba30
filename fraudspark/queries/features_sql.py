"""DuckDB SQL for the queries in :mod:`features`."""

from fraudspark.functions.balances import NUMERIC_FEATURES
from fraudspark.queries.common_sql import (
    FEED,
    INDICATORS,
    LABELLED,
    render_for_each,
    with_features_sql,
)
from fraudspark.schema import MONEY_COLUMNS

_MEDIAN = "quantile_cont({0}::DOUBLE, 0.5)"
_IQR = "quantile_cont({0}::DOUBLE, 0.75) - quantile_cont({0}::DOUBLE, 0.25)"
_SCALED = "({0} - center_{0}) / spread_{0} AS {0}"
_IMPUTED_AND_SCALED = (
    "coalesce((coalesce({0}, mean_{0}) - center_{0}) / spread_{0}, 0) AS {0}"
)


def _scaling_sql(
    table: str,
    fit_table: str,
    center: str,
    scale: str,
    template: str = _SCALED,
    *extra_columns: str,
) -> str:
    statistics = f"avg({{0}}) AS mean_{{0}}, {center} AS center_{{0}}, coalesce(nullif({scale}, 0), 1) AS spread_{{0}}"
    return f"""
SELECT {", ".join(["txn_id", render_for_each(template, NUMERIC_FEATURES), *extra_columns])}
FROM {with_features_sql(table)}, (SELECT {render_for_each(statistics, NUMERIC_FEATURES)} FROM {with_features_sql(fit_table)})
"""


def _vocabulary_sql(column: str) -> str:
    return f"""(
    SELECT {column} AS entry, row_number() OVER (ORDER BY {column}) - 1 AS code
    FROM transactions WHERE {column} IS NOT NULL GROUP BY {column}
)"""


def _encoding_sql(table: str) -> str:
    return f"""
SELECT txn_id, CASE WHEN type IS NOT NULL THEN coalesce(t.code, -1) END AS type_code,
       CASE WHEN namedest IS NOT NULL THEN coalesce(n.code, -1) END AS namedest_code
FROM {table} LEFT JOIN {_vocabulary_sql("type")} t ON t.entry = type
LEFT JOIN {_vocabulary_sql("namedest")} n ON n.entry = namedest
"""


BALANCE_FEATURES = f"SELECT txn_id, type, {', '.join(NUMERIC_FEATURES)}, isfraud FROM {with_features_sql('transactions')}"

SCALE_STANDARD = _scaling_sql(
    "transactions", "transactions", "avg({0})", "stddev_pop({0})"
)
SCALE_ROBUST = _scaling_sql("transactions", "transactions", _MEDIAN, _IQR)
SCALE_MINMAX = _scaling_sql(FEED, "transactions", "min({0})", "max({0}) - min({0})")

PREPROCESS_FIT = _scaling_sql(
    LABELLED, LABELLED, _MEDIAN, _IQR, _IMPUTED_AND_SCALED, *INDICATORS, "isfraud"
)
PREPROCESS_REPLAY = _scaling_sql(
    FEED, LABELLED, _MEDIAN, _IQR, _IMPUTED_AND_SCALED, *INDICATORS
)

ENCODE_LABEL = _encoding_sql("transactions")
ENCODE_ORDINAL = _encoding_sql(FEED)

ENCODE_ONEHOT = f"""
SELECT txn_id, 'type_' || entry AS feature, code::INT AS slot, coalesce(type = entry, false)::DOUBLE AS indicator
FROM {FEED}, {_vocabulary_sql("type")}
"""

ENCODE_DUMMIES = f"""
SELECT txn_id, 'type_' || entry AS feature, coalesce(type = entry, false)::INT AS indicator
FROM transactions, {_vocabulary_sql("type")} WHERE code > 0
"""

IMPUTE_MEAN = f"""
SELECT txn_id, {render_for_each("coalesce(f.{0}, mean_{0}, 0) AS {0}", MONEY_COLUMNS)},
       {render_for_each("(f.{0} IS NULL)::INT", MONEY_COLUMNS, " + ")} AS n_filled
FROM {with_features_sql(FEED)} f,
     (SELECT {render_for_each("avg({0}) AS mean_{0}", MONEY_COLUMNS)} FROM {with_features_sql("transactions")})
"""

IMPUTE_MODE = f"""
SELECT txn_id, coalesce(f.type, commonest) AS type, f.type IS NULL AND commonest IS NOT NULL AS was_filled
FROM {FEED} f, (
    SELECT first(type ORDER BY n DESC, type) AS commonest
    FROM (SELECT type, count(*) AS n FROM transactions WHERE type IS NOT NULL GROUP BY type)
)
"""
