"""DuckDB SQL for the queries in :mod:`explanations`. Queries without SQL are tested against brute-force results."""

from fraudspark.queries.common_sql import preprocessed_inputs_sql

FEATURE_QUARTILE_BINS = f"""
WITH inputs AS {preprocessed_inputs_sql("transactions")},
ordered AS (SELECT feature, list(input ORDER BY input) AS v, count(*) - 1 AS last FROM inputs GROUP BY feature),
quartiles AS (
    SELECT feature, level * last AS at,
           v[floor(level * last)::INT + 1] AS below, v[ceil(level * last)::INT + 1] AS above
    FROM ordered, unnest([0.25, 0.5, 0.75]::DOUBLE[]) levels(level)
),
cuts AS (
    SELECT feature, list_sort(list(DISTINCT below + (above - below) * (q.at % 1))) AS edges
    FROM quartiles q GROUP BY feature
),
binned AS (
    SELECT *, len(list_filter(edges, lambda edge: edge < input))::INT AS bin FROM inputs JOIN cuts USING (feature)
)
SELECT feature, bin, coalesce(edges[bin], min(input)) AS lower_bound,
       coalesce(edges[bin + 1], max(input)) AS upper_bound,
       count(*) AS n_rows, avg(input) AS mean_value, stddev_pop(input) AS sd_value
FROM binned GROUP BY feature, bin, edges
"""
