"""DuckDB SQL for the queries in :mod:`samples`. Queries without SQL are covered by brute-force and invariant tests."""

from fraudspark.queries.common_sql import LABELLED

CLASS_WEIGHTS = f"""
SELECT txn_id, isfraud,
       count(*) OVER () / (count(DISTINCT isfraud) OVER () * count(*) OVER (PARTITION BY isfraud)) AS weight
FROM {LABELLED}
"""
