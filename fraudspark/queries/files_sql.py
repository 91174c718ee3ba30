"""DuckDB SQL for the queries in :mod:`files`. CSV parsing queries are tested against a reference parser."""

from fraudspark.queries.common_sql import render_for_each
from fraudspark.schema import MONEY_COLUMNS

CSV_SINK = f"""
SELECT * REPLACE (
    {render_for_each("CASE WHEN NOT isnan({0}) THEN {0} END AS {0}", MONEY_COLUMNS)},
    {render_for_each("nullif({0}, '') AS {0}", ["type", "nameorig", "namedest"])}
) FROM transactions
"""
