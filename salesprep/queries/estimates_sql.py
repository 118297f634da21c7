"""DuckDB SQL equivalents of the estimation queries that produce exact results."""

from salesprep.queries import shared_sql as sql

APPROX_SPEND_QUANTILES = f"""
SELECT item, pct, len(totals) AS row_count, totals[(len(totals) * pct + 99) // 100] AS approx_total
FROM (
    SELECT item, unnest([25, 50, 75, 95, 99]) AS pct, list(total_spent ORDER BY total_spent) totals
    FROM till_ledger
    WHERE {sql.is_known_label("item")} AND total_spent IS NOT NULL
    GROUP BY ROLLUP (item)
    HAVING count(*) > 0)"""
