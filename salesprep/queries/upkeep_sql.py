"""DuckDB reference SQL for the table maintenance queries."""

from salesprep.queries import gaps_sql
from salesprep.queries import shared_sql as sql

PUBLISH_CLEAN_TABLE = (
    f"SELECT * FROM {sql.publishable_rows(sql.clean_rows('till_export'))}"
)

INSERT_NEW_TRANSACTIONS = f"""
SELECT {sql.ALL_FIELDS}, delivery_id
FROM {sql.first_per_id(sql.accepted_deliveries(), "delivery_id")}
ANTI JOIN till_ledger USING (transaction_id)"""

UPSERT_FEED_INTO_LEDGER = f"""
WITH latest AS (SELECT {sql.ALL_FIELDS} FROM {sql.first_per_id(sql.accepted_deliveries())})
SELECT latest.*,
    CASE WHEN stored.transaction_id IS NULL THEN 'inserted'
        WHEN stored IS DISTINCT FROM latest THEN 'updated' ELSE 'unchanged' END AS outcome
FROM latest LEFT JOIN till_ledger AS stored ON latest.transaction_id = stored.transaction_id
UNION ALL
SELECT *, 'unchanged' FROM till_ledger ANTI JOIN latest USING (transaction_id)"""

DELETE_VOIDED_TRANSACTIONS = """
SELECT * FROM till_ledger AS sale
ANTI JOIN flagged_ids AS flag
    ON flag.reason = 'void' AND trim(flag.transaction_id, ' ') = sale.transaction_id"""

EDIT_LEDGER_BY_CONDITION = f"""
WITH named AS (
    SELECT *, CASE WHEN NOT {sql.is_known_label("item")} THEN CASE
        WHEN price_per_unit = 1.5 THEN ['Tea', '1']
        WHEN price_per_unit = 1 THEN ['Cookie', '2']
        WHEN price_per_unit = 2 THEN ['Coffee', '3']
        WHEN price_per_unit NOT IN (3, 4) THEN ['Salad', '3']
        WHEN item IS NULL THEN ['Unknown', '4,5']
        WHEN item = 'Unspecified' THEN ['Unknown', '5'] END END AS naming
    FROM till_ledger)
SELECT * EXCLUDE (naming)
    REPLACE (
        coalesce(naming[1], item) AS item,
        if({sql.HAS_KNOWN_DATE}, transaction_date, NULL) AS transaction_date),
    concat_ws(',', naming[2], if(transaction_date = DATE '1900-01-01', '6', NULL)) AS changed_by
FROM named"""


def _monthly_summary(table: str) -> str:
    return f"""(
    SELECT if({sql.HAS_KNOWN_DATE}, date_trunc('month', transaction_date)::DATE, NULL) AS sale_month,
        {sql.label_or_unknown("item")} AS item,
        count(*) AS orders, {sql.UNITS} AS units, {sql.REVENUE} AS revenue
    FROM {table} GROUP BY ALL)"""


NIGHTLY_LEDGER_CLOSE = f"""
WITH merged AS ({UPSERT_FEED_INTO_LEDGER}),
remaining AS ({DELETE_VOIDED_TRANSACTIONS.replace("till_ledger", "merged")}),
closed AS ({gaps_sql.FILL_FROM_MENU.replace("till_ledger", "remaining")})
SELECT coalesce(a.sale_month, b.sale_month) AS sale_month, coalesce(a.item, b.item) AS item,
    coalesce(a.orders, 0) AS orders_before, coalesce(b.orders, 0) AS orders_after,
    a.units AS units_before, b.units AS units_after,
    a.revenue AS revenue_before, b.revenue AS revenue_after
FROM {_monthly_summary("till_ledger")} AS a FULL JOIN {_monthly_summary("closed")} AS b
    ON a.sale_month IS NOT DISTINCT FROM b.sale_month AND a.item = b.item"""

_CHANGED_COLUMNS = sql.each(
    sql.VALUE_COLUMNS,
    lambda c: f"if(earlier.{c} IS DISTINCT FROM later.{c}, '{c}', NULL)",
)

DIFF_AGAINST_BACKUP = f"""
SELECT transaction_id,
    CASE WHEN earlier.transaction_id IS NULL THEN 'inserted'
        WHEN later.transaction_id IS NULL THEN 'deleted' ELSE 'updated' END AS change_kind,
    if(change_kind = 'updated', list_count([{_CHANGED_COLUMNS}])::INT, NULL) AS changed_cells,
    if(change_kind = 'updated', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns
FROM ledger_backup AS earlier FULL JOIN till_ledger AS later USING (transaction_id)
WHERE changed_cells IS DISTINCT FROM 0"""

RELOAD_TABLE = "SELECT COLUMNS(*)::VARCHAR FROM till_ledger"

WRITE_CLUSTERED_LEDGER = f"""
SELECT if({sql.HAS_KNOWN_DATE}, strftime(transaction_date, '%Y-%m'), 'undated') AS sale_month, item,
    count(*) AS row_count, {sql.REVENUE} AS revenue
FROM till_ledger
GROUP BY ALL"""
