"""DuckDB SQL equivalents of the inspection queries."""

from salesprep.queries import shared_sql as sql

PREVIEW_DIRTY_ROWS = f"""
SELECT transaction_id, {sql.each(sql.VALUE_COLUMNS, lambda c: f"{c}, {sql.normalize_text(c)} AS new_{c}")}
FROM {sql.trim_rows("till_export")}
WHERE {sql.each(sql.VALUE_COLUMNS, lambda c: f"new_{c} IS NULL", " OR ")}"""

INCOMPLETE_ROWS = f"""
SELECT transaction_id, item, quantity, price_per_unit, total_spent,
    coalesce(item, quantity, price_per_unit) IS NULL AS no_order_details,
    coalesce(item, total_spent) IS NULL AS no_item_or_total
FROM {sql.nullify_marker_fields("till_export")}
WHERE item || quantity || price_per_unit || total_spent IS NULL"""

REVENUE_ONLY_ROWS = f"""
SELECT transaction_id, {sql.parse_decimal("total_spent")} AS total_spent
FROM ({INCOMPLETE_ROWS})
WHERE no_order_details AND {sql.parse_decimal("total_spent")} IS NOT NULL"""

ROWS_BY_ITEM_OR_PRICE = f"""
SELECT * FROM {sql.trim_rows("till_export")}
WHERE lower(item) = 'coffee' OR {sql.parse_decimal("price_per_unit")} = 2"""

WHOLE_PRICE_ROWS = """
SELECT transaction_id, item, price_per_unit::VARCHAR AS price_text
FROM till_ledger
WHERE price_per_unit = trunc(price_per_unit)"""

AMOUNT_MISMATCHES = """
SELECT transaction_id, sale.item, sale.price_per_unit, menu.price_per_unit AS menu_price,
    (total_spent - quantity * sale.price_per_unit::DECIMAL(20,2))::DECIMAL(22,2) AS total_gap,
    coalesce(total_gap <> 0, false) AS wrong_total,
    coalesce(sale.price_per_unit <> menu_price, false) AS off_menu_price
FROM till_ledger AS sale LEFT JOIN menu ON sale.item = menu.item
WHERE wrong_total OR off_menu_price"""

SPOT_CHECK_TRANSACTIONS = """
SELECT * FROM (
    SELECT *,
        EXISTS (
            SELECT 1 FROM flagged_ids AS flag
            WHERE reason = 'check' AND trim(flag.transaction_id, ' ') = sale.transaction_id
        ) AS by_id,
        transaction_date IS NOT DISTINCT FROM DATE '1900-01-01' AS by_date
    FROM till_ledger AS sale)
WHERE by_id OR by_date"""

SORT_LEDGER_BY_TOTAL = """
SELECT row_number() OVER (ORDER BY total_spent DESC NULLS LAST, transaction_id) AS sort_position, *
FROM till_ledger
ORDER BY sort_position"""

SAVE_QUERY_ANSWER = """
SELECT payment_method, location, transaction_date, transaction_id, count(*) AS row_count
FROM till_staging
GROUP BY ALL"""
