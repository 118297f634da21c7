"""DuckDB SQL equivalents of the missing-value queries."""

from salesprep.queries import shared_sql as sql

_ORDERS = "(SELECT transaction_id, item, quantity, price_per_unit, total_spent FROM till_ledger)"


def _mean_sql(column: str, window: str, scale: int) -> str:
    return sql.exact_divide(
        f"sum({column}) OVER {window}", f"count({column}) OVER {window}", scale
    )


def _count_changes_sql(column: str) -> str:
    old, new = f"stored.{column}", f"filled.{column}"
    return f"""
    SELECT '{column}' AS column_name,
        count({new}) FILTER ({old} IS NULL) AS filled_cells,
        count({old}) FILTER ({new} IS NULL) AS cleared_cells,
        count(*) FILTER ({old} <> {new}) AS altered_cells
    FROM till_ledger AS stored JOIN filled USING (transaction_id)"""


FILL_FROM_MENU = f"""
WITH listed AS (
    SELECT item AS name, try_cast(price_per_unit AS DECIMAL(10,2)) AS price FROM menu
    WHERE {sql.is_known_label("item")} AND price IS NOT NULL),
offers AS (
    SELECT *,
        (SELECT price FROM listed WHERE name = item AND price_per_unit IS NULL) AS new_price,
        (SELECT min(name) FROM listed WHERE price = price_per_unit AND NOT {sql.is_known_label("item")}
         HAVING count(*) = 1) AS new_item
    FROM till_ledger)
SELECT * EXCLUDE (new_price, new_item)
    REPLACE (
        coalesce(new_item, item) AS item, coalesce(new_price, price_per_unit) AS price_per_unit),
    CASE WHEN new_price IS NOT NULL THEN 'price_per_unit' WHEN new_item IS NOT NULL THEN 'item' END
        AS filled_column
FROM offers"""

PREVIEW_CHANGES = f"""
WITH filled AS ({FILL_FROM_MENU}) {sql.each(sql.VALUE_COLUMNS, _count_changes_sql, " UNION ALL ")}"""

FILL_PLACEHOLDERS = f"""
SELECT * REPLACE (
    {sql.label_or_unknown("item")} AS item,
    coalesce(payment_method, 'Unknown') AS payment_method,
    coalesce(location, 'Unknown') AS location,
    coalesce(transaction_date, DATE '1900-01-01') AS transaction_date)
FROM till_ledger"""

DROP_MISSING_CRITICAL = f"""
SELECT * FROM till_ledger
WHERE {sql.is_known_label("item")} AND list_count([quantity, price_per_unit, total_spent]) = 3"""

IMPUTE_MEAN = f"SELECT * FROM {sql.impute_amounts(_ORDERS, _mean_sql)}"

IMPUTE_MEDIAN = f"SELECT * FROM {sql.impute_amounts(_ORDERS, sql.median)}"
