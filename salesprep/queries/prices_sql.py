"""DuckDB SQL equivalents of the price queries."""

from salesprep.queries import shared_sql as sql

_SALES = (
    f"(SELECT lower(item) AS item, price_per_unit FROM {sql.parse_rows('till_export')})"
)
_ITEM_PRICE_PAIRS = f"(SELECT DISTINCT * FROM {_SALES} WHERE COLUMNS(*) IS NOT NULL)"

PRICES_PER_ITEM = f"""
SELECT item, count(*) AS price_count,
    string_agg(price_per_unit::VARCHAR, ', ' ORDER BY price_per_unit) AS prices
FROM {_ITEM_PRICE_PAIRS}
GROUP BY item"""

ITEMS_PER_PRICE = f"""
SELECT price_per_unit, count(*) AS item_count, string_agg(item, ', ' ORDER BY item) AS item_names
FROM {_ITEM_PRICE_PAIRS}
GROUP BY price_per_unit"""

SINGLE_PRICE_ITEMS = f"""
SELECT *, count(*) OVER () AS item_count,
    count(*) OVER (PARTITION BY price_per_unit) = 1 AS price_is_unique
FROM (SELECT * FROM {_ITEM_PRICE_PAIRS} QUALIFY count(*) OVER (PARTITION BY item) = 1)"""

LEARN_PRICE_LOOKUP = f"""
SELECT price_per_unit, item FROM {_ITEM_PRICE_PAIRS} QUALIFY count(*) OVER (PARTITION BY price_per_unit) = 1"""

DOMINANT_ITEM_PER_PRICE = f"""
WITH sales AS {_SALES},
per_item AS (
    SELECT price_per_unit, item, count(*) AS item_rows FROM sales WHERE item IS NOT NULL
    GROUP BY ALL),
per_price AS (
    SELECT price_per_unit, count(item) AS named_rows, count(*) - count(item) AS fillable_rows
    FROM sales GROUP BY ALL)
SELECT * FROM per_item JOIN per_price USING (price_per_unit)
WHERE named_rows >= 5 AND 10 * item_rows >= 9 * named_rows"""
