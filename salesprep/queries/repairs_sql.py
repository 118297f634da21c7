"""DuckDB SQL equivalents of the repair queries."""

from itertools import combinations

from salesprep.queries import shared_sql as sql

_PARSED = sql.parse_rows("till_export")


def _cast_money_sql(amount: str) -> str:
    return f"try_cast(round({amount}, 2) AS DECIMAL(10,2))"


REPAIRABLE_ROWS = f"""
SELECT transaction_id, quantity, price_per_unit, total_spent,
    coalesce({sql.each(sql.AMOUNT_COLUMNS, lambda c: f"if({c} IS NULL, '{c}', NULL)")}) AS missing_column,
    CASE missing_column
        WHEN 'total_spent' THEN quantity * price_per_unit::DECIMAL(20,2)
        WHEN 'quantity' THEN {sql.exact_divide("total_spent", "price_per_unit")}
        ELSE {sql.exact_divide("total_spent", "quantity")}
    END::DECIMAL(24,6) AS derived_value
FROM {_PARSED}
WHERE list_count([quantity, price_per_unit, total_spent]) = 2"""

UNRESOLVED_ITEMS = f"""
SELECT transaction_id, price_per_unit, price_per_unit IN (3, 4) AS shared_price
FROM {_PARSED}
WHERE item IS NULL AND shared_price IS NOT NULL"""

LOOKUP_FILL_CANDIDATES = f"""
SELECT transaction_id, if(item IS NULL, 'item', 'price_per_unit') AS fills,
    lookup_item, listed::DECIMAL(10,1) AS lookup_price
FROM {_PARSED}
JOIN (VALUES ('Coffee', 2), ('Cookie', 1), ('Salad', 5), ('Tea', 1.5)) AS t(lookup_item, listed)
    ON (price_per_unit IS NULL AND lower(item) = lower(lookup_item))
    OR (item IS NULL AND price_per_unit = listed)"""

_NUMBERED_EXPORT = (
    "(SELECT *, till_export AS raw, row_number() OVER () AS row_no FROM till_export)"
)


def _repair_trace_sql(parsed_sql: str) -> str:
    """Build a subquery that unpivots each sale's item and amounts, with any repair rule applied."""
    return f"""(
    SELECT row_no, transaction_id, unnest([
        struct_pack(
            column_name := 'item', raw_text := raw.item, new_text := item_5,
            rule_no := CASE WHEN item IS NOT NULL THEN NULL
                WHEN item_1 IS NOT NULL THEN 1 WHEN item_5 IS NOT NULL THEN 5 END),
        ('quantity', raw.quantity, try_cast(round(quantity_6) AS INT)::VARCHAR,
            CASE WHEN quantity IS NOT NULL THEN NULL
                WHEN quantity_3 IS NOT NULL THEN 3 WHEN quantity_6 IS NOT NULL THEN 6 END),
        ('price_per_unit', raw.price_per_unit, {_cast_money_sql("price_6")}::VARCHAR,
            CASE WHEN price_per_unit IS NOT NULL THEN NULL WHEN price_1 IS NOT NULL THEN 1
                WHEN price_4 IS NOT NULL THEN 4 WHEN price_6 IS NOT NULL THEN 6 END),
        ('total_spent', raw.total_spent, {_cast_money_sql("total_2")}::VARCHAR,
            CASE WHEN total_spent IS NULL AND total_2 IS NOT NULL THEN 2 END)
    ], recursive := true)
    FROM {sql.repair_rows(parsed_sql)})"""


_FILLED_CELLS = f"(FROM {_repair_trace_sql(sql.parse_rows(_NUMBERED_EXPORT))} WHERE rule_no IS NOT NULL)"

REPAIR_AUDIT_TRAIL = f"SELECT * EXCLUDE (row_no) FROM {_FILLED_CELLS}"

DRY_RUN_REPAIR = f"""
SELECT rule_no::INT AS rule_no,
    count(DISTINCT row_no) AS rows_changed, count(row_no) AS cells_filled
FROM range(1, 7) AS rules(rule_no) LEFT JOIN {_FILLED_CELLS} USING (rule_no)
GROUP BY ALL"""

_ORDER_COLUMNS = ("item", *sql.AMOUNT_COLUMNS)
_MASK_COMBINATIONS = [
    list(mask) for size in (1, 2) for mask in combinations(_ORDER_COLUMNS, size)
]
_MASKED_COLUMNS = sql.each(
    _ORDER_COLUMNS, lambda c: f"if(list_contains(hidden, '{c}'), NULL, {c}) AS {c}"
)

# In each backtest row, row_no holds the masked column names and raw holds the ground truth.
_BACKTEST_ROWS = f"""(
SELECT transaction_id, {_MASKED_COLUMNS}, hidden AS row_no, raw
FROM (
    SELECT *, unnest({_MASK_COMBINATIONS}) AS hidden,
        struct_pack(
            item, quantity := round(quantity)::INT::VARCHAR,
            price_per_unit := price_per_unit::VARCHAR, total_spent := total_spent::VARCHAR) AS raw
    FROM {_PARSED}
    WHERE {sql.each(_ORDER_COLUMNS, lambda c: f"{c} IS NOT NULL", " AND ")}))"""

REPAIR_ACCURACY = f"""
SELECT array_to_string(row_no, ',') AS hidden_columns, column_name, rule_no, count(*) AS cells,
    count(*) FILTER (lower(new_text) = lower(raw_text)) AS correct_cells
FROM {_repair_trace_sql(_BACKTEST_ROWS)}
WHERE list_contains(row_no, column_name)
GROUP BY ALL"""

REVENUE_RECOVERED_BY_REPAIR = f"""
SELECT date_trunc('month', transaction_date)::DATE AS sale_month, count(*) AS row_count,
    count(earlier.item) AS named_before, count(*) FILTER (item <> 'Unknown') AS named_after,
    sum(round(earlier.quantity))::BIGINT AS units_before, {sql.UNITS} AS units_after,
    sum(earlier.total_spent)::DECIMAL(20,2) AS revenue_before, {sql.REVENUE} AS revenue_after
FROM {sql.finalize_rows(sql.repair_rows(f"(SELECT *, parsed AS earlier FROM {_PARSED} AS parsed)"))}
GROUP BY ALL"""

REPAIR_UNTIL_STABLE = f"""
WITH RECURSIVE by_item AS (
    SELECT lower(item) AS name, min(price_per_unit) AS listed_price FROM menu
    WHERE price_per_unit IS NOT NULL GROUP BY ALL HAVING count(*) = 1),
by_price AS (
    SELECT price_per_unit AS price, min(item) AS listed_item FROM menu
    GROUP BY ALL HAVING count(*) = 1),
states AS (
    SELECT row_number() OVER () AS row_no, transaction_id,
        struct_pack(item, quantity, price_per_unit, total_spent) AS sale, 0 AS rounds
    FROM {_PARSED}
    UNION ALL
    SELECT row_no, transaction_id,
        struct_pack(
            item := coalesce(sale.item, listed_item),
            quantity := coalesce(sale.quantity,
                {_cast_money_sql(sql.exact_divide("sale.total_spent", "sale.price_per_unit", 2))}),
            price_per_unit := coalesce(sale.price_per_unit, if(listed_price IS NULL,
                {_cast_money_sql(sql.exact_divide("sale.total_spent", "sale.quantity", 2))},
                {_cast_money_sql("listed_price")})),
            total_spent := coalesce(sale.total_spent,
                {_cast_money_sql("sale.quantity * sale.price_per_unit::DECIMAL(20,2)")})
        ) AS filled,
        rounds + 1
    FROM states
    LEFT JOIN by_item ON name = lower(sale.item)
    LEFT JOIN by_price ON price = sale.price_per_unit
    WHERE filled IS DISTINCT FROM sale)
SELECT transaction_id, sale.*, rounds FROM states
QUALIFY rounds = max(rounds) OVER (PARTITION BY row_no)"""
