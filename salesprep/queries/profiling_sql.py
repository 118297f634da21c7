"""DuckDB SQL equivalents of the profiling queries."""

from itertools import permutations

from salesprep.queries import shared_sql as sql

_NORMALIZED_EXPORT = sql.nullify_marker_fields("till_export")
_UNION = "\nUNION ALL\n"


def _profile_column_sql(column: str) -> str:
    trimmed_expr = sql.trimmed(column)
    return f"""
    SELECT '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({column} IS NULL) AS null_cells,
        count(*) FILTER ({trimmed_expr} = '') AS blank_cells,
        count(*) FILTER (lower({trimmed_expr}) = 'error') AS error_cells,
        count(*) FILTER (lower({trimmed_expr}) = 'unknown') AS unknown_cells,
        count(*) FILTER ({trimmed_expr} <> {column}) AS padded_cells,
        count(DISTINCT {column}) AS distinct_values,
        max(length({column}))::INT AS max_length
    FROM till_export"""


def _audit_cast_sql(column: str) -> str:
    target_type = "varchar(20)"
    failure_condition = f"length({column}) > 20"
    if column in sql.AMOUNT_COLUMNS:
        target_type = "int" if column == "quantity" else "decimal(10,2)"
        failure_condition = f"{sql.parse_decimal(column)} IS NULL"
    elif column == "transaction_date":
        target_type = "date"
        failure_condition = f"{sql.date(column)} IS NULL"
    return f"""
    SELECT '{column}' AS column_name, '{target_type}' AS target_type, count({column}) AS present_cells,
        count({column}) FILTER ({failure_condition}) AS failed_cells,
        min({column}) FILTER ({failure_condition}) AS first_failure
    FROM tidy"""


def _column_dependency_sql(from_column: str, to_column: str) -> str:
    return f"""
    SELECT '{from_column}' AS from_column, '{to_column}' AS to_column,
        coalesce(sum(together), 0)::BIGINT AS row_count, count(*) AS from_values,
        count(*) FILTER (partners > 1) AS ambiguous_values,
        coalesce(sum(commonest), 0)::BIGINT AS agreeing_rows
    FROM (
        SELECT sum(n) AS together, count(*) AS partners, max(n) AS commonest
        FROM (
            SELECT lower({from_column}) AS a, lower({to_column}) AS b, count(*) AS n FROM tidy GROUP BY ALL)
        WHERE a IS NOT NULL AND b IS NOT NULL
        GROUP BY a)"""


def _count_nulls_sql(column: str) -> str:
    return f"""
    SELECT '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_cells
    FROM till_ledger"""


def _length_violations_sql(column: str) -> str:
    return f"SELECT '{column}_length', count(*) FROM till_staging WHERE length({column}) > 20"


PROFILE_EXPORT = sql.each(sql.FIELDS, _profile_column_sql, _UNION)

AUDIT_TYPE_CONVERSION = (
    f"WITH tidy AS {_NORMALIZED_EXPORT} {sql.each(sql.FIELDS, _audit_cast_sql, _UNION)}"
)

CHECK_CONSTRAINTS = f"""
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'transaction_id_not_null' AS constraint_name, count(*) AS violations
    FROM till_staging WHERE transaction_id IS NULL
    UNION ALL
    SELECT 'transaction_id_unique', count(transaction_id) - count(DISTINCT transaction_id)
    FROM till_staging
    UNION ALL
    {sql.each(("transaction_id", *sql.LABEL_COLUMNS), _length_violations_sql, _UNION)})"""

DISTINCT_VALUE_COMBINATIONS = f"""
SELECT DISTINCT item, quantity, price_per_unit, total_spent FROM {sql.trim_rows("till_export")}"""

MISSING_VALUE_PATTERNS = f"""
SELECT concat_ws(',', {sql.each(sql.VALUE_COLUMNS, lambda c: f"if({c} IS NULL, '{c}', NULL)")})
        AS missing_columns,
    count(*) AS row_count, sum({sql.parse_decimal("total_spent")})::DECIMAL(20,2) AS revenue
FROM {_NORMALIZED_EXPORT}
GROUP BY ALL"""

COLUMN_DEPENDENCIES = f"""
WITH tidy AS {_NORMALIZED_EXPORT}
{_UNION.join(_column_dependency_sql(*pair) for pair in permutations(sql.VALUE_COLUMNS, 2))}"""

APPROX_FREQUENT_VALUES = f"""
SELECT column_name, value_text, count(*) AS approx_rows
FROM (UNPIVOT {sql.trim_rows("till_export")} ON COLUMNS(*) INTO NAME column_name VALUE value_text)
GROUP BY ALL
HAVING count(*) >= 0.003 * (SELECT count(*) FROM till_export)"""

LEDGER_OVERVIEW = f"""
SELECT count(*) AS row_count,
    count(*) FILTER (quantity IS NULL) AS null_quantities,
    count(*) FILTER (price_per_unit IS NULL) AS null_prices,
    count(*) FILTER (total_spent IS NULL) AS null_totals,
    count(*) FILTER (NOT ({sql.is_known_label("item")} AND {sql.is_known_label("payment_method")} AND {sql.HAS_KNOWN_DATE}))
        AS placeholder_rows,
    min(transaction_date) FILTER ({sql.HAS_KNOWN_DATE}) AS first_date,
    max(transaction_date) FILTER ({sql.HAS_KNOWN_DATE}) AS last_date,
    {sql.UNITS} AS units, {sql.REVENUE} AS revenue
FROM till_ledger"""

DAYS_WITHOUT_SALES = f"""
WITH busy AS (
    SELECT transaction_date AS day, lead(transaction_date) OVER (ORDER BY transaction_date) AS next
    FROM (SELECT DISTINCT transaction_date FROM till_ledger WHERE {sql.HAS_KNOWN_DATE}))
SELECT transaction_date, dayname(transaction_date) AS day_name
FROM (SELECT day + unnest(range(1, next - day))::INT AS transaction_date FROM busy)"""

MENU_MISMATCHES = f"""
SELECT item, false AS on_menu, count(*) AS orders, {sql.REVENUE} AS revenue
FROM till_ledger ANTI JOIN menu USING (item) WHERE {sql.is_known_label("item")} GROUP BY item
UNION ALL
SELECT item, true, 0, NULL FROM menu ANTI JOIN till_ledger USING (item) WHERE {sql.is_known_label("item")}"""

NULL_COUNTS = sql.each(sql.FIELDS, _count_nulls_sql, _UNION)
