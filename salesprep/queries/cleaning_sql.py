"""DuckDB SQL equivalents of the cleaning queries."""

from collections.abc import Callable

from salesprep.queries import shared_sql as sql

_NORMALIZED_EXPORT = sql.nullify_marker_fields("till_export")

_VOCABULARY = {
    "item": "(SELECT item AS entry FROM menu)",
    "payment_method": "(SELECT unnest(['Cash', 'Credit Card', 'Digital Wallet']) AS entry)",
    "location": "(SELECT unnest(['In-store', 'Takeaway']) AS entry)",
}


def _cast_sql(column: str) -> str:
    if column == "quantity":
        return f"round({sql.parse_decimal(column)})::INT"
    if column in sql.AMOUNT_COLUMNS:
        return sql.parse_decimal(column)
    if column == "transaction_date":
        return sql.date(column)
    return f"if(length({column}) <= 20, {column}, NULL)"


def _name_if_cast_failed(column: str) -> str:
    return f"if({column} IS NOT NULL AND {_cast_sql(column)} IS NULL, '{column}', NULL)"


def _folded(expr: str) -> str:
    return rf"lower(trim(regexp_replace({expr}, '[ \t\x{{A0}}]+', ' ', 'g'), ' '))"


def _exact_match_sql(column: str) -> str:
    return f"""(
    SELECT min(entry) FROM {_VOCABULARY[column]} WHERE {_folded("entry")} = {_folded(column)}
    HAVING count(*) = 1)"""


def _fuzzy_match_sql(column: str) -> str:
    """Match within one edit by common prefix and suffix, as DuckDB's levenshtein() counts bytes."""
    return f"""(
    SELECT CASE WHEN count(*) FILTER (a = b) = 1 THEN min(entry) FILTER (a = b)
        WHEN count(*) = 1 THEN min(entry) END
    FROM (
        SELECT entry, lower(entry) AS a, lower({column}) AS b,
            greatest(length(a), length(b)) - 1 AS kept
        FROM {_VOCABULARY[column]}
        WHERE abs(length(lower(entry)) - length(lower({column}))) <= 1)
    WHERE list_bool_or([
        left(a, i) = left(b, i) AND right(a, kept - i) = right(b, kept - i)
        FOR i IN range(kept + 1)]))"""


def _correct_labels_sql(table: str, match_sql: Callable[[str], str]) -> str:
    labels = sql.each(
        sql.LABEL_COLUMNS, lambda c: f"coalesce({match_sql(c)}, {c}) AS {c}"
    )
    return f"(SELECT * REPLACE ({labels}) FROM {table})"


def _parse_date_sql(expr: str) -> str:
    return f"coalesce({', '.join(sql.parse_date_by_format(expr).values())})"


CLEAN_TRANSACTIONS = f"SELECT * FROM {sql.clean_rows('till_export')}"

CAST_EXPORT_TYPES = f"""
SELECT {sql.each(sql.FIELDS, lambda c: f"{_cast_sql(c)} AS {c}")},
    concat_ws(',', {sql.each(sql.FIELDS, _name_if_cast_failed)}) AS failed_columns
FROM {_NORMALIZED_EXPORT}"""

STANDARDIZE_LABELS = f"""
SELECT transaction_id, item, payment_method, location FROM {_correct_labels_sql(_NORMALIZED_EXPORT, _exact_match_sql)}"""

CORRECT_TYPOS = f"""
SELECT transaction_id, item, payment_method, location FROM {_correct_labels_sql(_NORMALIZED_EXPORT, _fuzzy_match_sql)}"""

_DATE_FORMAT_CASES = " ".join(
    f"WHEN {date_expr} IS NOT NULL THEN '{fmt}'"
    for fmt, date_expr in sql.parse_date_by_format("raw_date").items()
)

STANDARDIZE_DATES = f"""
SELECT *, {_parse_date_sql("raw_date")} AS transaction_date,
    CASE WHEN {sql.normalize_text("raw_date")} IS NULL THEN 'missing' {_DATE_FORMAT_CASES} ELSE 'invalid' END
        AS date_form
FROM (SELECT transaction_id, transaction_date AS raw_date FROM {sql.trim_rows("till_export")})"""

DEEP_CLEAN_EXPORT = f"""
WITH standard AS MATERIALIZED {_correct_labels_sql(_NORMALIZED_EXPORT, _exact_match_sql)},
corrected AS MATERIALIZED {_correct_labels_sql("standard", _fuzzy_match_sql)},
parsed AS {sql.parse_rows("corrected", _parse_date_sql("transaction_date"))},
remaining AS (
    SELECT DISTINCT * FROM {sql.finalize_rows(sql.repair_rows("parsed"))}
    WHERE transaction_id <> '' AND (item <> 'Unknown' OR total_spent IS NOT NULL))
SELECT * FROM {sql.impute_amounts("remaining", sql.median)}"""
