"""DuckDB SQL equivalents of the duplicate detection queries."""

from salesprep.queries import shared_sql as sql

_CONTENT_COLUMNS = ", ".join(sql.VALUE_COLUMNS)
_NORMALIZED_EXPORT = f"""(
SELECT * REPLACE ({sql.each(sql.LABEL_COLUMNS, lambda c: f"lower({c}) AS {c}")})
FROM {sql.trim_rows("till_export")})"""


def _count_duplicates_sql(columns: str, table: str) -> str:
    return f"SELECT {columns}, count(*) AS row_count FROM {table} GROUP BY ALL HAVING row_count > 1"


DUPLICATE_IDS = _count_duplicates_sql("transaction_id", sql.trim_rows("till_export"))

CONTENT_DUPLICATES = _count_duplicates_sql(_CONTENT_COLUMNS, _NORMALIZED_EXPORT)

EXACT_DUPLICATES = _count_duplicates_sql(sql.ALL_FIELDS, "till_staging")

NUMBER_DUPLICATES = f"""
SELECT *, row_number() OVER (PARTITION BY {_CONTENT_COLUMNS} ORDER BY transaction_id NULLS FIRST) AS row_num
FROM {_NORMALIZED_EXPORT}"""

SURPLUS_DUPLICATES = f"{NUMBER_DUPLICATES} QUALIFY row_num > 1"

DEDUP_KEEP_FIRST = f"""
SELECT * FROM till_feed
WHERE delivery_id IN (SELECT min(delivery_id) FROM till_feed GROUP BY sent_at, {sql.ALL_FIELDS})"""

_KNOWN_LABELS = sql.each(
    sql.LABEL_COLUMNS, lambda c: f"if({sql.is_known_label(c)}, {c}, NULL) AS {c}"
)

RESOLVE_CONFLICTING_IDS = f"""
SELECT transaction_id,
    {sql.each(sql.VALUE_COLUMNS, lambda c: f"if(count(DISTINCT {c}) = 1, any_value({c}), NULL) AS {c}")},
    count(*) AS versions,
    concat_ws(',', {sql.each(sql.VALUE_COLUMNS, lambda c: f"if(count(DISTINCT {c}) > 1, '{c}', NULL)")})
        AS conflicting_columns
FROM (SELECT DISTINCT * REPLACE ({_KNOWN_LABELS}) FROM {sql.clean_rows("till_export")})
WHERE transaction_id <> ''
GROUP BY transaction_id
HAVING versions > 1"""

RESENT_EXPORTS = """
SELECT file_name, min(file_name) OVER (PARTITION BY lines) AS original, len(lines) AS data_lines
FROM (
    SELECT file_name, list((line_no, line_text) ORDER BY line_no) AS lines
    FROM export_lines WHERE line_no <> 1 GROUP BY ALL)
QUALIFY file_name <> original"""

ADD_SURROGATE_KEY = f"""
SELECT row_number() OVER (ORDER BY {sql.each(sql.FIELDS, lambda c: f"{c} NULLS FIRST")}) AS id, *
FROM till_staging"""
