"""DuckDB SQL equivalents of the loading queries."""

from salesprep.queries import shared_sql as sql

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_IS_WELL_FORMED = (
    f"regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{7}}')"
)
_PARSED_FIELDS = f"""[
    if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    FOR field IN regexp_extract_all(',' || line_text, ',{_FIELD_PATTERN}', 1)]"""

_LOADED_ROWS = f"""(
SELECT file_name, {sql.each(sql.FIELDS, lambda c: f"fields[{sql.FIELDS.index(c) + 1}] AS {c}")}
FROM (
    SELECT file_name, {_PARSED_FIELDS} AS fields
    FROM export_lines
    WHERE line_no <> 1 AND {_IS_WELL_FORMED}))"""

LOAD_CSV_EXPORT = f"SELECT * FROM {_LOADED_ROWS}"

CSV_TO_DASHBOARD = f"""
SELECT date_trunc('month', transaction_date)::DATE AS sale_month, item,
    count(*) AS orders, {sql.UNITS} AS units, {sql.REVENUE} AS revenue
FROM {sql.publishable_rows(sql.clean_rows(_LOADED_ROWS))}
GROUP BY ALL"""

RESUME_CSV_LOAD = f"""
SELECT file_name,
    count(*) FILTER (line_no <> 1) AS data_lines,
    count(*) FILTER (line_no <> 1 AND line_text = '') AS empty_lines,
    count(*) FILTER (line_no <> 1 AND line_text <> '' AND NOT {_IS_WELL_FORMED}) AS malformed_lines,
    count(*) FILTER (line_no <> 1 AND {_IS_WELL_FORMED}) AS loaded_rows
FROM export_lines
GROUP BY ALL"""

NORMALIZE_CSV_HEADERS = f"""
WITH split AS (
    SELECT file_name, regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*"?)*)', 1) AS fields
    FROM export_lines WHERE line_no = 1),
named AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS field_no,
        trim(regexp_replace(lower(unnest(fields)), '[^a-z0-9]+', '_', 'g'), '_') AS column_name
    FROM split)
SELECT *, column_name IS NOT DISTINCT FROM {list(sql.FIELDS)}[field_no] AS as_expected FROM named"""

_STANDARD_NAME = "trim(regexp_replace(lower(field), '[^a-z0-9]+', '_', 'g'), '_')"

LOAD_CSV_BY_HEADER = f"""
WITH lines AS (SELECT * FROM later_exports UNION ALL BY NAME SELECT * FROM export_lines),
headers AS (
    SELECT file_name, load_no, [
        if({_STANDARD_NAME} = 'qty', 'quantity', {_STANDARD_NAME})
        FOR field IN regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*"?)*)', 1)] AS names
    FROM lines WHERE line_no = 1),
split AS (
    SELECT file_name, load_no, {_PARSED_FIELDS} AS fields
    FROM lines
    WHERE line_no <> 1 AND regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*'))
SELECT split.file_name, split.load_no,
    {sql.each(sql.FIELDS, lambda c: f"fields[list_position(names, '{c}')] AS {c}")}
FROM split JOIN headers
    ON split.file_name = headers.file_name AND split.load_no IS NOT DISTINCT FROM headers.load_no
WHERE len(fields) = len(names)
    AND {sql.each(sql.FIELDS, lambda c: f"len([n FOR n IN names IF n = '{c}']) = 1", " AND ")}"""

# An ID is added by the run that loads its first version and withdrawn by the run that loads its
# second. If both versions arrive in the same run, the ID is never published.
REPUBLISH_CHANGED_SALES = f"""
WITH runs AS (
    SELECT DISTINCT load_no, 1 + dense_rank() OVER (ORDER BY load_no) AS run FROM later_exports),
versions AS (
    SELECT {sql.ALL_FIELDS}, min(coalesce(run, 1))::INT AS added_run
    FROM {sql.clean_rows(f"({LOAD_CSV_BY_HEADER})")} LEFT JOIN runs USING (load_no)
    WHERE {sql.MEETS_TABLE_CONSTRAINTS}
    GROUP BY ALL)
SELECT *, lead(added_run) OVER in_order AS withdrawn_run
FROM versions
WINDOW in_order AS (PARTITION BY transaction_id ORDER BY added_run)
QUALIFY row_number() OVER in_order = 1 AND withdrawn_run IS DISTINCT FROM added_run"""

STAGE_EXPORT = f"""
SELECT * REPLACE (
    coalesce(payment_method, 'Unknown') AS payment_method,
    coalesce(location, 'Unknown') AS location)
FROM {sql.nullify_marker_fields("till_export")}"""

APPEND_EXPORT_TO_STAGING = (
    "SELECT * FROM till_staging UNION ALL BY NAME SELECT * FROM till_export"
)

RECOVER_DOUBLE_LOAD = f"""
SELECT DISTINCT * FROM till_staging
WHERE NOT list_has_any([{", ".join(sql.VALUE_COLUMNS)}], ['', 'ERROR', 'UNKNOWN'])"""
