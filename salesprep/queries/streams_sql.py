"""DuckDB reference SQL for the final output of the streaming queries."""

from salesprep.queries import shared_sql as sql


def _any_missing(columns: tuple[str, ...]) -> str:
    return sql.each(columns, lambda c: f"{sql.normalize_text(c)} IS NULL", " OR ")


STREAM_CLEAN_FEED = (
    f"SELECT delivery_id, {sql.ALL_FIELDS} FROM {sql.accepted_deliveries()}"
)

STREAM_DROP_REPLAYS = f"SELECT DISTINCT sent_at, {sql.ALL_FIELDS} FROM till_feed"

STREAM_UPSERT_TRANSACTIONS = f"""
SELECT {sql.ALL_FIELDS}, delivery_id FROM {sql.first_per_id(sql.accepted_deliveries())}"""

STREAM_DAILY_REVENUE = f"""
SELECT transaction_date, count(*) AS orders, {sql.REVENUE} AS revenue
FROM {sql.first_per_id(sql.clean_rows("till_feed"))}
WHERE transaction_id <> '' AND transaction_date IS NOT NULL
GROUP BY ALL"""

STREAM_QUALITY_MONITOR = f"""
SELECT sent_at::DATE AS sent_date, hour(sent_at)::INT AS sent_hour, count(*) AS deliveries,
    count(*) FILTER ({_any_missing(sql.VALUE_COLUMNS)}) AS dirty_rows,
    count(*) FILTER ({_any_missing(("item", *sql.AMOUNT_COLUMNS))}) AS incomplete_rows,
    count(*) FILTER (arrived_at > sent_at + INTERVAL 1 HOUR) AS late_rows
FROM till_feed
GROUP BY ALL"""

STREAM_DUPLICATE_ALERTS = f"""
SELECT transaction_id, count(*) AS deliveries, bool_or(booked IS NOT NULL) AS in_ledger,
    min(delivery_id) AS first_delivery_id, max(delivery_id) AS last_delivery_id
FROM {sql.trim_rows("till_feed")}
LEFT JOIN (SELECT transaction_id, true AS booked FROM till_ledger) USING (transaction_id)
WHERE transaction_id <> ''
GROUP BY ALL
HAVING deliveries > 1 OR in_ledger"""
