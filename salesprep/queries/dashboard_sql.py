"""DuckDB SQL equivalents of the dashboard queries."""

from salesprep.queries import reports_sql as reports
from salesprep.queries import shared_sql as sql

_FILLED_LABELS = sql.each(
    sql.LABEL_COLUMNS, lambda c: f"{sql.label_or_unknown(c)} AS {c}"
)

EXPORT_FOR_DASHBOARD = f"""
SELECT * REPLACE ({_FILLED_LABELS}, if({sql.HAS_KNOWN_DATE}, transaction_date, NULL) AS transaction_date)
FROM till_ledger"""

EXPORT_DASHBOARD_CSV = EXPORT_FOR_DASHBOARD

CALCULATED_COLUMNS = f"""
SELECT transaction_id,
    coalesce(total_spent, quantity * price_per_unit::DECIMAL(20,2))::DECIMAL(22,2) AS total_sales,
    if({sql.HAS_KNOWN_DATE}, monthname(transaction_date), NULL) AS month_name,
    if({sql.HAS_KNOWN_DATE}, dayname(transaction_date), NULL) AS day_name,
    {sql.ORDER_SIZE} AS order_size, {sql.CATEGORY} AS item_category
FROM till_ledger"""

_KNOWN_ITEMS = f"SELECT * FROM ({reports.ITEM_SALES}) WHERE is_known"
_KPIS = ("revenue", "orders", "units", "avg_order_value", "avg_unit_price")
_CATEGORY_LABEL = "coalesce(item_category, 'Other')"
_REPORT_METRICS = [
    *(("headline_kpis", f"'{kpi}'", kpi, reports.HEADLINE_KPIS) for kpi in _KPIS),
    ("item_revenue", "item", "revenue", _KNOWN_ITEMS),
    ("item_units", "item", "units", _KNOWN_ITEMS),
    ("large_orders_by_item", "item", "order_count", reports.LARGE_ORDERS_BY_ITEM),
    ("orders_by_weekday", "day_name", "orders", reports.ORDERS_BY_WEEKDAY),
    ("orders_by_month", "month_name", "orders", reports.ORDERS_BY_MONTH),
    ("share_by_location", "location", "revenue_pct", reports.SHARE_BY_LOCATION),
    ("share_by_payment", "payment_method", "revenue_pct", reports.SHARE_BY_PAYMENT),
    (
        "revenue_by_category",
        _CATEGORY_LABEL,
        "total_revenue",
        reports.REVENUE_BY_CATEGORY,
    ),
]

SALES_REPORT_PACK = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, {label} AS label, {metric_col}::DECIMAL(26,6) AS figure FROM ({query})"
    for name, label, metric_col, query in _REPORT_METRICS
)

SLICER_CUBE = f"""
SELECT category, item, payment_method, location, sale_month,
    count(*) AS orders, {sql.REVENUE} AS revenue,
    {sql.exact_divide("sum(total_spent)", "count(*)")}::DOUBLE AS avg_order_value
FROM (
    SELECT {sql.label_or_unknown("category")} AS category, {_FILLED_LABELS},
        if({sql.HAS_KNOWN_DATE}, strftime(transaction_date, '%Y-%m'), 'Unknown') AS sale_month, total_spent
    FROM till_ledger LEFT JOIN (SELECT item, category FROM menu) USING (item))
GROUP BY CUBE (category, item, payment_method, location, sale_month)
HAVING orders > 0"""

REFRESH_DAILY_SUMMARY = f"""
WITH changed AS (
    (FROM till_ledger EXCEPT FROM ledger_backup) UNION (FROM ledger_backup EXCEPT FROM till_ledger))
SELECT *, coalesce(transaction_date IN (SELECT transaction_date FROM changed), false) AS refreshed
FROM (
    SELECT transaction_date, count(*) AS orders, {sql.UNITS} AS units, {sql.REVENUE} AS revenue
    FROM till_ledger WHERE {sql.HAS_KNOWN_DATE} GROUP BY ALL)"""
