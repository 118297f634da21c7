"""DuckDB reference SQL for the sales report queries."""

from salesprep.queries import shared_sql as sql

_KNOWN_ITEM_SALES = f"(SELECT * FROM till_ledger WHERE {sql.is_known_label('item')})"
_DATED_SALES = f"(SELECT * FROM till_ledger WHERE {sql.HAS_KNOWN_DATE})"
_DATED_KNOWN_ITEM_SALES = (
    f"(SELECT * FROM {_KNOWN_ITEM_SALES} WHERE {sql.HAS_KNOWN_DATE})"
)
_DISTINCT_ORDER_COUNT = "count(DISTINCT transaction_id)"
_SEASON = (
    "['Winter', 'Spring', 'Summer', 'Autumn'][month(transaction_date) % 12 // 3 + 1]"
)


def _top_items_sql(sales_query: str) -> str:
    return f"""
    SELECT payment_method, item, {sql.REVENUE} AS revenue,
        dense_rank() OVER (PARTITION BY payment_method ORDER BY revenue DESC NULLS LAST)
            AS revenue_rank
    FROM ({sales_query})
    GROUP BY payment_method, item
    QUALIFY revenue_rank <= 3"""


def _revenue_share_sql(column: str) -> str:
    return f"""
    SELECT *, {sql.exact_divide("100 * revenue", "sum(revenue) OVER ()")}::DOUBLE AS revenue_pct
    FROM (
        SELECT {column}, {sql.REVENUE} AS revenue FROM {_KNOWN_ITEM_SALES} WHERE {sql.is_known_label(column)}
        GROUP BY ALL)"""


RAW_TO_TOP_ITEMS = _top_items_sql(f"""
    SELECT lower(payment_method) AS payment_method, lower(item) AS item, total_spent
    FROM {sql.clean_rows("till_export")} AS sale
    WHERE 'Unknown' NOT IN (sale.item, sale.payment_method)""")

ORDER_COUNT = f"""
SELECT date_trunc('month', transaction_date)::DATE AS sale_month, {_DISTINCT_ORDER_COUNT} AS orders
FROM {sql.parse_rows("till_export")}
WHERE transaction_id <> ''
GROUP BY ALL"""

TOP_ITEMS_PER_PAYMENT = _top_items_sql(
    f"SELECT * FROM {_KNOWN_ITEM_SALES} WHERE {sql.is_known_label('payment_method')}"
)

HEADLINE_KPIS = f"""
SELECT *, {sql.exact_divide("revenue", "orders")}::DOUBLE AS avg_order_value,
    {sql.exact_divide("revenue", "units")}::DOUBLE AS avg_unit_price
FROM (SELECT {sql.REVENUE} AS revenue, {_DISTINCT_ORDER_COUNT} AS orders, {sql.UNITS} AS units FROM {_KNOWN_ITEM_SALES})"""

ITEM_SALES = f"""
SELECT {sql.label_or_unknown("item")} AS item, {sql.is_known_label("item")} AS is_known,
    {sql.REVENUE} AS revenue, {sql.UNITS} AS units
FROM till_ledger
GROUP BY 1, 2"""

UNITS_BY_ITEM = (
    f"SELECT item, {sql.UNITS} AS units FROM {_KNOWN_ITEM_SALES} GROUP BY ALL"
)

ABOVE_AVERAGE_ITEMS = f"""
SELECT item, revenue FROM ({ITEM_SALES})
QUALIFY revenue * count(revenue) OVER () > sum(revenue) OVER ()
ORDER BY revenue DESC, item
LIMIT 3"""

ORDERS_BY_SIZE = f"""
SELECT item, {sql.ORDER_SIZE} AS order_size, count(*) AS order_count
FROM {_KNOWN_ITEM_SALES}
WHERE order_size IS NOT NULL
GROUP BY ALL"""

LARGE_ORDERS_BY_ITEM = f"SELECT * FROM ({ORDERS_BY_SIZE}) WHERE order_size = 'Large'"

ITEM_PEAK_PERIODS = f"""
SELECT item, period_kind, period_name, {sql.UNITS} AS units
FROM (
    SELECT *, unnest(['month', 'weekday', 'quarter', 'season']) AS period_kind,
        unnest([monthname(transaction_date), dayname(transaction_date),
            'Q' || quarter(transaction_date), {_SEASON}]) AS period_name
    FROM {_DATED_KNOWN_ITEM_SALES}
    WHERE quantity IS NOT NULL)
GROUP BY item, period_kind, period_name
QUALIFY units = max(units) OVER (PARTITION BY item, period_kind)"""

REVENUE_BY_CATEGORY = f"""
SELECT *, (sum(total_revenue) OVER ())::DECIMAL(20,2) AS overall_total
FROM (
    SELECT {sql.CATEGORY} AS item_category, {sql.REVENUE} AS total_revenue FROM {_KNOWN_ITEM_SALES}
    GROUP BY ALL)"""

SHARE_BY_LOCATION = _revenue_share_sql("location")

SHARE_BY_PAYMENT = _revenue_share_sql("payment_method")

MOST_USED_OPTIONS = f"""
SELECT column_name, label, count(*) AS orders
FROM (UNPIVOT till_ledger ON payment_method, location INTO NAME column_name VALUE label)
WHERE {sql.is_known_label("label")}
GROUP BY column_name, label
QUALIFY orders = max(orders) OVER (PARTITION BY column_name)"""

REVENUE_BY_DAY = f"SELECT transaction_date, {sql.REVENUE} AS revenue FROM {_DATED_SALES} GROUP BY ALL"

REVENUE_BY_MONTH = f"""
SELECT monthname(transaction_date) AS month_name, {sql.REVENUE} AS revenue
FROM {_DATED_SALES}
GROUP BY ALL"""

ORDERS_BY_WEEKDAY = f"""
SELECT dayname(transaction_date) AS day_name, {_DISTINCT_ORDER_COUNT} AS orders
FROM {_DATED_KNOWN_ITEM_SALES}
GROUP BY ALL"""

ORDERS_BY_MONTH = f"""
SELECT monthname(transaction_date) AS month_name, {_DISTINCT_ORDER_COUNT} AS orders
FROM {_DATED_KNOWN_ITEM_SALES}
GROUP BY ALL"""

SALES_BY_QUARTER = f"""
SELECT year(transaction_date)::INT AS sale_year, quarter(transaction_date)::INT AS sale_quarter,
    {sql.UNITS} AS units, {sql.REVENUE} AS revenue
FROM {_DATED_SALES}
GROUP BY ALL"""

SALES_BY_SEASON = f"""
SELECT {_SEASON} AS season, {sql.UNITS} AS units, {sql.REVENUE} AS revenue
FROM {_DATED_SALES}
GROUP BY ALL"""

SALES_TREND = f"""
SELECT grain, date_trunc(grain, transaction_date)::DATE AS period_start,
    count(*) AS orders, {sql.REVENUE} AS revenue
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM {_DATED_SALES})
GROUP BY ALL"""
