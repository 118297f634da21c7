"""Sales reports.

Every report takes *facts*: the dimensions of a sale with three additive measures, ``orders``,
``units`` and ``revenue``. :func:`build_sales_facts` builds them from a sales table. Because they
are additive, :func:`pre_aggregate_facts` can roll them up, which lets many reports share one scan.

Sums ignore nulls and are null if there are no values. A label or date is *known* unless it is
null or a placeholder.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    quarter,
    sequence,
    trunc,
    year,
    zeroifnull,
)

from salesprep.functions import dates
from salesprep.functions.labels import (
    is_known,
    item_category,
    fill_missing_label,
    order_size,
)
from salesprep.functions.numbers import ratio
from salesprep.operators.filters import exclude_placeholders
from salesprep.operators.joins import Lookup
from salesprep.operators.ranking import (
    filter_above_average,
    grand_total,
    top_rows_per_group,
    top_k,
    top_k_per_group,
)
from salesprep.rules import ORDER_SIZES
from salesprep.schema import KEY, LABEL_COLUMNS, REVENUE_TYPE
from salesprep.sources.scratch import checkpoint

MEASURES = ("orders", "units", "revenue")

_PERIODS = {
    "month": dates.month_name,
    "weekday": dates.day_name,
    "quarter": dates.quarter_name,
    "season": dates.season_name,
}


def build_sales_facts(sales: DataFrame) -> DataFrame:
    """Build facts from a typed sales table. Each row is one order, as its ID is the primary key.

    Unpublished sales may contain duplicate IDs, so their order counts are not additive. Count
    those with :func:`distinct_order_kpis` and :func:`distinct_orders_by_period`.
    """
    return sales.select(
        *LABEL_COLUMNS,
        "transaction_date",
        order_size(col("quantity")).alias("order_size"),
        lit(1).alias("orders"),
        col("quantity").alias("units"),
        col("total_spent").alias("revenue"),
    )


def calculated_columns(sales: DataFrame) -> DataFrame:
    """Return each sale's ID with the derived columns used for analysis."""
    day = dates.nullify_placeholder_date(col("transaction_date"))
    quantity = col("quantity")
    return sales.select(
        KEY,
        coalesce("total_spent", quantity * col("price_per_unit"))
        .cast("decimal(22,2)")
        .alias("total_sales"),
        dates.month_name(day).alias("month_name"),
        dates.day_name(day).alias("day_name"),
        order_size(quantity).alias("order_size"),
        item_category(col("item")).alias("item_category"),
    )


def totals(facts: DataFrame, by: Sequence[Column | str], *measures: str) -> DataFrame:
    """Sum the given measures (all three by default) for each combination of ``by``."""
    return facts.groupBy(*by).agg(*map(_total, measures or MEASURES))


def pre_aggregate_facts(
    facts: DataFrame, *period_fns: Callable[[Column], Column]
) -> DataFrame:
    """Pre-aggregate facts by their labels, order size and the given periods.

    Each group keeps its earliest date, so reports by those periods return the same results.
    """
    day = dates.nullify_placeholder_date(col("transaction_date"))
    dimension_cols = (*LABEL_COLUMNS, "order_size")
    return (
        facts.groupBy(*dimension_cols, *(period_fn(day) for period_fn in period_fns))
        .agg(F.min(day).alias("transaction_date"), *map(_total, MEASURES))
        .select(*dimension_cols, "transaction_date", *MEASURES)
    )


def count_distinct_orders(
    sales: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the exact count of distinct IDs in a table that may contain duplicates."""
    return sales.groupBy(*by).agg(count_distinct(KEY).alias("orders"))


def headline_kpis(facts: DataFrame) -> DataFrame:
    """Return revenue, orders, units, average order value and average unit price for known items.

    Orders with a null total still count, so average order value is not the mean of the totals.
    """
    return _with_averages(
        totals(_known(facts, "item"), [], "revenue", "orders", "units")
    )


def distinct_order_kpis(sales: DataFrame) -> DataFrame:
    """Compute :func:`headline_kpis` for sales with possible duplicate IDs, one order per ID."""
    measure_names = {"total_spent": "revenue", "quantity": "units"}
    known_sales = _known(sales, "item").withColumnsRenamed(measure_names)
    orders = count_distinct(KEY).alias("orders")
    return _with_averages(known_sales.agg(_total("revenue"), orders, _total("units")))


def distinct_orders_by_period(sales: DataFrame, period: str) -> DataFrame:
    """Count distinct orders of known items per month, weekday, quarter or season, descending."""
    period_name = _PERIODS[period](col("transaction_date")).alias(period)
    return count_distinct_orders(
        _filter_known_dates(_known(sales, "item")), [period_name]
    ).orderBy(desc("orders"), period)


def item_sales(facts: DataFrame) -> DataFrame:
    """Return revenue and units per item, by descending revenue. Unknown items share one row."""
    return (
        _totals_by_item(facts, "revenue", "units")
        .select("item", is_known(col("item")).alias("is_known"), "revenue", "units")
        .orderBy(desc("revenue"), "item")
    )


def units_by_item(facts: DataFrame) -> DataFrame:
    """Return units sold per known item, in descending order."""
    return totals(_known(facts, "item"), ["item"], "units").orderBy(
        desc("units"), "item"
    )


def menu_mismatches(facts: DataFrame, menu: DataFrame) -> DataFrame:
    """Return known items that are sold but not ``on_menu``, and menu items with no sales."""
    sold_items = totals(_known(facts, "item"), ["item"], "orders", "revenue")
    menu_items = _known(menu, "item").select("item", lit(True).alias("on_menu"))
    return (
        menu_items.join(sold_items, "item", "full")
        .filter(isnull("on_menu") | isnull("orders"))
        .fillna({"on_menu": False, "orders": 0})
    )


def above_average_items(facts: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` items by revenue among those with above-average revenue."""
    return top_k(
        filter_above_average(_totals_by_item(facts, "revenue"), "revenue"),
        "revenue",
        k,
        ["item"],
    )


def top_items(facts: DataFrame, within: str, k: int = 3) -> DataFrame:
    """Return the items with the ``k`` highest revenues per dimension value, including ties."""
    item_revenue = totals(facts, [within, "item"], "revenue")
    return top_k_per_group(item_revenue, [within], "revenue", k, "revenue_rank")


def top_items_per_payment(facts: DataFrame, k: int = 3) -> DataFrame:
    """Return the top known items by revenue for each known payment method."""
    return top_items(_known(facts, "item", "payment_method"), "payment_method", k)


def orders_by_size(
    facts: DataFrame, sizes: Sequence[str] = tuple(ORDER_SIZES)
) -> DataFrame:
    """Return order counts per known item and order size, in descending order."""
    filtered_facts = _known(facts, "item").filter(col("order_size").isin(*sizes))
    return (
        totals(filtered_facts, ["item", "order_size"], "orders")
        .withColumnRenamed("orders", "order_count")
        .orderBy(desc("order_count"), "item", "order_size")
    )


def revenue_by_category(facts: DataFrame) -> DataFrame:
    """Return revenue per category of known items, with the grand total on each row."""
    category = item_category(col("item")).alias("item_category")
    grouped = totals(_known(facts, "item"), [category], "revenue")
    return grouped.select(
        "item_category",
        col("revenue").alias("total_revenue"),
        grand_total(grouped, "revenue").alias("overall_total"),
    )


def revenue_share(facts: DataFrame, label_col: str) -> DataFrame:
    """Return each label's percentage of revenue, over sales with a known item and label."""
    grouped = totals(_known(facts, "item", label_col), [label_col], "revenue")
    share = ratio(col("revenue") * 100, grand_total(grouped, "revenue")).cast("double")
    return grouped.withColumn("revenue_pct", share).orderBy(
        desc("revenue_pct"), label_col
    )


def most_used_labels(facts: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the known label with the most orders in each label column, including ties."""
    unpivoted = totals(facts, labels, "orders").unpivot(
        "orders", labels, "column_name", "label"
    )
    label_totals = totals(
        _known(unpivoted, "label"), ["column_name", "label"], "orders"
    )
    return top_rows_per_group(label_totals, ["column_name"], "orders")


def daily_totals(facts: DataFrame, *measures: str) -> DataFrame:
    """Sum the measures for each date that has sales."""
    return totals(_filter_known_dates(facts), ["transaction_date"], *measures)


def days_without_sales(facts: DataFrame) -> DataFrame:
    """Return missing dates between the first and last sale, indicating closures or data loss."""
    date_col = "transaction_date"
    sale_dates = checkpoint(_filter_known_dates(facts).select(date_col).distinct())
    date_spine = sale_dates.select(
        explode(sequence(F.min(date_col), F.max(date_col))).alias(date_col)
    )
    missing_dates = date_spine.join(sale_dates, date_col, "left_anti")
    return missing_dates.withColumn("day_name", dates.day_name(col(date_col))).orderBy(
        date_col
    )


def revenue_by_day(facts: DataFrame) -> DataFrame:
    """Return revenue per date, sorted by descending revenue."""
    return daily_totals(facts, "revenue").orderBy(desc("revenue"), "transaction_date")


def revenue_by_month(facts: DataFrame) -> DataFrame:
    """Return revenue per month name across all years, sorted by descending revenue."""
    return _totals_by_period(facts, "month", "month_name", "revenue")


def orders_by_month(facts: DataFrame) -> DataFrame:
    """Count orders of known items per month name across all years, sorted by descending count."""
    return _totals_by_period(_known(facts, "item"), "month", "month_name", "orders")


def orders_by_weekday(facts: DataFrame) -> DataFrame:
    """Count orders of known items per day of the week, sorted by descending count."""
    return _totals_by_period(_known(facts, "item"), "weekday", "day_name", "orders")


def sales_by_quarter(facts: DataFrame) -> DataFrame:
    """Return units and revenue per year and quarter."""
    day = col("transaction_date")
    group_cols = [year(day).alias("sale_year"), quarter(day).alias("sale_quarter")]
    return totals(_filter_known_dates(facts), group_cols, "units", "revenue")


def sales_by_season(facts: DataFrame) -> DataFrame:
    """Return units and revenue per season across all years."""
    season = dates.season_name(col("transaction_date")).alias("season")
    return totals(_filter_known_dates(facts), [season], "units", "revenue")


def monthly_item_sales(facts: DataFrame) -> DataFrame:
    """Sum all measures per month and stored item value. Sales without a date have a null month."""
    return totals(
        facts, [trunc("transaction_date", "month").alias("sale_month"), "item"]
    )


def compare_monthly_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every measure per month and item for two sets of facts, side by side."""
    month = trunc(
        dates.nullify_placeholder_date(col("transaction_date")), "month"
    ).alias("sale_month")
    versions = {"before": before, "after": after}
    suffixed_facts = (
        facts.withColumnsRenamed(
            {measure: f"{measure}_{version}" for measure in MEASURES}
        )
        for version, facts in versions.items()
    )
    return (
        next(suffixed_facts)
        .unionByName(next(suffixed_facts), allowMissingColumns=True)
        .groupBy(month, fill_missing_label(col("item")).alias("item"))
        .agg(
            *(
                _total(measure, f"{measure}_{version}")
                for measure in MEASURES
                for version in versions
            )
        )
    )


def sales_trend(facts: DataFrame) -> DataFrame:
    """Return orders and revenue at daily and monthly grain, each in chronological order."""
    day = col("transaction_date")
    unpivoted = (
        daily_totals(facts, "orders", "revenue")
        .withColumns({"day": day, "month": trunc(day, "month")})
        .unpivot(["orders", "revenue"], ["day", "month"], "grain", "period_start")
    )
    group_cols = ["grain", "period_start"]
    return totals(unpivoted, group_cols, "orders", "revenue").orderBy(*group_cols)


def item_peak_periods(facts: DataFrame) -> DataFrame:
    """Return the month, weekday, quarter and season with the most units sold per known item."""
    valid_facts = _filter_known_dates(_known(facts, "item")).filter(isnotnull("units"))
    unpivoted = (
        totals(valid_facts, ["item", "transaction_date"], "units")
        .withColumns(
            {
                kind: period_fn(col("transaction_date"))
                for kind, period_fn in _PERIODS.items()
            }
        )
        .unpivot(["item", "units"], list(_PERIODS), "period_kind", "period_name")
    )
    period_totals = totals(unpivoted, ["item", "period_kind", "period_name"], "units")
    return top_rows_per_group(period_totals, ["item", "period_kind"], "units")


def slicer_cube(facts: DataFrame, menu: DataFrame) -> DataFrame:
    """Cube orders, revenue and average order value over five dimensions; null means all values.

    Sales are pre-aggregated, so the menu join and the 32x cube expansion process few rows.
    """
    month = trunc(
        dates.nullify_placeholder_date(col("transaction_date")), "month"
    ).alias("month")
    pre_aggregated = totals(facts, [*LABEL_COLUMNS, month], "orders", "revenue")
    category_lookup = Lookup.measure(
        menu.select(col("item").alias("menu_item"), "category")
    )
    dimension_cols = ("category", *LABEL_COLUMNS, "sale_month")
    return (
        category_lookup.join(pre_aggregated, {"menu_item": col("item")})
        .withColumn("sale_month", dates.year_month(col("month")))
        .withColumns({name: fill_missing_label(col(name)) for name in dimension_cols})
        .cube(*dimension_cols)
        .agg(_total("orders"), _total("revenue"))
        .withColumn("avg_order_value", _revenue_per("orders"))
    )


def _total(measure: str, column: str | None = None) -> Column:
    total = F.sum(column or measure)
    if measure == "orders":
        total = zeroifnull(total)
    elif measure == "revenue":
        total = total.cast(REVENUE_TYPE)
    return total.alias(column or measure)


def _with_averages(kpis: DataFrame) -> DataFrame:
    return kpis.withColumns(
        {
            "avg_order_value": _revenue_per("orders"),
            "avg_unit_price": _revenue_per("units"),
        }
    )


def _revenue_per(measure: str) -> Column:
    return ratio(col("revenue"), col(measure)).cast("double")


def _known(facts: DataFrame, *labels: str) -> DataFrame:
    return exclude_placeholders(facts, labels=labels)


def _filter_known_dates(facts: DataFrame) -> DataFrame:
    return exclude_placeholders(facts, dates=["transaction_date"])


def _totals_by_item(facts: DataFrame, *measures: str) -> DataFrame:
    return totals(facts, [fill_missing_label(col("item")).alias("item")], *measures)


def _totals_by_period(
    facts: DataFrame, kind: str, name: str, measure: str
) -> DataFrame:
    period = _PERIODS[kind](col("transaction_date")).alias(name)
    return totals(_filter_known_dates(facts), [period], measure).orderBy(
        desc(measure), name
    )
