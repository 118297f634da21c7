"""Queries for the standard sales reports. All but the first two read the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from salesprep.operators import reports
from salesprep.operators.cleaning import clean_sales, parse_sales
from salesprep.operators.columns import lower_columns
from salesprep.operators.filters import all_of, filter_computed, rows_in_range
from salesprep.rules import ORDER_SIZES, UNKNOWN
from salesprep.schema import KEY
from salesprep.sources.tables import read_table


def raw_to_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw import and find the top three items by revenue per payment method."""
    group_columns = ["payment_method", "item"]
    facts_df = reports.build_sales_facts(
        clean_sales(read_table(spark, data_dir, "till_export"))
    )
    revenue_df = reports.totals(facts_df, group_columns, "revenue")
    known_labels_df = filter_computed(
        revenue_df, all_of(col(name) != UNKNOWN for name in group_columns)
    )
    return reports.top_items(
        lower_columns(known_labels_df, group_columns), "payment_method"
    )


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct order count per month; the raw import contains duplicate IDs."""
    sales_df = parse_sales(read_table(spark, data_dir, "till_export")).filter(
        col(KEY) != ""
    )
    month = trunc("transaction_date", "month").alias("sale_month")
    return reports.count_distinct_orders(sales_df, [month])


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, orders, units, average order value and average unit price for known items."""
    return reports.headline_kpis(_read_sales_facts(spark, data_dir))


def item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and units per item, highest revenue first."""
    return reports.item_sales(_read_sales_facts(spark, data_dir))


def units_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank known items by units sold, which may differ from their ranking by revenue."""
    return reports.units_by_item(_read_sales_facts(spark, data_dir))


def above_average_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top three items by revenue among those with above-average revenue."""
    return reports.above_average_items(_read_sales_facts(spark, data_dir))


def top_items_per_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top three items by revenue per payment method, including ties."""
    return reports.top_items_per_payment(_read_sales_facts(spark, data_dir))


def orders_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each item's single, small and large orders."""
    return reports.orders_by_size(_read_sales_facts(spark, data_dir))


def large_orders_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each item's orders of four or five units."""
    # Filter on quantity rather than the size label to allow Parquet predicate pushdown.
    units = ORDER_SIZES["Large"]
    large_orders_df = rows_in_range(
        _read_sales_facts(spark, data_dir), "units", min(units), max(units), units
    )
    return reports.orders_by_size(large_orders_df)


def item_peak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month, weekday, quarter and season in which each item sells the most units."""
    return reports.item_peak_periods(_read_sales_facts(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue for drinks, food and desserts alongside total revenue."""
    return reports.revenue_by_category(_read_sales_facts(spark, data_dir))


def share_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sales channel's percentage of revenue."""
    return reports.revenue_share(_read_sales_facts(spark, data_dir), "location")


def share_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payment method's percentage of revenue."""
    return reports.revenue_share(_read_sales_facts(spark, data_dir), "payment_method")


def most_used_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most used payment method and the most used sales channel."""
    return reports.most_used_labels(
        _read_sales_facts(spark, data_dir), ["payment_method", "location"]
    )


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per day, highest revenue first."""
    return reports.revenue_by_day(_read_sales_facts(spark, data_dir))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per month name, highest revenue first."""
    return reports.revenue_by_month(_read_sales_facts(spark, data_dir))


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per day of the week, highest count first."""
    return reports.orders_by_weekday(_read_sales_facts(spark, data_dir))


def orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per month name, highest count first."""
    return reports.orders_by_month(_read_sales_facts(spark, data_dir))


def sales_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units and revenue per calendar quarter."""
    return reports.sales_by_quarter(_read_sales_facts(spark, data_dir))


def sales_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units and revenue per season."""
    return reports.sales_by_season(_read_sales_facts(spark, data_dir))


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and monthly time series of orders and revenue."""
    return reports.sales_trend(_read_sales_facts(spark, data_dir))


def _read_sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.build_sales_facts(read_table(spark, data_dir, "till_ledger"))
