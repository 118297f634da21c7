"""Queries that preview, audit and extend the repair of missing items and amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from salesprep.operators import price_list, repair_review
from salesprep.operators.cleaning import parse_sales
from salesprep.operators.filters import fillable_rows
from salesprep.plans.cleaning import write_cleaned_with_trail
from salesprep.rules import CAFE_RULES
from salesprep.schema import AMOUNT_COLUMNS, KEY, MENU_PRICE_TYPE, ORDER_COLUMNS
from salesprep.sources.inline import inline_table
from salesprep.sources.store import TableStore
from salesprep.sources.tables import read_table


def repairable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw sales missing exactly one of quantity, price and total, with its derived value."""
    return repair_review.find_derivable_amounts(
        _read_parsed_sales(spark, data_dir, *AMOUNT_COLUMNS)
    )


def unresolved_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw sales with a price but no item, flagging prices shared by two core menu items."""
    sales_df = _read_parsed_sales(spark, data_dir, "item", "price_per_unit")
    price = col("price_per_unit")
    return fillable_rows(sales_df, "item", ["price_per_unit"]).select(
        KEY, price, price.isin(*CAFE_RULES.shared_prices).alias("shared_price")
    )


def lookup_fill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing prices and items that ``CAFE_RULES.price_lookup`` would fill."""
    schema = StructType().add("item", "string").add("price_per_unit", MENU_PRICE_TYPE)
    lookup_df = inline_table(spark, CAFE_RULES.price_lookup.items(), schema)
    prices = price_list.PriceList.of(lookup_df, ignore_case=True)
    sales_df = _read_parsed_sales(spark, data_dir, "item", "price_per_unit")
    candidates_df = price_list.find_fill_candidates(sales_df, prices)
    return candidates_df.select(KEY, "fills", "lookup_item", "lookup_price")


def dry_run_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and cells that each repair rule would change, without writing any data."""
    return repair_review.count_repairs(read_table(spark, data_dir, "till_export"))


def repair_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of each repair rule by backtesting on complete raw sales."""
    return repair_review.backtest_repairs(read_table(spark, data_dir, "till_export"))


def repair_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the raw text, new value and applied rule for every repaired cell."""
    store = TableStore.for_run(spark, "repair_audit_trail")
    return write_cleaned_with_trail(store, read_table(spark, data_dir, "till_export"))


def revenue_recovered_by_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare known-item counts, units and revenue per month before and after the repair."""
    return repair_review.repair_impact_by_month(
        read_table(spark, data_dir, "till_export")
    )


def repair_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair raw sales from the menu and their own amounts until no more values can be filled."""
    orders_df = _read_parsed_sales(spark, data_dir, *ORDER_COLUMNS)
    return price_list.repair_to_fixed_point(
        orders_df, read_table(spark, data_dir, "menu")
    )


def _read_parsed_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return parse_sales(read_table(spark, data_dir, "till_export").select(KEY, *columns))
