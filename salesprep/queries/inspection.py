"""Queries that list individual sales for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull

from salesprep.functions.dates import placeholder_date
from salesprep.functions.numbers import to_number
from salesprep.functions.text import text_equals
from salesprep.operators import filters
from salesprep.operators.cleaning import normalize_sales
from salesprep.operators.columns import preview_cleaning, trim_columns
from salesprep.operators.joins import build_key_lookup, flag_by_keys
from salesprep.operators.numbering import number_rows
from salesprep.operators.price_list import check_amounts
from salesprep.plans.questions import run_query, save_query_result
from salesprep.rules import CAFE_RULES
from salesprep.schema import KEY, ORDER_COLUMNS, SALE_COLUMNS, VALUE_COLUMNS
from salesprep.sources.store import TableStore
from salesprep.sources.tables import copy_table, read_flagged_ids, read_table


def preview_dirty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw rows with a missing value, showing each field next to its cleaned value."""
    dirty_df = filters.dirty_rows(
        read_table(spark, data_dir, "till_export"), VALUE_COLUMNS
    )
    return preview_cleaning(trim_columns(dirty_df, SALE_COLUMNS), VALUE_COLUMNS)


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw sales with a missing item or amount, flagging nearly empty rows."""
    normalized_df = normalize_sales(
        read_table(spark, data_dir, "till_export").select(KEY, *ORDER_COLUMNS)
    )
    return filters.rows_any_null(normalized_df, ORDER_COLUMNS).select(
        KEY,
        *ORDER_COLUMNS,
        filters.all_null(["item", "quantity", "price_per_unit"]).alias(
            "no_order_details"
        ),
        filters.all_null(["item", "total_spent"]).alias("no_item_or_total"),
    )


def revenue_only_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw sales with a total but no item, quantity or price.

    These rows cannot be repaired but still count as revenue.
    """
    normalized_df = normalize_sales(
        read_table(spark, data_dir, "till_export").select(KEY, *ORDER_COLUMNS)
    )
    missing_details_df = filters.rows_all_null(
        normalized_df, ["item", "quantity", "price_per_unit"]
    )
    totals_df = missing_details_df.select(
        KEY, to_number(col("total_spent")).alias("total_spent")
    )
    return filters.filter_computed(totals_df, isnotnull("total_spent"))


def rows_by_item_or_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw sales matching coffee by name or price, to check for a functional dependency."""
    item = "Coffee"
    trimmed_df = trim_columns(read_table(spark, data_dir, "till_export"), SALE_COLUMNS)
    match_columns = {
        "named": text_equals(col("item"), item),
        "price": to_number(col("price_per_unit")),
    }
    match_values = {"named": True, "price": CAFE_RULES.price_lookup[item]}
    return filters.rows_matching_any(
        trimmed_df.withColumns(match_columns), match_values
    ).drop(*match_columns)


def whole_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ledger sales whose price ends in .00 when cast to a string."""
    whole_price_df = filters.rows_like(
        read_table(spark, data_dir, "till_ledger"), "price_per_unit", "%.00"
    )
    return whole_price_df.select(
        KEY, "item", col("price_per_unit").cast("string").alias("price_text")
    )


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ledger sales where total != quantity * price or the price differs from the menu."""
    ledger_df, menu_df = (
        read_table(spark, data_dir, name) for name in ("till_ledger", "menu")
    )
    flag_columns = ("wrong_total", "off_menu_price")
    return (
        check_amounts(ledger_df, menu_df)
        .filter(filters.any_of(map(col, flag_columns)))
        .select(KEY, "item", "price_per_unit", "menu_price", "total_gap", *flag_columns)
    )


def spot_check_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ledger sales that are flagged for review or have the placeholder date."""
    flagged_keys = build_key_lookup(read_flagged_ids(spark, data_dir, "check"), KEY)
    return (
        flag_by_keys(
            read_table(spark, data_dir, "till_ledger"), flagged_keys, KEY, "by_id"
        )
        .withColumn("by_date", col("transaction_date").eqNullSafe(placeholder_date()))
        .filter(col("by_id") | col("by_date"))
    )


def sort_ledger_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the full ledger by total in descending order and assign row numbers."""
    ledger_df = read_table(spark, data_dir, "till_ledger")
    return number_rows(ledger_df, [desc("total_spent"), KEY], "sort_position")


def save_query_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the full result of a SQL query as a table and read it back with a second query."""
    store = TableStore.for_run(spark, "save_query_answer")
    copy_table(data_dir, "till_staging", store, "staging")
    query = """
        SELECT payment_method, location, transaction_date, transaction_id, count(*) AS row_count
        FROM staging
        GROUP BY ALL"""
    save_query_result(store, query, "combinations")
    return run_query(store, "SELECT * FROM combinations")
