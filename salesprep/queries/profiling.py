"""Queries that profile data quality before and after cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from salesprep.functions.numbers import to_number
from salesprep.operators import profile, reports, sketches
from salesprep.operators.casting import audit_types
from salesprep.operators.cleaning import normalize_sales
from salesprep.operators.columns import lower_columns, trim_columns
from salesprep.operators.constraints import count_violations
from salesprep.operators.dependencies import measure_dependencies
from salesprep.schema import ORDER_COLUMNS, SALE_COLUMNS, SALE_TYPES, VALUE_COLUMNS
from salesprep.sources.tables import read_table

# A value in at least this fraction of rows may be a missing-value marker, a repeated ID or a
# peak sales day.
_FREQUENT_VALUE_MIN_SHARE = 0.003


def profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, marker, padded and distinct values in each column of the raw import."""
    return profile.profile_text(
        read_table(spark, data_dir, "till_export"), SALE_COLUMNS
    )


def audit_type_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each raw column that cannot be cast to its target type."""
    return audit_types(
        normalize_sales(read_table(spark, data_dir, "till_export")), SALE_TYPES
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key and length constraint violations in the staging table."""
    return count_violations(read_table(spark, data_dir, "till_staging"))


def distinct_value_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct combinations of item and amounts in the raw import, as trimmed strings."""
    orders_df = read_table(spark, data_dir, "till_export").select(*ORDER_COLUMNS)
    return trim_columns(orders_df, ORDER_COLUMNS).distinct()


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and revenue for each combination of missing raw fields."""
    normalized_df = normalize_sales(read_table(spark, data_dir, "till_export"))
    with_amount_df = normalized_df.withColumn("amount", to_number(col("total_spent")))
    return profile.null_patterns(with_amount_df, VALUE_COLUMNS, revenue=F.sum("amount"))


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure functional dependency strength for every ordered pair of raw value columns."""
    normalized_df = normalize_sales(read_table(spark, data_dir, "till_export"))
    return measure_dependencies(
        lower_columns(normalized_df, VALUE_COLUMNS), VALUE_COLUMNS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that make up at least 0.3% of a raw column, without shuffling rare values."""
    trimmed_df = trim_columns(read_table(spark, data_dir, "till_export"), SALE_COLUMNS)
    frequent_df = sketches.find_frequent_values(
        trimmed_df, SALE_COLUMNS, _FREQUENT_VALUE_MIN_SHARE
    )
    return frequent_df.withColumnsRenamed(
        {"value": "value_text", "row_count": "approx_rows"}
    )


def ledger_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ledger in one row: null counts, placeholder rows, date range and totals."""
    return profile.sales_overview(read_table(spark, data_dir, "till_ledger"))


def days_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates with no sales within the ledger's date range."""
    ledger_df = read_table(spark, data_dir, "till_ledger")
    return reports.days_without_sales(reports.build_sales_facts(ledger_df))


def menu_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ledger items missing from the menu and menu items that were never sold."""
    ledger_df, menu_df = (
        read_table(spark, data_dir, name) for name in ("till_ledger", "menu")
    )
    return reports.menu_mismatches(reports.build_sales_facts(ledger_df), menu_df)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null values in each column of the ledger."""
    return profile.null_counts(read_table(spark, data_dir, "till_ledger"), SALE_COLUMNS)
