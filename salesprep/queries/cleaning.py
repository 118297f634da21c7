"""Convert raw text into typed sales with standardized labels and dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim

from salesprep.operators import spelling
from salesprep.operators.casting import classify_dates
from salesprep.operators.cleaning import normalize_sales
from salesprep.operators.clustering import cluster_spellings
from salesprep.operators.columns import lower_columns
from salesprep.plans import cleaning
from salesprep.schema import KEY, LABEL_COLUMNS
from salesprep.sources.store import TableStore
from salesprep.sources.tables import read_table


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw sales and derive missing items and amounts from one another."""
    store = TableStore.for_run(spark, "clean_transactions")
    return cleaning.write_cleaned(store, read_table(spark, data_dir, "till_export"))


def cast_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw sales without repairing them, and list each row's failed casts."""
    store = TableStore.for_run(spark, "cast_export_types")
    return cleaning.write_typed(store, read_table(spark, data_dir, "till_export"))


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize case and whitespace variants of items, payment methods and locations."""
    normalized = normalize_sales(
        read_table(spark, data_dir, "till_export").select(KEY, *LABEL_COLUMNS)
    )
    vocabulary = spelling.build_sales_vocabulary(read_table(spark, data_dir, "menu"))
    labels = spelling.standardize_spellings(
        spelling.count_labels(normalized, LABEL_COLUMNS), vocabulary
    )
    return spelling.apply_corrections(
        normalized, spelling.get_corrections(labels), LABEL_COLUMNS
    )


def correct_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct labels at edit distance 1 from exactly one vocabulary entry."""
    raw, menu = (read_table(spark, data_dir, name) for name in ("till_export", "menu"))
    store = TableStore.for_run(spark, "correct_typos")
    return cleaning.correct_labels(store, raw, menu).select(KEY, *LABEL_COLUMNS)


def cluster_item_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster item spellings without a vocabulary and suggest the most frequent in each cluster."""
    normalized = normalize_sales(
        read_table(spark, data_dir, "till_export").select("item")
    )
    return cluster_spellings(lower_columns(normalized, ["item"]), "item")


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates in any of four formats and report the matched format or the failure reason."""
    dates = read_table(spark, data_dir, "till_export").select(
        trim(KEY).alias(KEY), trim("transaction_date").alias("raw_date")
    )
    return classify_dates(dates, "raw_date", "transaction_date")


def deep_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct spellings, parse mixed date formats, repair, deduplicate and impute medians."""
    raw, menu = (read_table(spark, data_dir, name) for name in ("till_export", "menu"))
    return cleaning.deep_clean(
        TableStore.for_run(spark, "deep_clean_export"), raw, menu
    )
