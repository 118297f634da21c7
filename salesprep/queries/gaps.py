"""Handle missing values in the ledger by imputing them, filling placeholders or dropping rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesprep.functions.labels import fill_missing_label
from salesprep.operators.changes import count_changes
from salesprep.operators.columns import (
    fill_placeholder_date,
    fill_unknown_labels,
    update_where,
)
from salesprep.operators.filters import drop_incomplete
from salesprep.operators.impute import fill_with_mean, fill_with_median
from salesprep.operators.price_list import fill_from_price_list
from salesprep.plans.ledger import LEDGER, fill_ledger_from_menu
from salesprep.rules import UNKNOWN, UNSPECIFIED
from salesprep.schema import (
    AMOUNT_COLUMNS,
    KEY,
    LABEL_COLUMNS,
    ORDER_COLUMNS,
    VALUE_COLUMNS,
)
from salesprep.sources.store import TableStore
from salesprep.sources.tables import copy_table, read_table

logger = logging.getLogger(__name__)


def fill_from_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """In a copy of the ledger, fill missing prices by item and missing items by unique price."""
    store = TableStore.for_run(spark, "fill_from_menu")
    copy_table(data_dir, "till_ledger", store, LEDGER)
    return fill_ledger_from_menu(store, read_table(spark, data_dir, "menu"))


def preview_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the cells that filling the ledger from the menu would change."""
    ledger, menu = (
        read_table(spark, data_dir, name) for name in ("till_ledger", "menu")
    )
    return count_changes(
        ledger, lambda sales: fill_from_price_list(sales, menu), VALUE_COLUMNS
    )


def fill_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null labels and dates with placeholders, and replace the legacy item placeholder."""
    return (
        read_table(spark, data_dir, "till_ledger")
        .transform(fill_unknown_labels, LABEL_COLUMNS)
        .transform(update_where, col("item") == UNSPECIFIED, {"item": UNKNOWN})
        .transform(fill_placeholder_date, "transaction_date")
    )


def drop_missing_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sales with an unknown item or any missing amount, and log the number dropped."""
    ledger = read_table(spark, data_dir, "till_ledger")
    complete_sales, dropped_count = drop_incomplete(
        ledger, labels=["item"], values=AMOUNT_COLUMNS
    )
    logger.warning("removed %d sales that lack the item or an amount", dropped_count)
    return complete_sales


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the ledger's missing amounts with the per-item mean."""
    return fill_with_mean(
        _read_orders(spark, data_dir),
        AMOUNT_COLUMNS,
        by=fill_missing_label(col("item")),
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the ledger's missing amounts with the exact per-item median."""
    return fill_with_median(
        _read_orders(spark, data_dir),
        AMOUNT_COLUMNS,
        by=fill_missing_label(col("item")),
    )


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "till_ledger").select(KEY, *ORDER_COLUMNS)
