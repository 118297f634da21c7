"""Queries that publish and maintain the sales table. Changes are applied to stored copies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from salesprep.operators import reports
from salesprep.operators.changes import diff_tables
from salesprep.operators.cleaning import clean_sales
from salesprep.operators.joins import Lookup
from salesprep.plans import ledger, maintenance
from salesprep.plans.edits import Edit, edit_table, get_audit_table_name
from salesprep.plans.loading import RAW_SALES
from salesprep.plans.publishing import SALES, publish_sales
from salesprep.schema import KEY
from salesprep.sources.store import TableStore
from salesprep.sources.tables import copy_table, read_flagged_ids, read_table

_ITEM_IS_MISSING = "coalesce(item IN ('Unknown', 'Unspecified'), true)"

# Infer missing items from unambiguous prices, then normalize the placeholders.
_LEDGER_EDITS = (
    Edit(f"{_ITEM_IS_MISSING} AND price_per_unit = 1.5", {"item": "'Tea'"}),
    Edit(f"{_ITEM_IS_MISSING} AND price_per_unit = 1", {"item": "'Cookie'"}),
    Edit(
        f"{_ITEM_IS_MISSING} AND price_per_unit NOT IN (3, 4)",
        {"item": "if(price_per_unit = 2, 'Coffee', 'Salad')"},
    ),
    Edit("item IS NULL", {"item": "'Unspecified'"}),
    Edit("item = 'Unspecified'", {"item": "'Unknown'"}),
    Edit("transaction_date = DATE '1900-01-01'", {"transaction_date": "NULL"}),
)


def publish_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw import and publish the rows that satisfy the key and length constraints."""
    store = TableStore.for_run(spark, "publish_clean_table")
    publish_sales(store, clean_sales(read_table(spark, data_dir, "till_export")))
    return store.read(SALES)


def insert_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert feed sales whose ID is not in the ledger and return the inserted rows."""
    store = _copy_ledger_to_store(spark, data_dir, "insert_new_transactions")
    return ledger.insert_new_sales(store, read_table(spark, data_dir, "till_feed"))


def upsert_feed_into_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new sales and corrections into the ledger, keeping the latest version."""
    store = _copy_ledger_to_store(spark, data_dir, "upsert_feed_into_ledger")
    return ledger.upsert_sales(store, read_table(spark, data_dir, "till_feed"))


def delete_voided_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete sales flagged as void from the ledger and return the remaining rows."""
    store = _copy_ledger_to_store(spark, data_dir, "delete_voided_transactions")
    ledger.delete_sales(store, read_flagged_ids(spark, data_dir, "void"))
    return store.read(ledger.LEDGER)


def edit_ledger_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply six conditional edits to the ledger and report which ones changed each sale."""
    store = _copy_ledger_to_store(spark, data_dir, "edit_ledger_by_condition")
    edit_table(store, ledger.LEDGER, _LEDGER_EDITS)
    audit_lookup = Lookup.measure_stored(
        store.read(get_audit_table_name(ledger.LEDGER)).toDF("edited", "changed_by")
    )
    return audit_lookup.join(store.read(ledger.LEDGER), {"edited": col(KEY)}).fillna(
        "", ["changed_by"]
    )


def nightly_ledger_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert, delete voided sales and impute in one step; return before/after monthly totals."""
    store = _copy_ledger_to_store(spark, data_dir, "nightly_ledger_close")
    feed, menu = (read_table(spark, data_dir, name) for name in ("till_feed", "menu"))
    facts_before = reports.build_sales_facts(store.read(ledger.LEDGER))
    ledger.close_ledger(store, feed, read_flagged_ids(spark, data_dir, "void"), menu)
    return reports.compare_monthly_totals(
        facts_before, reports.build_sales_facts(store.read(ledger.LEDGER))
    )


def diff_against_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales inserted, deleted or updated since the backup, with the changed columns."""
    backup, current = (
        read_table(spark, data_dir, t) for t in ("ledger_backup", "till_ledger")
    )
    return diff_tables(backup, current, KEY)


def reload_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the raw table with the ledger rows, preserving its all-string schema."""
    store = TableStore.for_run(spark, "reload_table")
    store.replace(RAW_SALES, read_table(spark, data_dir, "till_export"))
    return maintenance.reload_table(
        store, RAW_SALES, read_table(spark, data_dir, "till_ledger")
    )


def write_clustered_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger clustered by month and item; return each group's row count and revenue."""
    store = TableStore.for_run(spark, "write_clustered_ledger")
    sales = read_table(spark, data_dir, "till_ledger")
    return (
        maintenance.write_clustered(store, ledger.LEDGER, sales)
        .groupBy("sale_month", "item")
        .agg(count("*").alias("row_count"), F.sum("total_spent").alias("revenue"))
    )


def _copy_ledger_to_store(
    spark: SparkSession, data_dir: str, job_name: str
) -> TableStore:
    store = TableStore.for_run(spark, job_name)
    copy_table(data_dir, "till_ledger", store, ledger.LEDGER)
    return store
