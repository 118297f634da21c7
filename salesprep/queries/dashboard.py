"""Prepare the tables that a dashboard reads."""

from pyspark.sql import DataFrame, SparkSession

from salesprep.operators import reports
from salesprep.plans import extracts, reporting
from salesprep.sources.scratch import new_run_folder
from salesprep.sources.store import TableStore
from salesprep.sources.tables import read_table


def export_for_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a typed ledger extract, with missing dates as null and one label for missing text."""
    path = new_run_folder(spark, "export_for_dashboard")
    return extracts.export_for_dashboard(
        read_table(spark, data_dir, "till_ledger"), path
    )


def export_dashboard_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard extract as CSV files and read it back."""
    path = new_run_folder(spark, "export_dashboard_csv")
    return extracts.export_for_dashboard(
        read_table(spark, data_dir, "till_ledger"), path, "csv"
    )


def calculated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive total sales, month, weekday, order size and category for every sale."""
    return reports.calculated_columns(read_table(spark, data_dir, "till_ledger"))


def sales_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all final reports from a single scan of the ledger and return their metrics."""
    store = TableStore.for_run(spark, "sales_report_pack")
    return reporting.write_report_pack(
        store, read_table(spark, data_dir, "till_ledger")
    )


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cube of orders, revenue and average order value over the dashboard's filters."""
    ledger, menu = (
        read_table(spark, data_dir, name) for name in ("till_ledger", "menu")
    )
    cube = reports.slicer_cube(reports.build_sales_facts(ledger), menu)
    return TableStore.for_run(spark, "slicer_cube").replace("slicer_cube", cube)


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the backup by day, then upsert only the days that changed in the ledger."""
    backup, ledger = (
        read_table(spark, data_dir, t) for t in ("ledger_backup", "till_ledger")
    )
    store = TableStore.for_run(spark, "refresh_daily_summary")
    reporting.refresh_daily_summary(store, backup)
    reporting.refresh_daily_summary(store, ledger)
    return reporting.read_daily_summary(store.snapshot())
