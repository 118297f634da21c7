"""Read input tables from ``<data_dir>/<name>.parquet`` with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from salesprep import schema
from salesprep.sources.store import TableStore

TABLE_SCHEMAS = {
    "till_export": schema.RAW_SCHEMA,
    "till_staging": schema.RAW_SCHEMA,
    "till_feed": schema.FEED_SCHEMA,
    "till_ledger": schema.SALES_SCHEMA,
    "ledger_backup": schema.SALES_SCHEMA,
    "export_lines": schema.LINE_ARCHIVE_SCHEMA,
    "later_exports": schema.LATER_ARCHIVE_SCHEMA,
    "flagged_ids": schema.FLAGS_SCHEMA,
    "menu": schema.MENU_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. Spark scans only the columns and row groups that a query needs."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def copy_table(data_dir: str, name: str, store: TableStore, target_name: str) -> None:
    """Copy an input table into a store so that a job can modify it."""
    with store.update() as txn:
        txn.replace(target_name, read_table(store.spark, data_dir, name))


def read_flagged_ids(spark: SparkSession, data_dir: str, reason: str) -> DataFrame:
    """Return the IDs flagged with ``reason``, trimmed because the list is maintained manually."""
    flags_df = read_table(spark, data_dir, "flagged_ids").filter(
        col("reason") == reason
    )
    return flags_df.select(trim(schema.KEY).alias(schema.KEY))
