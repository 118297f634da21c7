"""Queries that load CSV exports into raw and staging tables and publish to the dashboard."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from salesprep.functions.sql import register_marker_function
from salesprep.operators.headers import check_headers
from salesprep.plans import republishing, staging
from salesprep.plans.end_to_end import run_csv_to_dashboard
from salesprep.plans.loading import (
    LOADED_FILES,
    RAW_SALES,
    load_exports,
    load_exports_by_header,
)
from salesprep.plans.maintenance import append_idempotent
from salesprep.schema import SALE_COLUMNS
from salesprep.sources.csv_exports import ARCHIVE_LINE_END, unpack_archive
from salesprep.sources.scratch import new_run_folder
from salesprep.sources.store import TableStore
from salesprep.sources.tables import copy_table, read_table


def csv_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, clean and publish the CSV exports, and return sales by month and item."""
    output_dir = new_run_folder(spark, "csv_to_dashboard")
    input_dir = _unpack_exports(spark, data_dir)
    return run_csv_to_dashboard(spark, input_dir, output_dir, line_end=ARCHIVE_LINE_END)


def load_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed lines of the CSV exports into a raw table of string columns."""
    store = TableStore.for_run(spark, "load_csv_export")
    load_exports(store, _unpack_exports(spark, data_dir), line_end=ARCHIVE_LINE_END)
    return store.read(RAW_SALES)


def resume_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one export, restart to load the rest, and return the line counts per file."""
    output_dir = new_run_folder(spark, "resume_csv_load")
    input_dir = _unpack_exports(spark, data_dir)
    load_exports(
        TableStore(spark, output_dir), input_dir, max_files=1, line_end=ARCHIVE_LINE_END
    )
    reopened_store = TableStore(spark, output_dir)
    load_exports(reopened_store, input_dir, line_end=ARCHIVE_LINE_END)
    return reopened_store.read(LOADED_FILES)


def load_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV export batches, mapping columns by header name and rejecting invalid files."""
    store = TableStore.for_run(spark, "load_csv_by_header")
    input_dir = new_run_folder(spark, "exports")
    for subfolder, batch_df in _iter_export_batches(spark, data_dir):
        unpack_archive(batch_df, f"{input_dir}/{subfolder}")
    load_exports_by_header(store, input_dir, line_end=ARCHIVE_LINE_END)
    load_no = substring_index("folder", "_", -1).try_cast("long").alias("load_no")
    return store.read(RAW_SALES).select("file_name", load_no, *SALE_COLUMNS)


def republish_changed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each batch incrementally and return the runs that added and withdrew each sale."""
    output_dir, input_dir = (
        new_run_folder(spark, job) for job in ("republish_changed_sales", "exports")
    )
    for subfolder, batch_df in _iter_export_batches(spark, data_dir):
        unpack_archive(batch_df, f"{input_dir}/{subfolder}")
        republishing.republish_sales(
            spark, input_dir, output_dir, line_end=ARCHIVE_LINE_END
        )
    return republishing.get_publication_history(
        TableStore(spark, output_dir).snapshot()
    )


def normalize_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the header names of each export and flag unexpected ones."""
    headers_df = read_table(spark, data_dir, "export_lines").filter(col("line_no") == 1)
    return check_headers(headers_df, SALE_COLUMNS)


def stage_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw import and write it to the staging table.

    Trims values, replaces missing-value markers with null, and fills missing payment methods and
    locations with a default label. Also registers the marker rule as the SQL function ``clean``
    for ad hoc queries on the staged rows.
    """
    register_marker_function(spark)
    store = TableStore.for_run(spark, "stage_export")
    return staging.stage_sales(store, read_table(spark, data_dir, "till_export"))


def append_export_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idempotently append the unmodified raw import to a copy of the staging table."""
    store = TableStore.for_run(spark, "append_export_to_staging")
    copy_table(data_dir, "till_staging", store, staging.STAGING)
    append_idempotent(
        store,
        staging.STAGING,
        read_table(spark, data_dir, "till_export"),
        "till_export",
    )
    return store.read(staging.STAGING)


def recover_double_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the raw duplicates that an accidental second load added to the staging table."""
    store = TableStore.for_run(spark, "recover_double_load")
    staging.recover_double_load(store, read_table(spark, data_dir, "till_staging"))
    return store.read(staging.STAGING)


def _unpack_exports(spark: SparkSession, data_dir: str) -> str:
    export_dir = new_run_folder(spark, "exports")
    unpack_archive(read_table(spark, data_dir, "export_lines"), export_dir)
    return export_dir


def _iter_export_batches(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield a folder name and a DataFrame of lines for each export batch, in arrival order."""
    yield "first", read_table(spark, data_dir, "export_lines")
    later_exports_df = read_table(spark, data_dir, "later_exports")
    for (load_no,) in sorted(later_exports_df.select("load_no").distinct().collect()):
        yield f"load_{load_no}", later_exports_df.filter(col("load_no") == load_no)
