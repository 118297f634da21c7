"""Publish dashboard extracts to a stable path, for tools that read from a fixed location.

A new extract is staged and validated in ``<path>.history``, then swapped in with two renames.
Previous extracts and those that failed validation remain in that directory for rollback or
inspection. Renames are atomic on HDFS and local disks, but not in every object store.
"""

import logging
import uuid
from datetime import UTC, datetime
from typing import Literal, NamedTuple, get_args

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from salesprep.errors import DataQualityError, require_equal
from salesprep.functions.dates import placeholder_date
from salesprep.functions.labels import fill_missing_label
from salesprep.operators.columns import placeholder_to_null
from salesprep.operators.profile import control_totals, with_control_totals
from salesprep.schema import KEY, LABEL_COLUMNS, SALE_COLUMNS, SALES_SCHEMA
from salesprep.sources import files
from salesprep.sources.csv_tables import read_csv, write_csv

FileFormat = Literal["parquet", "csv"]
FILE_FORMATS = get_args(FileFormat)

# Hidden file that marks a directory as an extract. Other directories are never archived.
_MARKER_FILE = "_EXTRACT"

# Totals that must match the source. Date counts are excluded because placeholders become null.
_CONTROL_TOTALS = ("row_count", "units", "revenue")

logger = logging.getLogger(__name__)


class RefreshResult(NamedTuple):
    """Whether a new extract was published, and the rejection reason if it was not."""

    accepted: bool
    reason: str | None = None


def export_for_dashboard(
    sales: DataFrame, path: str, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Write sales to ``path``, with null for missing dates and ``Unknown`` for missing labels.

    Returns the extract read back from storage. If it has duplicate IDs, or its row count, units or
    revenue differ from the source, :class:`DataQualityError` is raised and the previous extract
    stays in place. Any swap interrupted in an earlier run is completed first.
    """
    spark, path = sales.sparkSession, path.rstrip("/")
    if file_format not in FILE_FORMATS:
        raise ValueError(f"the format must be one of {FILE_FORMATS}")
    existing_entries = files.children(spark, path)
    if existing_entries and _MARKER_FILE not in existing_entries:
        raise FileExistsError(f"{path} holds something other than an extract")
    promote_validated_extract(spark, path)

    observed_df, metrics = with_control_totals(
        sales.select(*SALE_COLUMNS), _CONTROL_TOTALS
    )
    staging_path = _new_history_path(path, "draft")
    extract_df = _extract(observed_df)
    if file_format == "csv":
        write_csv(extract_df, staging_path)
    else:
        extract_df.write.parquet(staging_path)
    _validate_extract(
        control_totals(sales, metrics), read_extract(spark, staging_path, file_format)
    )
    files.create_text_file(spark, f"{staging_path}/{_MARKER_FILE}", "")
    files.rename(spark, staging_path, _validated_extract_path(path))
    promote_validated_extract(spark, path)
    return read_extract(spark, path, file_format)


def refresh_extract(
    sales: DataFrame, path: str, file_format: FileFormat = "parquet"
) -> RefreshResult:
    """Run :func:`export_for_dashboard` for a scheduler, returning validation errors as a result."""
    try:
        export_for_dashboard(sales, path, file_format)
    except DataQualityError as error:
        logger.warning("the extract at %s stays as it was: %s", path, error)
        return RefreshResult(accepted=False, reason=str(error))
    return RefreshResult(accepted=True)


def promote_validated_extract(spark: SparkSession, path: str) -> None:
    """Promote a pending validated extract, if any, after archiving the current one."""
    if files.exists(spark, _validated_extract_path(path)):
        if files.exists(spark, path):
            files.rename(spark, path, _new_history_path(path, "replaced"))
        files.rename(spark, _validated_extract_path(path), path)


def read_extract(
    spark: SparkSession, path: str, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Read all rows under ``path``, using the files' column names and the sales data types."""
    if file_format == "parquet":
        return spark.read.parquet(path)
    return read_csv(spark, path, SALES_SCHEMA)


def _extract(sales: DataFrame) -> DataFrame:
    normalized_df = placeholder_to_null(sales, {"transaction_date": placeholder_date()})
    return normalized_df.withColumns(
        {name: fill_missing_label(col(name)) for name in LABEL_COLUMNS}
    )


def _validate_extract(source_totals_df: DataFrame, extract_df: DataFrame) -> None:
    """Validate control totals and key uniqueness in one scan, rescanning if the totals differ."""
    observed_df, metrics = with_control_totals(extract_df, _CONTROL_TOTALS)
    (duplicate_count,) = observed_df.agg(count(KEY) - count_distinct(KEY)).first()
    expected = _collect_control_totals(source_totals_df)
    actual = _collect_control_totals(control_totals(extract_df, metrics))
    if actual != expected:
        # Metrics observed before a shuffle can double-count rows recomputed after executor loss.
        actual = _collect_control_totals(control_totals(extract_df))
    require_equal("totals of the extract", expected, actual)
    require_equal(f"repeats of a {KEY}", 0, duplicate_count)


def _collect_control_totals(totals_df: DataFrame) -> Row:
    return totals_df.select(*_CONTROL_TOTALS).first()


def _validated_extract_path(path: str) -> str:
    return f"{path}.history/checked"


def _new_history_path(path: str, kind: str) -> str:
    return f"{path}.history/{kind}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
