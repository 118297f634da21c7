"""Detect and resolve duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesprep.functions.labels import nullify_missing_label
from salesprep.operators import duplicates
from salesprep.operators.cleaning import clean_sales
from salesprep.operators.columns import lower_columns, trim_columns
from salesprep.operators.numbering import number_rows
from salesprep.schema import KEY, LABEL_COLUMNS, SALE_COLUMNS, VALUE_COLUMNS
from salesprep.sources.tables import read_table


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trimmed ids that occur more than once in the raw import."""
    trimmed = trim_columns(read_table(spark, data_dir, "till_export"), [KEY])
    return duplicates.find_duplicate_groups(trimmed, [KEY])


def content_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each group of raw sales that match on every column except the id."""
    return duplicates.find_duplicate_groups(
        _read_normalized_export(spark, data_dir), VALUE_COLUMNS
    )


def number_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the raw sales, partitioned by all non-key columns and ordered by id."""
    return duplicates.number_duplicates(
        _read_normalized_export(spark, data_dir), VALUE_COLUMNS, [KEY]
    )


def surplus_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all but the first sale, by id, of each group that matches on all non-key columns."""
    return duplicates.find_redundant_rows(
        _read_normalized_export(spark, data_dir), VALUE_COLUMNS, [KEY]
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the first delivery of each message in the feed, as a batch backfill would."""
    feed = read_table(spark, data_dir, "till_feed")
    return duplicates.keep_first(feed, ["sent_at", *SALE_COLUMNS], ["delivery_id"])


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the staging table."""
    return duplicates.find_duplicate_groups(
        read_table(spark, data_dir, "till_staging"), SALE_COLUMNS
    )


def resolve_conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the distinct cleaned versions of each id and list the conflicting columns.

    Publishing quarantines these ids. Those with no conflicting columns could be published merged.
    """
    raw = trim_columns(read_table(spark, data_dir, "till_export"), [KEY]).filter(
        col(KEY) != ""
    )
    cleaned = clean_sales(duplicates.find_duplicate_key_rows(raw, KEY))
    known_labels = {name: nullify_missing_label(col(name)) for name in LABEL_COLUMNS}
    return duplicates.merge_versions(cleaned.withColumns(known_labels), KEY)


def resent_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exports that duplicate another file's content, ignoring the header."""
    lines = read_table(spark, data_dir, "export_lines").filter(col("line_no") != 1)
    return duplicates.find_identical_groups(lines, "file_name").withColumnRenamed(
        "row_count", "data_lines"
    )


def add_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 1-based surrogate key, ordered by all columns, to distinguish staging duplicates."""
    return number_rows(read_table(spark, data_dir, "till_staging"), SALE_COLUMNS, "id")


def _read_normalized_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw import with values trimmed and labels lowercased for comparison."""
    trimmed = trim_columns(read_table(spark, data_dir, "till_export"), SALE_COLUMNS)
    return lower_columns(trimmed, LABEL_COLUMNS)
