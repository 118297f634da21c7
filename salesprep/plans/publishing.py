"""Publish the cleaned rows that satisfy the public table's constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when, zeroifnull

from salesprep.errors import require_equal
from salesprep.metrics import observe_metrics
from salesprep.operators.changes import checksum
from salesprep.operators.constraints import (
    count_key_violations,
    raise_on_violations,
    rejection_reason,
    row_violations,
)
from salesprep.operators.duplicates import count_versions
from salesprep.schema import KEY, SALE_COLUMNS
from salesprep.sources.store import TableStore

SALES = "sales"
SALES_CANDIDATE = "sales_candidate"
REJECTED_SALES = "rejected_sales"

CONFLICT_REASON = f"{KEY} has conflicting versions"


def publish_sales(store: TableStore, cleaned_df: DataFrame) -> dict:
    """Overwrite ``sales`` with cleaned rows that satisfy its constraints. Return the row counts.

    Identical rows are deduplicated. Rows with a missing ID or text over the length limit go to
    ``rejected_sales``, as do all remaining rows that share an ID, since the correct version cannot
    be determined.

    The public table, its backup and the rejects are committed atomically. If the job stops before
    the commit, all three are unchanged and rerunning it is enough to recover.
    """
    violation = rejection_reason()
    reason = coalesce(violation, when(col("versions") > 1, CONFLICT_REASON))
    versions_df = count_versions(
        cleaned_df.select(*SALE_COLUMNS), KEY, eligible=violation.isNull()
    )
    classified_df, metrics = observe_metrics(
        versions_df.withColumn("reason", reason),
        merged_copies=zeroifnull(F.sum(col("copies") - 1)),
    )
    with store.update() as txn:
        txn.drop(SALES_CANDIDATE, REJECTED_SALES)
        row_counts = txn.route(
            classified_df,
            when(isnull("reason"), SALES_CANDIDATE).otherwise(REJECTED_SALES),
            {SALES_CANDIDATE: SALE_COLUMNS, REJECTED_SALES: (*SALE_COLUMNS, "reason")},
        )
        publish_table(store, SALES_CANDIDATE, SALES)
        summary = {
            "published": row_counts[SALES_CANDIDATE],
            "quarantined": row_counts[REJECTED_SALES],
        }
        txn.records["publish_sales"] = summary | metrics.get
    return txn.records["publish_sales"]


def publish_table(store: TableStore, staging_table: str, public_table: str) -> None:
    """Validate a staging table's key and length constraints, and copy it to the public table.

    The staging table becomes the backup. Its files may contain helper columns; the published
    files do not.
    """
    backup_table = f"{public_table}_backup"
    with store.update() as txn:
        df = txn.read(staging_table)
        df, metrics = observe_metrics(
            df, checksum=checksum(df.columns), **row_violations()
        )
        require_equal(
            f"rows of {public_table}",
            txn.row_count(staging_table),
            txn.replace(public_table, df),
        )
        violations = dict(metrics.get)
        txn.records[backup_table] = {"checksum": violations.pop("checksum")}
        raise_on_violations(violations | count_key_violations(txn.read(public_table)))
        txn.rename(staging_table, backup_table)
