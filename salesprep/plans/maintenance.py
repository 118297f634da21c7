"""Table maintenance: cloning, backup and restore, reloads, appends and clustering."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from salesprep.errors import require_equal
from salesprep.functions.dates import is_known_date, year_month
from salesprep.metrics import observe_metrics
from salesprep.operators.changes import checksum
from salesprep.operators.profile import control_totals
from salesprep.sources.store import TableStore

UNDATED = "undated"


def clone_table(store: TableStore, source: str, target: str) -> str:
    """Deep clone a table, preserving its schema. Return the checksum of the copied rows."""
    with store.update() as txn:
        source_df = txn.read(source)
        observed_df, metrics = observe_metrics(
            source_df, checksum=checksum(source_df.columns)
        )
        require_equal(
            f"rows of {target}", txn.row_count(source), txn.replace(target, observed_df)
        )
    return metrics.get["checksum"]


def back_up(store: TableStore, table: str) -> str:
    """Back up a table and record its checksum. Return the backup table's name."""
    backup_table = f"{table}_backup"
    with store.update() as txn:
        txn.records[backup_table] = {
            "checksum": clone_table(store, table, backup_table)
        }
    return backup_table


def restore(store: TableStore, table: str) -> None:
    """Restore a table from its latest backup, aborting on a checksum mismatch."""
    backup_table = f"{table}_backup"
    with store.update() as txn:
        actual_checksum = clone_table(store, backup_table, table)
        require_equal(
            f"checksum of {table}",
            txn.records[backup_table]["checksum"],
            actual_checksum,
        )


def run_restore_drill(
    store: TableStore, table: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Back up a sales table, apply a transformation and restore it. Return the control totals.

    The result has one row per ``stage``, computed from stored files: original, edited, backup and
    restored. It shows the transformation's effect and verifies that it can be rolled back.
    """
    stages = {"original": store.read(table)}
    backup_table = back_up(store, table)
    stages["edited"] = store.replace(table, transform(stages["original"]))
    stages["backup"] = store.read(backup_table)
    restore(store, table)
    stages["restored"] = store.read(table)
    totals = (
        control_totals(df).select(lit(stage).alias("stage"), "*")
        for stage, df in stages.items()
    )
    return reduce(DataFrame.unionByName, totals)


def reload_table(store: TableStore, table: str, source_df: DataFrame) -> DataFrame:
    """Overwrite a table, matching columns by position and preserving its schema."""
    with store.update() as txn:
        schema = txn.schema(table)
        if len(source_df.columns) != len(schema):
            raise ValueError(
                f"{table} has {len(schema)} columns, the source {len(source_df.columns)}"
            )
        cast_exprs = (col(field.name).cast(field.dataType) for field in schema)
        txn.replace(table, source_df.toDF(*schema.names).select(*cast_exprs))
    return txn.read(table)


def append_idempotent(
    store: TableStore, table: str, df: DataFrame, load_id: str
) -> dict:
    """Append rows by column name unless ``load_id`` was already applied. Return the row counts."""
    record_key = f"{table}:load:{load_id}"
    with store.update() as txn:
        if record_key not in txn.records:
            rows_before = txn.row_count(table)
            txn.append(table, df)
            txn.records[record_key] = {
                "rows_before": rows_before,
                "rows_after": txn.row_count(table),
            }
    return txn.records[record_key]


def write_clustered(
    store: TableStore, table: str, sales: DataFrame, months: Sequence[str] | None = None
) -> DataFrame:
    """Write sales partitioned by ``sale_month``, with each file sorted by item and then date.

    This enables partition pruning for month filters and row group skipping for item filters.
    If ``months`` is given, only those partitions are overwritten.
    """
    sale_date = col("transaction_date")
    sale_month = when(is_known_date(sale_date), year_month(sale_date)).otherwise(
        UNDATED
    )
    sales = sales.withColumn("sale_month", sale_month)
    if months is not None:
        sales = sales.filter(col("sale_month").isin(*months))
    # End the range key with the ID to avoid skew: one item's daily sales can span multiple tasks.
    sort_keys = ("sale_month", "item", "transaction_date")
    sorted_df = sales.repartitionByRange(
        *sort_keys, "transaction_id"
    ).sortWithinPartitions(*sort_keys)
    with store.update() as txn:
        txn.replace_partitions(table, sorted_df, "sale_month", months)
    return txn.read(table)
