"""Insert, upsert, delete and fill rows in the ``ledger`` table, which is keyed by transaction ID.

Each job is atomic, and idempotent with respect to the sales data. For small change sets, the
ledger is scanned but not shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, desc, isnotnull, struct, when

from salesprep.errors import DataQualityError, require_equal
from salesprep.metrics import observe_metrics
from salesprep.operators.changes import OUTCOMES, merge_by_key
from salesprep.operators.columns import update_where
from salesprep.operators.constraints import enforce_constraints
from salesprep.operators.joins import (
    Lookup,
    delete_by_keys,
    build_key_lookup,
    find_existing_keys,
    flag_by_keys,
)
from salesprep.operators.price_list import fill_from_price_list
from salesprep.plans.deliveries import VERSION_COLUMNS, ingest_deliveries
from salesprep.plans.maintenance import back_up
from salesprep.rules import CAFE_RULES, CleaningRules
from salesprep.schema import KEY, SALE_COLUMNS, SALES_SCHEMA
from salesprep.sources.store import TableStore, Update

LEDGER = "ledger"
DELETED_SALES = "deleted_sales"
REJECTED_DELIVERIES = "rejected_deliveries"

_INCOMING = "incoming"
_NEW_REJECTS = "new_rejects"
_NEW_DELETIONS = "new_deletions"


def bootstrap_ledger(store: TableStore, path: str) -> int:
    """Initialize the ledger from Parquet, validating the schema and key. Return the row count."""
    actual_types = {
        field.name: field.dataType for field in store.spark.read.parquet(path).schema
    }
    if invalid_columns := [
        field.name
        for field in SALES_SCHEMA
        if actual_types.get(field.name) != field.dataType
    ]:
        raise DataQualityError(
            f"columns that {path} lacks or has in another type: {invalid_columns}"
        )
    with store.update() as txn:
        if LEDGER in txn:
            raise ValueError(f"{store.root} has a ledger already")
        row_count = txn.adopt(LEDGER, path, SALES_SCHEMA)
        enforce_constraints(txn.read(LEDGER), max_lengths={})
    return row_count


def insert_new_sales(
    store: TableStore, feed: DataFrame, rules: CleaningRules = CAFE_RULES
) -> DataFrame:
    """Append the first delivery of each ID not yet in the ledger. Return the inserted sales."""
    with store.update() as txn:
        incoming_df, counts = _ingest_feed(txn, feed, ["delivery_id"], rules)
        incoming_keys = Lookup.measure_stored(incoming_df.select(KEY))
        existing_keys = find_existing_keys(txn.read(LEDGER), incoming_keys, KEY)
        new_df = delete_by_keys(incoming_df, existing_keys, KEY)
        counts["inserted"] = txn.replace(
            _INCOMING, new_df.select(*SALE_COLUMNS, "delivery_id")
        )
        inserted_df = txn.read(_INCOMING)
        txn.keep_columns(_INCOMING, SALE_COLUMNS)
        txn.move_rows(_INCOMING, LEDGER)
        txn.compact(LEDGER)
        txn.records["insert_new_sales"] = counts
    return inserted_df


def upsert_sales(
    store: TableStore, feed: DataFrame, rules: CleaningRules = CAFE_RULES
) -> DataFrame:
    """Upsert the latest delivery of each ID into the ledger, replacing whole rows.

    Returns the merged ledger with each row's ``outcome``: inserted, updated or unchanged.
    """
    with store.update() as txn:
        incoming_df, counts = _ingest_feed(
            txn, feed, [desc(c) for c in VERSION_COLUMNS], rules
        )
        merged_df, metrics = observe_metrics(
            merge_by_key(txn.read(LEDGER), incoming_df, KEY),
            **{outcome: count_if(col("outcome") == outcome) for outcome in OUTCOMES},
        )
        txn.replace(LEDGER, merged_df)
        with_outcome_df = txn.read(LEDGER)
        enforce_constraints(with_outcome_df, max_lengths={})
        txn.keep_columns(LEDGER, SALE_COLUMNS)
        txn.records["upsert_sales"] = counts | metrics.get
    return with_outcome_df


def delete_sales(store: TableStore, listed: DataFrame) -> dict:
    """Move sales whose ID appears in ``listed`` to ``deleted_sales``. Return the row counts."""
    keys = build_key_lookup(listed, KEY)
    with store.update() as txn:
        rows_before = txn.row_count(LEDGER)
        flagged_df = flag_by_keys(txn.read(LEDGER), keys, KEY, "is_listed")
        txn.drop(LEDGER)
        row_counts = txn.route(
            flagged_df,
            when(col("is_listed"), DELETED_SALES).otherwise(LEDGER),
            {LEDGER: SALE_COLUMNS, DELETED_SALES: SALE_COLUMNS},
        )
        require_equal(
            "remaining and deleted rows", rows_before, sum(row_counts.values())
        )
        txn.records["delete_sales"] = {
            "remaining": row_counts[LEDGER],
            "deleted": row_counts[DELETED_SALES],
            "unmatched_keys": keys.row_count - row_counts[DELETED_SALES],
        }
    return txn.records["delete_sales"]


def fill_ledger_from_menu(store: TableStore, menu: DataFrame) -> DataFrame:
    """Fill the ledger's missing prices and items. Return it with each row's ``filled_column``."""
    with store.update() as txn:
        txn.replace(LEDGER, fill_from_price_list(txn.read(LEDGER), menu))
        filled_df = txn.read(LEDGER)
        txn.keep_columns(LEDGER, SALE_COLUMNS)
    return filled_df


def close_ledger(
    store: TableStore,
    feed: DataFrame,
    voided_df: DataFrame,
    menu: DataFrame,
    rules: CleaningRules = CAFE_RULES,
) -> dict:
    """Upsert the feed, delete voided IDs and fill from the menu in one pass. Return the row counts.

    The current ledger is backed up to ``ledger_backup``. The new version is committed atomically,
    and only if its IDs are unique and its row counts reconcile.
    """
    voided_keys = build_key_lookup(voided_df, KEY)
    with store.update() as txn:
        rows_before = txn.row_count(LEDGER)
        back_up(store, LEDGER)
        incoming_df, ingest_counts = _ingest_feed(
            txn, feed, [desc(c) for c in VERSION_COLUMNS], rules
        )
        merged_df = merge_by_key(txn.read(LEDGER), incoming_df, KEY)
        merged_df = flag_by_keys(merged_df, voided_keys, KEY, "is_void")

        # Deletion logically precedes filling, so archive voided sales with their unfilled values.
        is_void = col("is_void")
        original_values = {c: col("unfilled")[c] for c in SALE_COLUMNS}
        filled_df = fill_from_price_list(
            merged_df.withColumn("unfilled", struct(*SALE_COLUMNS)), menu
        )
        closed_df, metrics = observe_metrics(
            update_where(filled_df, is_void, original_values),
            **{outcome: count_if(col("outcome") == outcome) for outcome in OUTCOMES},
            deleted=count_if(is_void),
            filled=count_if(~is_void & isnotnull("filled_column")),
        )
        txn.drop(LEDGER)
        table_columns = {LEDGER: SALE_COLUMNS, _NEW_DELETIONS: SALE_COLUMNS}
        txn.route(
            closed_df, when(is_void, _NEW_DELETIONS).otherwise(LEDGER), table_columns
        )

        counts = ingest_counts | metrics.get | {"rows_before": rows_before}
        counts["rows_after"] = rows_before + counts["inserted"] - counts["deleted"]
        require_equal(
            "rows after the close", counts["rows_after"], txn.row_count(LEDGER)
        )
        enforce_constraints(txn.read(LEDGER), max_lengths={})
        _move_new_rows(txn, _NEW_DELETIONS, DELETED_SALES, SALE_COLUMNS)
        txn.records["close_ledger"] = counts
    return counts


def _ingest_feed(
    txn: Update,
    feed: DataFrame,
    dedup_order: Sequence[Column | str],
    rules: CleaningRules,
) -> tuple[DataFrame, dict]:
    """Return one accepted delivery per ID and the row counts, quarantining only new rejects."""
    counts = ingest_deliveries(txn, feed, _INCOMING, _NEW_REJECTS, dedup_order, rules)
    _move_new_rows(txn, _NEW_REJECTS, REJECTED_DELIVERIES, ["delivery_id"])
    incoming_df = txn.read(_INCOMING)
    txn.drop(_INCOMING)
    return incoming_df, counts


def _move_new_rows(
    txn: Update, source: str, target: str, join_keys: Sequence[str]
) -> None:
    """Move rows from ``source`` to ``target``, skipping those whose keys already exist there."""
    if target in txn:
        source_df = txn.read(source)
        target_df = txn.read(target)
        join_conditions = [
            source_df[name].eqNullSafe(target_df[name]) for name in join_keys
        ]
        txn.replace(source, source_df.join(target_df, join_conditions, "left_anti"))
    txn.move_rows(source, target)
    txn.compact(target)
