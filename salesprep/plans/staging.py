"""Load the raw import into a staging table, and recover from a double load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from salesprep.errors import require_equal
from salesprep.metrics import observe_metrics
from salesprep.operators.cleaning import normalize_sales
from salesprep.operators.columns import fill_unknown_labels
from salesprep.operators.duplicates import deduplicate_with_counts
from salesprep.operators.filters import any_exact_marker, delete_marker_rows
from salesprep.rules import CAFE_RULES, CleaningRules
from salesprep.schema import KEY, VALUE_COLUMNS
from salesprep.sources.store import TableStore

STAGING = "staging"
STAGING_BEFORE_RECOVERY = "staging_before_recovery"
UNRECOVERED_IDS = "unrecovered_ids"


def stage_sales(
    store: TableStore, raw: DataFrame, rules: CleaningRules = CAFE_RULES
) -> DataFrame:
    """Overwrite ``staging`` with the raw rows, trimmed and with markers converted to null.

    Missing payment methods and locations are filled with the unknown label.
    """
    staged = fill_unknown_labels(
        normalize_sales(raw, rules), ["payment_method", "location"]
    )
    return store.replace(STAGING, staged)


def recover_double_load(store: TableStore, double_loaded: DataFrame) -> dict:
    """Deduplicate a double-loaded table, overwrite ``staging`` with it and return the counts.

    The raw copy of a dirty sale still contains markers, while that of a clean sale is an exact
    duplicate of the staged row. Deduplicating by id could keep the raw row and drop the staged one.

    The input is backed up to ``staging_before_recovery``. ``unrecovered_ids`` lists the ids that
    need manual review because they have no remaining row or still have several.
    """
    with store.update() as txn:
        marker_count = count_if(any_exact_marker(VALUE_COLUMNS))
        observed, marker_metrics = observe_metrics(
            double_loaded, marker_rows=marker_count
        )
        counts = {
            "input_rows": txn.replace(STAGING_BEFORE_RECOVERY, observed)
        } | marker_metrics.get
        before = txn.read(STAGING_BEFORE_RECOVERY)

        deduplicated, dedup_metrics = observe_metrics(
            deduplicate_with_counts(delete_marker_rows(before, VALUE_COLUMNS)),
            surplus_copies=zeroifnull(F.sum(col("copies") - 1)),
        )
        counts["survivors"] = txn.replace(STAGING, deduplicated.drop("copies"))
        counts |= dedup_metrics.get
        accounted_rows = (
            counts["marker_rows"] + counts["surplus_copies"] + counts["survivors"]
        )
        require_equal(
            "rows accounted for by the recovery", counts["input_rows"], accounted_rows
        )

        rows_after = col("rows_after")
        id_counts, id_metrics = observe_metrics(
            _compare_row_counts_by_id(before, txn.read(STAGING)),
            repeated_ids_before=count_if(col("rows_before") > 1),
            lost_ids=count_if(rows_after == 0),
            repeated_ids_after=count_if(rows_after > 1),
        )
        txn.replace(UNRECOVERED_IDS, id_counts.filter(rows_after != 1))
        txn.records["recover_double_load"] = counts | id_metrics.get
    return txn.records["recover_double_load"]


def _compare_row_counts_by_id(before: DataFrame, after: DataFrame) -> DataFrame:
    ids = before.select(KEY, lit(False).alias("kept")).union(
        after.select(KEY, lit(True))
    )
    is_after = col("kept")
    return ids.groupBy(KEY).agg(
        count_if(~is_after).alias("rows_before"), count_if(is_after).alias("rows_after")
    )
