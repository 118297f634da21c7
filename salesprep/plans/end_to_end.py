"""End-to-end pipeline from a folder of CSV exports to the published table and dashboard extract."""

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesprep.errors import require_equal
from salesprep.operators import reports
from salesprep.plans.cleaning import CLEANED_SALES, clean_new_rows
from salesprep.plans.extracts import export_for_dashboard
from salesprep.plans.loading import (
    LOADED_FILES,
    MALFORMED_LINES,
    RAW_SALES,
    load_exports,
)
from salesprep.plans.publishing import SALES, publish_sales
from salesprep.rules import CAFE_RULES, CleaningRules
from salesprep.sources.store import TableStore, Update

MONTHLY_ITEM_SALES = "monthly_item_sales"

# Output subdirectory that the dashboard reads from.
DASHBOARD_EXTRACT = "dashboard_extract"

logger = logging.getLogger(__name__)


def run_csv_to_dashboard(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    rules: CleaningRules = CAFE_RULES,
    line_end: str | None = None,
) -> DataFrame:
    """Load, clean, publish and extract into the store at ``output``. Return monthly item sales.

    Safe to rerun after an interruption or when more exports arrive: only new files are loaded and
    cleaned, and a stage reruns only if its input or the rules have changed since it last
    completed. Each stage saves its row counts in the ``stage:<name>`` metadata record.

    New files trigger a full republish and extract. For frequent loads, use
    :func:`salesprep.plans.republishing.republish_sales`, which writes only the changes.
    """
    store = TableStore(spark, output)

    def load(txn: Update) -> dict:
        return {
            name: txn.row_count(name)
            for name in (LOADED_FILES, RAW_SALES, MALFORMED_LINES)
        }

    def clean(txn: Update) -> dict:
        rows_added = clean_new_rows(store, RAW_SALES, rules)
        return {
            CLEANED_SALES: txn.row_count(CLEANED_SALES),
            "newly_cleaned": rows_added,
        }

    def publish(txn: Update) -> dict:
        counts = publish_sales(store, txn.read(CLEANED_SALES))
        require_equal(
            "rows accounted for", txn.row_count(CLEANED_SALES), sum(counts.values())
        )
        return counts

    def extract(txn: Update) -> dict:
        sales_df = txn.read(SALES)
        export_for_dashboard(sales_df, f"{store.root}/{DASHBOARD_EXTRACT}")
        monthly_df = reports.monthly_item_sales(reports.build_sales_facts(sales_df))
        monthly_row_count = txn.replace(MONTHLY_ITEM_SALES, monthly_df)
        return {
            DASHBOARD_EXTRACT: txn.row_count(SALES),
            MONTHLY_ITEM_SALES: monthly_row_count,
        }

    load_exports(store, csv_folder, line_end=line_end)
    _run_stage(store, load, reads=LOADED_FILES)
    _run_stage(store, clean, reads=RAW_SALES, settings=repr(rules))
    _run_stage(store, publish, reads=CLEANED_SALES)
    _run_stage(store, extract, reads=SALES)
    return store.read(MONTHLY_ITEM_SALES)


def _run_stage(
    store: TableStore, stage: Callable[[Update], dict], reads: str, settings: str = ""
) -> None:
    """Run a stage unless it has already completed for this input version and these settings.

    The stage's metadata record is committed in the same transaction as its output.
    """
    record_key = f"stage:{stage.__name__}"
    with store.update() as txn:
        fingerprint = hashlib.sha256(
            f"{txn.version(reads)} {settings}".encode()
        ).hexdigest()[:16]
        if txn.records.get(record_key, {}).get("source") != fingerprint:
            txn.records[record_key] = {"rows": stage(txn), "source": fingerprint}
        else:
            logger.info("%s is up to date", record_key)
