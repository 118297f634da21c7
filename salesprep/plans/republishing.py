"""Publish sales incrementally as exports arrive, at a cost that scales with the new data.

After every run, the public sales match what :func:`salesprep.plans.publishing.publish_sales`
would produce for all rows loaded so far. Two append-only tables avoid a full rebuild:
``added_sales`` holds every sale ever published, and ``barred_ids`` every id seen with conflicting
versions. Each run scans them for the ids in its batch, and shuffles them only if there are too
many ids to broadcast.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from salesprep.errors import require_equal
from salesprep.metrics import observe_metrics
from salesprep.operators.cleaning import clean_sales
from salesprep.operators.constraints import enforce_constraints, rejection_reason
from salesprep.operators.duplicates import count_versions
from salesprep.operators.joins import Lookup, build_key_lookup, select_by_keys
from salesprep.plans.loading import LOADED_FILES, RAW_SALES, load_exports_by_header
from salesprep.plans.publishing import CONFLICT_REASON
from salesprep.rules import CAFE_RULES, CleaningRules
from salesprep.schema import KEY, SALE_COLUMNS, SALES_SCHEMA
from salesprep.sources.inline import inline_table
from salesprep.sources.scratch import checkpoint, checkpoint_with_aggregates
from salesprep.sources.store import Snapshot, TableStore, Update

ADDED_SALES = "added_sales"
BLOCKED_IDS = "barred_ids"
QUARANTINED_SALES = "quarantined_sales"
PUBLICATION_RUNS = "publication_runs"

WITHDRAWN_REASON = "withdrawn: a later row contradicts it"

_CHECKPOINT_KEY = "republish"
_SCHEMAS = {
    ADDED_SALES: StructType([*SALES_SCHEMA]).add("added_run", "integer"),
    BLOCKED_IDS: StructType().add(KEY, "string").add("barred_run", "integer"),
}


def republish_sales(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    rules: CleaningRules = CAFE_RULES,
    line_end: str | None = None,
) -> dict | None:
    """Load new exports by header, publish new sales and withdraw published sales that conflict.

    Returns the run's counts, which are also appended to ``publication_runs``, or None if there are
    no new exports. All changes are committed atomically with the read offsets, so retrying an
    interrupted run is idempotent.
    """
    store = TableStore(spark, output)
    load_exports_by_header(store, csv_folder, line_end=line_end)
    with store.update() as txn:
        last_run = txn.records.get(
            _CHECKPOINT_KEY, {"run": 0, LOADED_FILES: None, RAW_SALES: 0}
        )
        offsets = {name: txn.row_count(name) for name in (LOADED_FILES, RAW_SALES)}
        if offsets[LOADED_FILES] == last_run[LOADED_FILES]:
            return None
        run = last_run["run"] + 1
        raw = txn.read_appended(RAW_SALES, last_run[RAW_SALES]).select(*SALE_COLUMNS)
        counts = _publish_changes(
            txn, _classify_new_rows(txn, clean_sales(raw, rules)), run
        )

        processed_count = counts["added"] + counts["merged"] + counts["quarantined"]
        require_equal(
            "new rows accounted for",
            offsets[RAW_SALES] - last_run[RAW_SALES],
            processed_count,
        )
        schema = ", ".join(f"{name} long" for name in counts)
        txn.append(PUBLICATION_RUNS, inline_table(spark, [counts.values()], schema))
        for table in (ADDED_SALES, BLOCKED_IDS, QUARANTINED_SALES, PUBLICATION_RUNS):
            txn.compact(table)
        txn.records[_CHECKPOINT_KEY] = counts | offsets
    return counts


def get_publication_history(tables: Snapshot) -> DataFrame:
    """Return every sale ever published, with its ``added_run`` and nullable ``withdrawn_run``."""
    blocked_ids = Lookup.measure_stored(
        tables.read(BLOCKED_IDS).toDF("_barred", "withdrawn_run")
    )
    return blocked_ids.join(tables.read(ADDED_SALES), {"_barred": col(KEY)})


def public_sales(tables: Snapshot) -> DataFrame:
    """Return the published sales that have not been withdrawn."""
    return (
        get_publication_history(tables)
        .filter(isnull("withdrawn_run"))
        .select(*SALE_COLUMNS)
    )


def _classify_new_rows(tables: Snapshot, cleaned: DataFrame) -> DataFrame:
    """Return the distinct new rows with each id's ``published`` sale and ``is_barred`` flag."""
    new_rows = checkpoint(
        count_versions(cleaned, KEY, eligible=rejection_reason().isNull())
    )
    ids = build_key_lookup(new_rows, KEY)

    def read_matching_rows(table: str) -> DataFrame:
        if table not in tables:
            return inline_table(new_rows.sparkSession, [], _SCHEMAS[table])
        return select_by_keys(tables.read(table), ids, KEY)

    history = (
        read_matching_rows(ADDED_SALES)
        .select(KEY, struct(*SALE_COLUMNS).alias("published"))
        .join(read_matching_rows(BLOCKED_IDS), KEY, "full")
        .withColumnRenamed(KEY, "_known")
    )
    classified = Lookup.measure(history).join(new_rows, {"_known": col(KEY)})
    return classified.withColumn("is_barred", isnotnull("barred_run"))


def _publish_changes(txn: Update, classified: DataFrame, run: int) -> dict:
    """Append the new sales, newly blocked ids and quarantined rows, and return the run's counts."""
    violation = rejection_reason()
    published = col("published")
    is_blocked = col("is_barred")
    matches_published = struct(*SALE_COLUMNS).eqNullSafe(published)
    has_conflict = is_blocked | published.isNotNull() | (col("versions") > 1)
    reason = when(
        ~matches_published, coalesce(violation, when(has_conflict, CONFLICT_REASON))
    )
    classified, dedup_counts = checkpoint_with_aggregates(
        classified.withColumn("reason", reason),
        merged=zeroifnull(F.sum(col("copies") - (~matches_published).cast("int"))),
    )

    additions = classified.filter(isnull("reason") & ~matches_published).select(
        *SALE_COLUMNS
    )
    added_count = txn.replace("additions", additions.withColumn("added_run", lit(run)))
    enforce_constraints(txn.read("additions"))
    txn.move_rows("additions", ADDED_SALES)

    conflicts = classified.filter((col("reason") == CONFLICT_REASON) & ~is_blocked)
    newly_blocked = checkpoint(conflicts.select(KEY, "published").distinct())
    txn.append(BLOCKED_IDS, newly_blocked.select(KEY, lit(run).alias("barred_run")))

    withdrawals = newly_blocked.filter(published.isNotNull()).select(
        "published.*", lit(WITHDRAWN_REASON)
    )
    rejects = (
        classified.filter(isnotnull("reason"))
        .select(*SALE_COLUMNS, "reason")
        .union(withdrawals)
    )
    rejects, quarantine_metrics = observe_metrics(
        rejects.withColumn("run", lit(run)),
        withdrawn=count_if(col("reason") == WITHDRAWN_REASON),
        quarantined=count_if(col("reason") != WITHDRAWN_REASON),
    )
    txn.append(QUARANTINED_SALES, rejects)
    return {"run": run, "added": added_count} | quarantine_metrics.get | dedup_counts
