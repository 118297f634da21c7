"""Write the dashboard's reporting tables: the report pack and the daily summary."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    lit,
    month,
    weekday,
    when,
)

from salesprep.errors import require_equal
from salesprep.operators import reports
from salesprep.operators.changes import checksum
from salesprep.operators.filters import exclude_placeholders
from salesprep.schema import SALE_COLUMNS
from salesprep.sources.keyed import KeyedTable
from salesprep.sources.scratch import checkpoint
from salesprep.sources.store import Snapshot, TableStore

REPORT_PACK = "report_pack"
DAILY_SUMMARY = KeyedTable(
    "daily_summary", keys=("transaction_date",), version=("refresh_no",)
)


def refresh_reports(store: TableStore, table: str) -> None:
    """Atomically refresh the report pack and the daily summary from one snapshot of a table."""
    with store.update() as txn:
        write_report_pack(store, txn.read(table))
        refresh_daily_summary(store, txn.read(table))


def write_report_pack(store: TableStore, sales: DataFrame) -> DataFrame:
    """Write ``report_pack``, partitioned by report, committing only if revenue totals reconcile.

    The sales are scanned once. All reports are computed from the same pre-aggregated checkpoint.
    """
    facts = checkpoint(
        reports.pre_aggregate_facts(reports.build_sales_facts(sales), month, weekday)
    )
    metrics = reduce(
        DataFrame.union,
        (
            report.select(lit(name), label, col(metric_col).cast("decimal(26,6)"))
            for name, (report, label, metric_col) in _build_pack_reports(facts).items()
        ),
    ).toDF("report", "label", "figure")

    with store.update() as txn:
        txn.replace_partitions(
            REPORT_PACK, metrics.hint("rebalance", "report"), "report"
        )
        pack = txn.read(REPORT_PACK)
        headline_revenue, item_revenue, category_revenue = pack.agg(
            _sum_report_metric("headline_kpis", col("label") == "revenue"),
            _sum_report_metric("item_revenue", lit(True)),
            _sum_report_metric("revenue_by_category", lit(True)),
        ).first()
        require_equal("revenue of all items", headline_revenue, item_revenue)
        require_equal("revenue of all categories", headline_revenue, category_revenue)
    return pack


def _build_pack_reports(
    facts: DataFrame,
) -> dict[str, tuple[DataFrame, Column | str, str]]:
    """Map each report name to its DataFrame, label column and metric column."""
    kpis = reports.headline_kpis(facts)
    decimal_kpis = kpis.select(
        *(col(name).cast("decimal(26,6)") for name in kpis.columns)
    )
    items = reports.item_sales(facts).filter("is_known")
    category = coalesce("item_category", lit("Other"))
    return {
        "headline_kpis": (
            decimal_kpis.unpivot([], kpis.columns, "kpi", "value"),
            "kpi",
            "value",
        ),
        "item_revenue": (items, "item", "revenue"),
        "item_units": (items, "item", "units"),
        "large_orders_by_item": (
            reports.orders_by_size(facts, ["Large"]),
            "item",
            "order_count",
        ),
        "orders_by_weekday": (reports.orders_by_weekday(facts), "day_name", "orders"),
        "orders_by_month": (reports.orders_by_month(facts), "month_name", "orders"),
        "share_by_location": (
            reports.revenue_share(facts, "location"),
            "location",
            "revenue_pct",
        ),
        "share_by_payment": (
            reports.revenue_share(facts, "payment_method"),
            "payment_method",
            "revenue_pct",
        ),
        "revenue_by_category": (
            reports.revenue_by_category(facts),
            category,
            "total_revenue",
        ),
    }


def _sum_report_metric(report: str, condition: Column) -> Column:
    return F.sum(when((col("report") == report) & condition, col("figure")))


def refresh_daily_summary(store: TableStore, sales: DataFrame) -> int:
    """Upsert the changed days into ``daily_summary`` and return the number of days written.

    Each day is stored with a checksum of its sales, so change detection takes a single scan of the
    new sales, without reading the old sales or shuffling individual rows.
    """
    date_col = "transaction_date"
    table_name = DAILY_SUMMARY.name
    daily_totals = (
        exclude_placeholders(sales, dates=[date_col])
        .groupBy(date_col)
        .agg(
            count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum("total_spent").alias("revenue"),
            checksum(SALE_COLUMNS).alias("checksum"),
        )
    )
    with store.update() as txn:
        if DAILY_SUMMARY.stored_as in txn:
            # A day with no remaining sales gets a tombstone of nulls that supersedes its old row.
            stored = DAILY_SUMMARY.read(txn).select(
                date_col, col("checksum").alias("earlier")
            )
            is_unchanged = equal_null("checksum", "earlier")
            daily_totals = (
                daily_totals.join(stored, date_col, "full")
                .filter(~is_unchanged)
                .drop("earlier")
            )
        refresh_no = txn.records.get(table_name, {}).get("refresh_no", 0) + 1
        changed_count = DAILY_SUMMARY.merge(
            txn, daily_totals.withColumn("refresh_no", lit(refresh_no))
        )
        txn.records[table_name] = {
            "refresh_no": refresh_no,
            "changed_days": changed_count,
        }
    return changed_count


def read_daily_summary(tables: Snapshot) -> DataFrame:
    """Return the current daily summary; ``refreshed`` flags days written by the last refresh."""
    last_refresh = tables.records[DAILY_SUMMARY.name]["refresh_no"]
    return (
        DAILY_SUMMARY.read(tables)
        .filter(isnotnull("orders"))
        .withColumn("refreshed", col("refresh_no") == last_refresh)
        .drop("checksum", "refresh_no")
    )
