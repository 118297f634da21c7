"""Queries that run a streaming job over the entire feed and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from salesprep.schema import SALE_COLUMNS
from salesprep.sources.store import TableStore
from salesprep.sources.tables import read_table, table_path
from salesprep.streaming import ingest, monitors
from salesprep.streaming.runner import read_feed


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast incoming deliveries, quarantining invalid rows."""
    store = TableStore.for_run(spark, "stream_clean_feed")
    ingest.clean_feed(_read_till_feed(spark, data_dir), store).awaitTermination()
    return store.read(ingest.CLEAN_DELIVERIES).select("delivery_id", *SALE_COLUMNS)


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replayed feed messages so that each is stored once."""
    store = TableStore.for_run(spark, "stream_drop_replays")
    ingest.drop_replays(_read_till_feed(spark, data_dir), store).awaitTermination()
    return store.read(ingest.MESSAGES).drop("sent_date")


def stream_upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest cleaned version of each sale, handling out-of-order corrections."""
    store = TableStore.for_run(spark, "stream_upsert_transactions")
    ingest.upsert_feed(_read_till_feed(spark, data_dir), store).awaitTermination()
    return ingest.LATEST_SALES.read(store.snapshot()).select(
        *SALE_COLUMNS, "delivery_id"
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily order counts and revenue, with corrections superseding earlier versions."""
    store = TableStore.for_run(spark, "stream_daily_revenue")
    monitors.track_daily_revenue(
        _read_till_feed(spark, data_dir), store
    ).awaitTermination()
    return store.read(monitors.DAILY_REVENUE).select(
        "transaction_date", "orders", "revenue"
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dirty, incomplete and late feed deliveries per hour."""
    store = TableStore.for_run(spark, "stream_quality_monitor")
    monitors.monitor_quality(_read_till_feed(spark, data_dir), store).awaitTermination()
    return store.read(monitors.HOURLY_QUALITY)


def stream_duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each transaction ID that is duplicated in the feed or already in the ledger."""
    store = TableStore.for_run(spark, "stream_duplicate_alerts")
    ledger = read_table(spark, data_dir, "till_ledger")
    monitors.alert_on_duplicates(
        _read_till_feed(spark, data_dir), ledger, store
    ).awaitTermination()
    return monitors.DUPLICATE_ALERTS.read(store.snapshot())


def _read_till_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "till_feed"))
