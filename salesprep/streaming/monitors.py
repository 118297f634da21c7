"""Streaming jobs that monitor the feed's revenue, data quality and duplicate IDs.

Late deliveries are always included, so none of these jobs uses a watermark.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_from_unix_date,
    hour,
    isnotnull,
    isnull,
    lit,
    timestamp_add,
    to_date,
    trim,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from salesprep.operators.cleaning import clean_sales
from salesprep.operators.columns import trim_columns
from salesprep.operators.filters import any_missing
from salesprep.rules import CAFE_RULES, CleaningRules
from salesprep.schema import KEY, ORDER_COLUMNS, REVENUE_TYPE, VALUE_COLUMNS
from salesprep.session import session_defaults
from salesprep.sources import files
from salesprep.sources.keyed import KeyedTable
from salesprep.sources.store import TableStore, Update
from salesprep.streaming.runner import AVAILABLE_NOW_TRIGGER, start_stream
from salesprep.streaming.versions import build_changelog

DAILY_REVENUE = "daily_revenue"
HOURLY_QUALITY = "hourly_quality"
DUPLICATE_ALERTS = KeyedTable("duplicate_alerts", keys=(KEY,), version=("deliveries",))

# Use RocksDB because per-ID state can grow beyond executor memory.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def track_daily_revenue(
    feed: DataFrame,
    store: TableStore,
    rules: CleaningRules = CAFE_RULES,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain orders and revenue per date in ``daily_revenue``, using each sale's latest version.

    The state store tracks each sale's date and total, and every batch emits retractions and
    additions. Totals are therefore updated incrementally, without rereading earlier deliveries.
    """
    sales_df = clean_sales(feed.filter(trim(KEY) != ""), rules)
    changelog_df = build_changelog(
        sales_df.withColumn("day", unix_date("transaction_date")),
        KEY,
        version=[_ntz_to_epoch_micros("sent_at"), col("delivery_id")],
        values=["day", "total_spent"],
    )

    def apply_revenue_deltas(txn: Update, batch_df: DataFrame) -> None:
        revenue_df = _to_revenue_deltas(batch_df)
        if DAILY_REVENUE in txn:
            revenue_df = revenue_df.unionByName(txn.read(DAILY_REVENUE))
        txn.replace(DAILY_REVENUE, _aggregate_daily_revenue(revenue_df))

    with session_defaults(feed.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return start_stream(
            changelog_df, store, DAILY_REVENUE, apply_revenue_deltas, trigger, "update"
        )


def _ntz_to_epoch_micros(column: str) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, regardless of the session time zone.

    ``timestamp_diff`` would interpret it in the session time zone and conflate the hour skipped
    at the start of daylight saving time with the following hour.
    """
    since_epoch = col(column) - lit("1970-01-01").cast("timestamp_ntz")
    return (since_epoch.cast("decimal(19,6)") * 1_000_000).cast("long")


def _to_revenue_deltas(changelog_df: DataFrame) -> DataFrame:
    sign = col("sign")
    return changelog_df.dropna(subset="day").select(
        date_from_unix_date("day").alias("transaction_date"),
        sign.alias("orders"),
        when(isnotnull("total_spent"), sign).otherwise(0).alias("orders_with_total"),
        (col("total_spent") * sign).alias("revenue"),
    )


def _aggregate_daily_revenue(revenue_df: DataFrame) -> DataFrame:
    # If all of a day's totals are retracted, its revenue reverts to null rather than zero.
    orders_with_total = F.sum("orders_with_total")
    return (
        revenue_df.groupBy("transaction_date")
        .agg(
            F.sum("orders").alias("orders"),
            orders_with_total.alias("orders_with_total"),
            when(orders_with_total > 0, F.sum("revenue"))
            .cast(REVENUE_TYPE)
            .alias("revenue"),
        )
        .filter(col("orders") > 0)
    )


def monitor_quality(
    feed: DataFrame,
    store: TableStore,
    rules: CleaningRules = CAFE_RULES,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    late_after_minutes: int = 60,
) -> StreamingQuery:
    """Count dirty, incomplete and late deliveries per ``sent_at`` hour in ``hourly_quality``.

    The state holds four counters per hour, which is small enough for complete output mode.
    """
    deadline = timestamp_add("MINUTE", lit(late_after_minutes), "sent_at")
    hourly_df = feed.groupBy(
        to_date("sent_at").alias("sent_date"), hour("sent_at").alias("sent_hour")
    ).agg(
        count("*").alias("deliveries"),
        count_if(any_missing(VALUE_COLUMNS, rules.markers)).alias("dirty_rows"),
        count_if(any_missing(ORDER_COLUMNS, rules.markers)).alias("incomplete_rows"),
        count_if(col("arrived_at") > deadline).alias("late_rows"),
    )

    def overwrite_metrics(txn: Update, batch_df: DataFrame) -> None:
        txn.replace(HOURLY_QUALITY, batch_df)

    return start_stream(
        hourly_df, store, HOURLY_QUALITY, overwrite_metrics, trigger, "complete"
    )


def alert_on_duplicates(
    feed: DataFrame,
    ledger: DataFrame,
    store: TableStore,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert an alert into ``DUPLICATE_ALERTS`` for each feed ID that repeats or is in the ledger.

    The ledger is snapshotted when the stream first starts, and its IDs are loaded into the state
    store with the first batch. The state tracks delivery counts per ID and each batch emits only
    the IDs it updated, so later batches do not read the ledger.
    """
    ledger_ids_df = _as_stream(
        ledger.select(KEY), f"{store.root}/checkpoints/booked_ids"
    )
    deliveries_df = (
        trim_columns(feed, [KEY]).filter(col(KEY) != "").select(KEY, "delivery_id")
    )
    id_stats_df = (
        deliveries_df.unionByName(ledger_ids_df, allowMissingColumns=True)
        .groupBy(KEY)
        .agg(
            count("delivery_id").alias("deliveries"),
            bool_or(isnull("delivery_id")).alias("in_ledger"),
            F.min("delivery_id").alias("first_delivery_id"),
            F.max("delivery_id").alias("last_delivery_id"),
        )
    )
    alerts_df = id_stats_df.filter(col("deliveries") + col("in_ledger").cast("int") > 1)
    with session_defaults(feed.sparkSession, _ROCKSDB_STATE_SETTINGS):
        name = DUPLICATE_ALERTS.name
        upsert_batch = DUPLICATE_ALERTS.merge
        return start_stream(alerts_df, store, name, upsert_batch, trigger, "update")


def _as_stream(df: DataFrame, folder: str) -> DataFrame:
    """Stream a static DataFrame once, from a Parquet snapshot written only on the first start."""
    spark = df.sparkSession
    if not files.exists(spark, folder):
        temp_folder = f"{folder}-{uuid.uuid4().hex}"
        df.write.parquet(temp_folder)
        files.rename(spark, temp_folder, folder)
    return spark.readStream.schema(df.schema).parquet(folder)
