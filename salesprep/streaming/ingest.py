"""Streaming queries that store the feed: cleaned, deduplicated, or as the latest version of each sale.

Late data is never dropped, so none of them uses a watermark. Their results do not depend
on arrival order, micro-batch boundaries or restarts.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from salesprep.operators.joins import Lookup, delete_by_keys, find_existing_keys
from salesprep.plans.deliveries import VERSION_COLUMNS, ingest_deliveries
from salesprep.rules import CAFE_RULES, CleaningRules
from salesprep.schema import KEY, SALE_COLUMNS
from salesprep.sources.keyed import KeyedTable
from salesprep.sources.store import TableStore, Update
from salesprep.streaming.runner import AVAILABLE_NOW_TRIGGER, start_stream

CLEAN_DELIVERIES = "clean_deliveries"
CLEANING_REJECTS = "cleaning_rejects"
LATEST_SALES = KeyedTable("latest_sales", keys=(KEY,), version=VERSION_COLUMNS)
UPSERT_REJECTS = "upsert_rejects"
MESSAGES = "messages"

_MESSAGE_COLUMNS = ("sent_at", *SALE_COLUMNS)


def clean_feed(
    feed: DataFrame,
    store: TableStore,
    rules: CleaningRules = CAFE_RULES,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append every delivery, cleaned and typed, to ``clean_deliveries`` or ``cleaning_rejects``."""

    def append_batch(txn: Update, batch_df: DataFrame) -> None:
        ingest_deliveries(
            txn, batch_df, CLEAN_DELIVERIES, CLEANING_REJECTS, rules=rules
        )
        txn.compact(CLEAN_DELIVERIES)

    return start_stream(feed, store, CLEAN_DELIVERIES, append_batch, trigger)


def upsert_feed(
    feed: DataFrame,
    store: TableStore,
    rules: CleaningRules = CAFE_RULES,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert the latest cleaned version of every sale into the keyed table ``LATEST_SALES``.

    Deliveries that cannot be stored in a keyed table are written to ``upsert_rejects``.
    """
    dedup_order = LATEST_SALES.newest_first()

    def upsert_batch(txn: Update, batch_df: DataFrame) -> None:
        ingest_deliveries(
            txn, batch_df, LATEST_SALES.stored_as, UPSERT_REJECTS, dedup_order, rules
        )
        LATEST_SALES.compact(txn)

    return start_stream(feed, store, LATEST_SALES.name, upsert_batch, trigger)


def drop_replays(
    feed: DataFrame, store: TableStore, trigger: Mapping = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append each message to ``messages`` once, however often and however late it is delivered.

    ``dropDuplicates`` would have to keep every message ever seen in its state, so this deduplicates
    against the target table instead. A replay has the same ``sent_at`` as its original, so a batch
    is compared only with stored messages from the same dates. Spark cannot push timezone-naive
    timestamp filters down to Parquet, so the table also stores ``sent_date`` and its files are
    sorted by that column to allow data skipping.
    """

    def append_new_messages(txn: Update, batch_df: DataFrame) -> None:
        messages = batch_df.distinct()
        if MESSAGES in txn:
            messages = _anti_join_messages(
                messages, filter_to_batch_dates(txn.read(MESSAGES), batch_df)
            )
        dated_df = messages.withColumn("sent_date", to_date("sent_at"))
        txn.append(MESSAGES, _sort_partitions_by_date(dated_df))
        txn.compact(MESSAGES, _sort_partitions_by_date)

    return start_stream(
        feed.select(*_MESSAGE_COLUMNS), store, MESSAGES, append_new_messages, trigger
    )


def filter_to_batch_dates(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter stored messages to the sent dates in the batch, so the scan skips other dates."""
    # Use an IN list rather than a date range, so one till with a wrong clock does not widen the scan.
    # The collected list is bounded by the number of distinct dates, regardless of batch size.
    dates_df = batch_df.select(to_date("sent_at").cast("string")).distinct()
    dates = [date for (date,) in dates_df.collect()]
    date_filter = col("sent_date").isin(
        [lit(date).cast("date") for date in dates if date]
    )
    return stored_df.filter(
        date_filter | isnull("sent_date") if None in dates else date_filter
    )


def _anti_join_messages(messages: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the messages not in ``stored_df``, without shuffling ``stored_df`` if the batch is small."""
    message_struct = struct(*_MESSAGE_COLUMNS).alias("message")
    batch_lookup = Lookup.measure(messages.select(message_struct))
    replays = find_existing_keys(
        stored_df.select(message_struct), batch_lookup, "message"
    )
    return delete_by_keys(batch_lookup.rows, replays, "message").select("message.*")


def _sort_partitions_by_date(messages: DataFrame) -> DataFrame:
    return messages.sortWithinPartitions("sent_date")
