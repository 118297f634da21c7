"""Clean point-of-sale feed messages and quarantine those that violate table constraints.

Batch merges and streaming jobs share this step, so they accept exactly the same deliveries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from salesprep.operators.cleaning import clean_sales
from salesprep.operators.constraints import rejection_reason
from salesprep.operators.duplicates import keep_first
from salesprep.rules import CAFE_RULES, CleaningRules
from salesprep.schema import KEY, SALE_COLUMNS
from salesprep.sources.store import Update

# Versions of a sale are ordered by timestamp, with the delivery ID as the tiebreaker.
VERSION_COLUMNS = ("sent_at", "delivery_id")


def ingest_deliveries(
    txn: Update,
    feed: DataFrame,
    target_table: str,
    rejects_table: str,
    dedup_order: Sequence[Column | str] = (),
    rules: CleaningRules = CAFE_RULES,
) -> dict[str, int]:
    """Append cleaned deliveries to ``target_table`` and rejected ones to ``rejects_table``.

    Rejected rows include a reason. If ``dedup_order`` is given, only the first accepted delivery
    per transaction ID in that order is kept. Returns the ``accepted`` and ``rejected`` row counts.
    """
    columns = ("delivery_id", "sent_at", *SALE_COLUMNS)
    classified_df = clean_sales(feed.select(*columns), rules).withColumn(
        "reason", rejection_reason()
    )
    is_rejected = isnotnull("reason")
    if dedup_order:
        # Give each reject its own deduplication key so none is lost and the feed is cleaned once.
        keyed_df = classified_df.withColumn(
            "_reject", when(is_rejected, col("delivery_id"))
        )
        classified_df = keep_first(keyed_df, [KEY, "_reject"], dedup_order)
    row_counts = txn.route(
        classified_df,
        when(is_rejected, rejects_table).otherwise(target_table),
        {target_table: columns, rejects_table: (*columns, "reason")},
    )
    txn.compact(rejects_table)
    return {"accepted": row_counts[target_table], "rejected": row_counts[rejects_table]}
