"""Approximate expensive aggregates, predict missing labels and forecast revenue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull

from salesprep.functions.labels import nullify_missing_label
from salesprep.models import missing_labels
from salesprep.models.allocation import allocate_rows
from salesprep.models.forecast import (
    backtest_forecast,
    forecast_revenue,
    last_trading_day,
)
from salesprep.operators import sketches
from salesprep.operators.cleaning import parse_sales
from salesprep.operators.filters import exclude_placeholders, filter_computed
from salesprep.operators.quantiles import group_quantiles
from salesprep.schema import KEY, LABEL_COLUMNS
from salesprep.sources.store import TableStore
from salesprep.sources.tables import read_table

# Labelled sales on or after this date are held out from training to evaluate the classifiers.
HOLDOUT_START_DATE = date(2023, 7, 1)

SPEND_PERCENTILES = (25, 50, 75, 95, 99)


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the raw import's distinct id count per day, month and overall from daily sketches."""
    parsed = parse_sales(
        read_table(spark, data_dir, "till_export").select(KEY, "transaction_date")
    )
    valid_rows = filter_computed(
        parsed, isnotnull("transaction_date") & (col(KEY) != "")
    )
    store = TableStore.for_run(spark, "approx_distinct_orders")
    daily = store.replace(
        "daily_sketches",
        sketches.build_daily_sketches(valid_rows, "transaction_date", KEY),
    )
    return sketches.estimate_distinct_by_period(daily).withColumnRenamed(
        "estimate", "approx_orders"
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles and upper percentiles of order totals, per known item and overall.

    An approximation would suffice, but totals have such low cardinality that using value counts is
    both cheaper and exact.
    """
    known_item_sales = exclude_placeholders(
        read_table(spark, data_dir, "till_ledger"), labels=["item"]
    )
    quantiles = group_quantiles(
        known_item_sales, "item", "total_spent", SPEND_PERCENTILES
    )
    return quantiles.select(
        "item", "pct", "row_count", col("low").alias("approx_total")
    )


def allocate_unknown_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate orders per item, payment method and channel, including partially labelled sales."""
    ledger = read_table(spark, data_dir, "till_ledger")
    labels = ledger.select(
        *(nullify_missing_label(col(name)).alias(name) for name in LABEL_COLUMNS)
    )
    return allocate_rows(labels).withColumnsRenamed(
        {"observed": "observed_orders", "estimated": "estimated_orders"}
    )


def predict_missing_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sale with a missing item as one of two equally priced staples."""
    positive_prob = col("second_chance")
    return _predict_missing_label(
        spark, data_dir, missing_labels.staple_choice()
    ).select(
        KEY,
        "price_per_unit",
        col("actual").alias("actual_item"),
        col("predicted").alias("predicted_item"),
        greatest(positive_prob, 1 - positive_prob).alias("probability"),
    )


def predict_missing_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether a sale without a location was in-store or takeaway."""
    return _predict_missing_label(
        spark, data_dir, missing_labels.channel_choice()
    ).select(
        KEY,
        col("actual").alias("actual_location"),
        col("predicted").alias("predicted_location"),
        col("second_chance").alias("takeaway_probability"),
    )


def forecast_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each item's revenue forecast on the latest four weeks, training on earlier days."""
    store = TableStore.for_run(spark, "forecast_daily_revenue")
    forecasts = backtest_forecast(store, read_table(spark, data_dir, "till_ledger"))
    return forecasts.drop("baseline_revenue")


def forecast_coming_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each item's daily revenue for the four weeks after the last trading day."""
    ledger = read_table(spark, data_dir, "till_ledger")
    forecasts = forecast_revenue(ledger, as_of=last_trading_day(ledger))
    return forecasts.select("item", "transaction_date", "forecast_revenue")


def _predict_missing_label(
    spark: SparkSession, data_dir: str, spec: missing_labels.BinaryLabelSpec
) -> DataFrame:
    store = TableStore.for_run(spark, f"predict_{spec.column}")
    ledger = read_table(spark, data_dir, "till_ledger")
    return missing_labels.predict_label(store, ledger, spec, HOLDOUT_START_DATE)
