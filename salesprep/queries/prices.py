"""Queries that infer item-price relationships from the raw import. Item names are lowercased."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesprep.operators import dependencies
from salesprep.operators.cleaning import parse_sales
from salesprep.operators.columns import lower_columns
from salesprep.sources.store import TableStore
from salesprep.sources.tables import read_table

PRICE_LOOKUP = "price_lookup"


def prices_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct prices at which each item was sold."""
    prices_df = dependencies.list_values(
        _count_item_price_pairs(spark, data_dir), "item", "price_per_unit"
    )
    return prices_df.withColumnsRenamed(
        {"value_count": "price_count", "value_list": "prices"}
    )


def items_per_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct items sold at each price, to show which prices are ambiguous."""
    items_df = dependencies.list_values(
        _count_item_price_pairs(spark, data_dir), "price_per_unit", "item"
    )
    return items_df.withColumnsRenamed(
        {"value_count": "item_count", "value_list": "item_names"}
    )


def single_price_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items always sold at one price and flag whether that price is unique among them."""
    items_df = dependencies.functional_dependency(
        _count_item_price_pairs(spark, data_dir), "item", "price_per_unit"
    )
    return items_df.withColumnsRenamed(
        {"key_count": "item_count", "value_is_unique": "price_is_unique"}
    )


def learn_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lookup table of the prices that map to exactly one item."""
    lookup_df = dependencies.learn_lookup(
        _count_item_price_pairs(spark, data_dir), "price_per_unit", "item"
    )
    return TableStore.for_run(spark, "learn_price_lookup").replace(
        PRICE_LOOKUP, lookup_df
    )


def dominant_item_per_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lookup table of the dominant item for each price.

    A price needs at least five sales with a known item, and at least 90% of them for one item.
    """
    lookup_df = dependencies.dominant_values(
        _count_item_price_pairs(spark, data_dir),
        "price_per_unit",
        "item",
        weight=col("count"),
    ).withColumnsRenamed({"value_rows": "item_rows", "known_rows": "named_rows"})
    return TableStore.for_run(spark, "dominant_item_per_price").replace(
        PRICE_LOOKUP, lookup_df
    )


def _count_item_price_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item-price pairs with their sales ``count``, grouping raw strings before parsing."""
    raw_counts_df = (
        read_table(spark, data_dir, "till_export")
        .groupBy("item", "price_per_unit")
        .count()
    )
    return lower_columns(parse_sales(raw_counts_df), ["item"])
