"""Column expressions for the categorical labels of cleaned sales."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from salesprep.rules import CATEGORIES, ORDER_SIZES, UNKNOWN, UNSPECIFIED


def is_known(label: Column) -> Column:
    """Check that a label is neither null nor a placeholder. Never returns null."""
    return label.isNotNull() & ~label.isin(UNKNOWN, UNSPECIFIED)


def nullify_missing_label(label: Column) -> Column:
    """Replace placeholder labels with null."""
    return when(is_known(label), label)


def fill_missing_label(label: Column) -> Column:
    """Replace null and placeholder labels with ``Unknown``."""
    return when(is_known(label), label).otherwise(UNKNOWN)


def group_name(value: Column, groups: Mapping[str, Collection]) -> Column:
    """Return the name of the first group that contains the value, or null if none does."""
    return coalesce(
        *(when(value.isin(*members), name) for name, members in groups.items())
    )


def order_size(quantity: Column) -> Column:
    """Bucket a quantity as Single, Small or Large; null if it is outside 1 to 5."""
    return group_name(quantity, ORDER_SIZES)


def item_category(item: Column) -> Column:
    """Map the eight standard menu items to Drinks, Food or Desserts; null for any other item."""
    return group_name(item, CATEGORIES)
