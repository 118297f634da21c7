"""Impute a sale's missing item and amounts from its other fields.

Every rule is row-level and only fills nulls, so the whole repair is a projection. It needs no
shuffle and also works on streaming DataFrames.
"""

from collections.abc import Callable, Iterable, Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    isnotnull,
    isnull,
    lit,
    lower,
    try_element_at,
    when,
)
from pyspark.sql.types import DecimalType, MapType, StringType

from salesprep.functions.numbers import ratio
from salesprep.operators.columns import fill_nulls
from salesprep.rules import CleaningRules
from salesprep.schema import AMOUNT_COLUMNS, ORDER_COLUMNS

# Wide enough for the product of two amounts and for quotients with six decimal places.
_WORKING_TYPE = DecimalType(22, 6)


class RepairStep(NamedTuple):
    """A repair rule and the columns it may fill."""

    apply: Callable[[DataFrame], DataFrame]
    fills: tuple[str, ...]


def derive_total(df: DataFrame) -> DataFrame:
    """Fill a missing total with quantity times price."""
    return _fill_amount(df, "total_spent", col("quantity") * col("price_per_unit"))


def derive_quantity(df: DataFrame) -> DataFrame:
    """Fill a missing quantity with total divided by price, unless the price is zero."""
    return _fill_amount(
        df, "quantity", ratio(col("total_spent"), col("price_per_unit"))
    )


def derive_price(df: DataFrame) -> DataFrame:
    """Fill a missing price with total divided by quantity, unless the quantity is zero."""
    return _fill_amount(
        df, "price_per_unit", ratio(col("total_spent"), col("quantity"))
    )


def fill_price_by_rules(
    df: DataFrame, prices: Mapping[str, Decimal], condition: Column | None = None
) -> DataFrame:
    """Fill a missing price by case-insensitive item lookup in a small price list."""
    price_by_item = {item.lower(): price for item, price in prices.items()}
    price = _map_lookup(
        price_by_item, MapType(StringType(), _WORKING_TYPE), lower("item")
    )
    return _fill_amount(
        df, "price_per_unit", price if condition is None else when(condition, price)
    )


def fill_item_by_rules(
    df: DataFrame,
    prices: Mapping[str, Decimal],
    skip_prices: Iterable[Decimal] = (),
    default: str | None = None,
) -> DataFrame:
    """Fill a missing item by price. Unlisted prices not in ``skip_prices`` map to ``default``."""
    price = col("price_per_unit").cast(_WORKING_TYPE)
    item_by_price = {list_price: name for name, list_price in prices.items()}
    item = _map_lookup(item_by_price, MapType(_WORKING_TYPE, StringType()), price)
    if default is not None:
        item = coalesce(
            item, when(price.isNotNull() & ~price.isin(list(skip_prices)), default)
        )
    return fill_nulls(df, "item", item)


def build_repair_steps(rules: CleaningRules) -> dict[int, RepairStep]:
    """Return the repair steps keyed by rule number, in execution order."""

    def fill_from_lookup(df: DataFrame) -> DataFrame:
        return fill_item_by_rules(
            fill_price_by_rules(df, rules.price_lookup), rules.price_lookup
        )

    def infer_item_from_price(df: DataFrame) -> DataFrame:
        return fill_item_by_rules(
            df, rules.price_lookup, rules.shared_prices, rules.default_item
        )

    def derive_quantity_from_fallback_price(df: DataFrame) -> DataFrame:
        has_total_only = isnull("quantity") & isnotnull("total_spent")
        return derive_quantity(
            fill_price_by_rules(df, rules.fallback_prices, has_total_only)
        )

    return {
        1: RepairStep(fill_from_lookup, ("price_per_unit", "item")),
        2: RepairStep(derive_total, ("total_spent",)),
        3: RepairStep(derive_quantity, ("quantity",)),
        4: RepairStep(derive_price, ("price_per_unit",)),
        5: RepairStep(infer_item_from_price, ("item",)),
        6: RepairStep(
            derive_quantity_from_fallback_price, ("price_per_unit", "quantity")
        ),
    }


def repair_sales(df: DataFrame, rules: CleaningRules, trace: bool = False) -> DataFrame:
    """Apply all repair rules to parsed sales, leaving amounts unrounded at six decimal places.

    With ``trace``, add a ``<name>_rule`` column for the item and each amount that records which
    rule filled it: 0 if the value was already present, null if it is still missing.
    """
    df = df.withColumns(
        {name: col(name).cast(_WORKING_TYPE) for name in AMOUNT_COLUMNS}
    )
    if trace:
        df = df.withColumns(
            {f"{name}_rule": _rule_no_if_not_null(name, 0) for name in ORDER_COLUMNS}
        )
    for rule_no, step in build_repair_steps(rules).items():
        df = step.apply(df)
        if trace:
            df = df.withColumns(
                {
                    f"{c}_rule": coalesce(f"{c}_rule", _rule_no_if_not_null(c, rule_no))
                    for c in step.fills
                }
            )
    return df


def _rule_no_if_not_null(column: str, rule_no: int) -> Column:
    return when(isnotnull(column), rule_no)


def _fill_amount(df: DataFrame, column: str, value: Column) -> DataFrame:
    return fill_nulls(df, column, value.try_cast(_WORKING_TYPE))


def _map_lookup(mapping: Mapping, map_type: MapType, key: Column) -> Column:
    literals = (lit(part) for entry in mapping.items() for part in entry)
    return try_element_at(create_map(*literals).cast(map_type), key)
