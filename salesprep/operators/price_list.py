"""Validate and repair sales against a price list of any size, such as the menu."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    try_divide,
    when,
)

from salesprep.functions.labels import is_known
from salesprep.operators.columns import fill_nulls
from salesprep.operators.filters import any_of, filter_computed
from salesprep.operators.joins import Lookup
from salesprep.schema import MONEY_TYPE


@dataclass(frozen=True)
class PriceList:
    """A lookup of items and prices. Duplicate items or prices are ambiguous and never match."""

    entries: Lookup
    ignore_case: bool

    @classmethod
    def of(cls, prices: DataFrame, ignore_case: bool = False) -> "PriceList":
        """Build a price list from rows with a non-null ``item`` and ``price_per_unit``."""
        return cls(
            Lookup.measure(prices.select("item", "price_per_unit").dropna()),
            ignore_case,
        )

    def match_by_item(self, sales: DataFrame, name: str) -> DataFrame:
        """Join on item and add the entry as an (item, price) struct, or null if unmatched."""
        return self._match(
            sales, lower("item") if self.ignore_case else col("item"), name
        )

    def match_by_price(self, sales: DataFrame, name: str) -> DataFrame:
        """Join on price and add the entry as an (item, price) struct, or null if unmatched."""
        return self._match(sales, col("price_per_unit"), name)

    def fill_price_from_item(self, sales: DataFrame) -> DataFrame:
        """Fill null prices with the item's list price."""
        price = col("_entry.price_per_unit").try_cast(
            sales.schema["price_per_unit"].dataType
        )
        matched = self.match_by_item(sales, "_entry")
        return fill_nulls(matched, "price_per_unit", price).drop("_entry")

    def fill_item_from_price(self, sales: DataFrame) -> DataFrame:
        """Fill null or placeholder items when exactly one item is listed at the sale's price."""
        item = coalesce(when(~is_known(col("item")), col("_entry.item")), "item")
        return (
            self.match_by_price(sales, "_entry").withColumn("item", item).drop("_entry")
        )

    def _match(self, sales: DataFrame, join_key: Column, name: str) -> DataFrame:
        def drop_ambiguous_keys(entries: DataFrame) -> DataFrame:
            return (
                entries.groupBy(join_key.alias("_key"))
                .agg(
                    F.min(struct("item", "price_per_unit")).alias(name),
                    count("*").alias("n"),
                )
                .filter(col("n") == 1)
                .drop("n")
            )

        return self.entries.narrow(drop_ambiguous_keys).join(sales, {"_key": join_key})


def find_fill_candidates(sales: DataFrame, prices: PriceList) -> DataFrame:
    """Return repairable sales with the target column (``fills``) and matching price list entry."""
    matched = prices.match_by_price(
        prices.match_by_item(sales, "_by_item"), "_by_price"
    )
    item_is_null = isnull("item")
    price_is_null = isnull("price_per_unit")
    entry = when(item_is_null, col("_by_price")).when(price_is_null, col("_by_item"))
    return filter_computed(matched, entry.isNotNull()).select(
        *sales.columns,
        when(item_is_null, "item").otherwise("price_per_unit").alias("fills"),
        entry["item"].alias("lookup_item"),
        entry["price_per_unit"].alias("lookup_price"),
    )


def fill_from_price_list(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Fill typed sales from the menu, recording the filled column, if any, in ``filled_column``."""
    price = col("price_per_unit")
    prices = PriceList.of(
        menu.filter(is_known(col("item")) & price.try_cast(MONEY_TYPE).isNotNull())
    )
    missing_col = when(price.isNull(), "price_per_unit").when(
        ~is_known(col("item")), "item"
    )
    return (
        sales.withColumn("filled_column", missing_col)
        .transform(prices.fill_price_from_item)
        .transform(prices.fill_item_from_price)
        .withColumn("filled_column", when(missing_col.isNull(), col("filled_column")))
    )


def check_amounts(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Flag typed sales where total != quantity * price or the price differs from the menu."""
    price = col("price_per_unit")
    menu_price = col("_entry.price_per_unit")
    total_diff = col("total_spent") - col("quantity") * price
    checks = {
        "menu_price": menu_price,
        "total_gap": total_diff,
        "wrong_total": coalesce(total_diff != 0, lit(False)),
        "off_menu_price": coalesce(price != menu_price, lit(False)),
    }
    return (
        PriceList.of(menu)
        .match_by_item(sales, "_entry")
        .withColumns(checks)
        .drop("_entry")
    )


def repair_to_fixed_point(parsed_sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Fill nulls in parsed sales from the menu and total = quantity * price until convergence.

    ``rounds`` counts the passes that change a row, where each pass reads only its input values.
    Two passes are enough, so no loop is needed. Item, quantity and total all depend on the price,
    so the price can only be derived in the first pass. The second pass fills the other three,
    none of which enables further repairs.
    """
    prices = PriceList.of(menu, ignore_case=True)
    quantity = col("quantity")
    price = col("price_per_unit")
    total = col("total_spent")

    def apply_repair_pass(df: DataFrame, values: dict[str, Column]) -> DataFrame:
        fill_values = {
            f"_{name}": when(isnull(name), value) for name, value in values.items()
        }
        updates = {name: coalesce(name, f"_{name}") for name in values}
        updates["rounds"] = col("rounds") + any_of(map(isnotnull, fill_values)).cast(
            "int"
        )
        return (
            df.withColumns(fill_values)
            .withColumns(updates)
            .drop("_entry", *fill_values)
        )

    inferred_price = when(isnotnull("_entry"), col("_entry.price_per_unit")).otherwise(
        try_divide(total, quantity)
    )
    priced_sales = apply_repair_pass(
        prices.match_by_item(parsed_sales.withColumn("rounds", lit(0)), "_entry"),
        {"price_per_unit": inferred_price.try_cast(MONEY_TYPE)},
    )
    return apply_repair_pass(
        prices.match_by_price(priced_sales, "_entry"),
        {
            "item": col("_entry.item"),
            "quantity": try_divide(total, price).try_cast(MONEY_TYPE),
            "total_spent": (quantity * price).try_cast(MONEY_TYPE),
        },
    )
