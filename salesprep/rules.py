"""Declarative business rules for coffee shop sales."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import date
from decimal import Decimal

# Strings that a till emits for a missing value. Cleaning matches them case-insensitively.
MISSING_VALUE_MARKERS = ("", "ERROR", "UNKNOWN")

# Placeholders for missing values in cleaned tables. Legacy loads wrote "Unspecified".
UNKNOWN = "Unknown"
UNSPECIFIED = "Unspecified"
PLACEHOLDER_DATE = date(1900, 1, 1)

# Canonical values for the two label columns that the menu does not cover.
PAYMENT_METHODS = ("Cash", "Credit Card", "Digital Wallet")
LOCATIONS = ("In-store", "Takeaway")

# Date formats used by the tills. The first is the most common.
DATE_FORMATS = {
    "month_first": "M/d/yyyy",
    "iso": "yyyy-MM-dd",
    "dotted": "d.M.yyyy",
    "short_year": "M/d/yy",
}

# Core menu items that share a price and so cannot be inferred from price alone.
ITEMS_BY_SHARED_PRICE = {
    Decimal("3"): ("Cake", "Juice"),
    Decimal("4"): ("Sandwich", "Smoothie"),
}

# Report groupings: items by category, quantities by order size, months by season.
CATEGORIES = {
    "Drinks": ("Tea", "Smoothie", "Juice", "Coffee"),
    "Food": ("Salad", "Sandwich"),
    "Desserts": ("Cake", "Cookie"),
}
ORDER_SIZES = {"Single": (1,), "Small": (2, 3), "Large": (4, 5)}
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for parsing and repairing raw sales. The defaults have no product rules.

    Attributes:
        markers: Strings treated as missing values, matched case-insensitively.
        date_formats: Date patterns to try, in order.
        price_lookup: One-to-one mapping of item to price, used to infer either from the other.
        fallback_prices: Prices used only to derive a missing quantity from a total.
        shared_prices: Prices shared by multiple items, never used to infer an item.
        default_item: The item inferred for a price in neither price_lookup nor shared_prices.
    """

    markers: tuple[str, ...] = MISSING_VALUE_MARKERS
    date_formats: tuple[str, ...] = (DATE_FORMATS["month_first"],)
    price_lookup: Mapping[str, Decimal] = field(default_factory=dict)
    fallback_prices: Mapping[str, Decimal] = field(default_factory=dict)
    shared_prices: tuple[Decimal, ...] = ()
    default_item: str | None = None

    def __post_init__(self) -> None:
        for values in (self.markers, self.date_formats):
            if isinstance(values, str) or not all(
                isinstance(value, str) for value in values
            ):
                raise ValueError(f"not a list of texts: {values!r}")
        prices = [*self.price_lookup.values(), *self.shared_prices]
        if len(set(prices)) < len(prices):
            raise ValueError("each price of price_lookup must belong to one item only")

    @classmethod
    def from_json(cls, json_text: str) -> "CleaningRules":
        """Parse rules from a JSON object whose keys are a subset of the attribute names."""
        config = json.loads(json_text, parse_int=Decimal, parse_float=Decimal)
        if unknown_keys := config.keys() - {
            attribute.name for attribute in fields(cls)
        }:
            raise ValueError(f"unknown rules: {sorted(unknown_keys)}")
        return cls(
            **{key: tuple(v) if isinstance(v, list) else v for key, v in config.items()}
        )


# Cleaning rules that repair coffee shop sales using the core menu prices.
CAFE_RULES = CleaningRules(
    price_lookup={
        "Coffee": Decimal("2"),
        "Cookie": Decimal("1"),
        "Salad": Decimal("5"),
        "Tea": Decimal("1.5"),
    },
    fallback_prices={
        "Cake": Decimal("3"),
        "Sandwich": Decimal("4"),
        "Smoothie": Decimal("4"),
    },
    shared_prices=tuple(ITEMS_BY_SHARED_PRICE),
    default_item="Salad",
)
