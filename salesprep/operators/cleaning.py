"""Clean raw strings into typed sales records, in stages that can also be used independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salesprep.functions.dates import parse_date
from salesprep.functions.numbers import round_to, to_number
from salesprep.operators.columns import (
    fill_unknown_labels,
    nullify_markers,
    trim_columns,
)
from salesprep.operators.repair import repair_sales
from salesprep.rules import CAFE_RULES, CleaningRules
from salesprep.schema import (
    AMOUNT_COLUMNS,
    KEY,
    LABEL_COLUMNS,
    SALE_COLUMNS,
    SALE_TYPES,
    VALUE_COLUMNS,
)


def normalize_sales(raw: DataFrame, rules: CleaningRules = CAFE_RULES) -> DataFrame:
    """Trim the sale columns that are present, and nullify missing-value markers except in the ID."""
    trimmed = trim_columns(raw, _existing_columns(raw, SALE_COLUMNS))
    return nullify_markers(
        trimmed, _existing_columns(raw, VALUE_COLUMNS), rules.markers
    )


def normalize_labels(raw: DataFrame, rules: CleaningRules = CAFE_RULES) -> DataFrame:
    """Normalize only the item, payment method and location columns."""
    label_columns = _existing_columns(raw, LABEL_COLUMNS)
    return nullify_markers(
        trim_columns(raw, label_columns), label_columns, rules.markers
    )


def parse_sales(raw: DataFrame, rules: CleaningRules = CAFE_RULES) -> DataFrame:
    """Normalize raw sales, then parse the transaction date and the ``decimal(10,2)`` amounts.

    Unparseable values become null. Nothing is imputed at this stage.
    """
    parsed = {
        name: to_number(col(name)) for name in _existing_columns(raw, AMOUNT_COLUMNS)
    }
    if "transaction_date" in raw.columns:
        parsed["transaction_date"] = parse_date(
            col("transaction_date"), *rules.date_formats
        )
    # Markers without digits parse to null anyway. Only ones like -1 could parse as an amount or date.
    digit_markers = [
        marker for marker in rules.markers if any(map(str.isdigit, marker))
    ]
    trimmed = trim_columns(
        normalize_labels(raw, rules), _existing_columns(raw, [KEY, *parsed])
    )
    return (
        nullify_markers(trimmed, parsed, digit_markers) if digit_markers else trimmed
    ).withColumns(parsed)


def finalize_sales(repaired: DataFrame) -> DataFrame:
    """Round the amounts to their column types and fill any remaining missing labels as unknown."""
    rounded = {name: round_to(col(name), SALE_TYPES[name]) for name in AMOUNT_COLUMNS}
    return fill_unknown_labels(repaired.withColumns(rounded), LABEL_COLUMNS)


def clean_sales(raw: DataFrame, rules: CleaningRules = CAFE_RULES) -> DataFrame:
    """Parse, repair and cast raw sales. No rows are dropped, and other columns pass through."""
    return finalize_sales(repair_sales(parse_sales(raw, rules), rules))


def _existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name in columns]
