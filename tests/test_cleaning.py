"""Sales cleaning tests. The dirty rows in this module are synthetic."""

from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, array_join, col
from pyspark.sql.types import FloatType, LongType

from salesprep.errors import DataQualityError
from salesprep.operators.casting import cast_schema
from salesprep.operators.cleaning import clean_sales
from salesprep.operators.repair_review import backtest_repairs, count_repairs
from salesprep.plans import cleaning
from salesprep.rules import CleaningRules
from salesprep.schema import MENU_SCHEMA, ORDER_COLUMNS, RAW_SCHEMA, SALES_SCHEMA
from salesprep.sources.inline import inline_table
from tests.support import to_multiset, raw_sale, rows, sale

# Case name -> (raw input, expected output), each formatted as "item|quantity|price|total".
REPAIR_CASES = {
    "untouched": ("Coffee|2|2|4", "Coffee|2|2.00|4.00"),
    "trimmed first": (" Tea | 3 |1.5| ERROR ", "Tea|3|1.50|4.50"),
    "price from item": ("SALAD|2||10", "SALAD|2|5.00|10.00"),
    "item from price": ("UNKNOWN|4|1|4", "Cookie|4|1.00|4.00"),
    "shared price": ("ERROR|2|3|6", "Unknown|2|3.00|6.00"),
    "quantity": ("Juice|unknown|3|9", "Juice|3|3.00|9.00"),
    "price": ("Sandwich|2|ERROR|8", "Sandwich|2|4.00|8.00"),
    "price, then item": ("|3||4.5", "Tea|3|1.50|4.50"),
    "fallback price": ("Cake|||12", "Cake|4|3.00|12.00"),
    "no fallback": ("Juice|||6", "Juice|||6.00"),
    "fallback needs total": ("Smoothie|2||", "Smoothie|2||"),
    "price, then total": ("Cookie|5||", "Cookie|5|1.00|5.00"),
    "only a total": ("|||20", "Unknown|||20.00"),
    "nothing": ("|||", "Unknown|||"),
    "default item": ("|1|7|7", "Salad|1|7.00|7.00"),
    "zero quantity": ("Cake|0||3", "Cake|0||3.00"),
    "zero price stays": ("Cake||0|3", "Cake||0.00|3.00"),
    "half rounds up": ("Coffee||2|5", "Coffee|3|2.00|5.00"),
    "refund rounds down": ("Coffee||2|-5", "Coffee|-3|2.00|-5.00"),
    "rounded last": ("Tea|2.5||", "Tea|3|1.50|3.75"),
    "nearly shared": ("|400||1200.01", "Salad|400|3.00|1200.01"),
    "overflow": ("Tea|99999999|2|", "Tea|99999999|2.00|"),
    "junk": ("Tea|two|$4|3", "Tea|2|1.50|3.00"),
}

AMOUNTS = (
    st.none() | st.integers(-1, 5) | st.decimals(-99_999_999, 99_999_999, places=2)
)
ORDERS = st.tuples(
    st.sampled_from([None, "Tea", "cake", "Pie"]),
    st.none() | st.integers(-9, 9),
    AMOUNTS,
    AMOUNTS,
)


@pytest.fixture
def dirty(spark):
    data = [
        raw_sale(case, **dict(zip(ORDER_COLUMNS, raw_values.split("|"))))
        for case, (raw_values, _) in REPAIR_CASES.items()
    ]
    return inline_table(spark, data, RAW_SCHEMA)


@pytest.fixture
def menu(spark):
    return inline_table(
        spark, [("Coffee", Decimal(2), None), ("Pie", None, None)], MENU_SCHEMA
    )


def test_applies_each_repair_rule(store, dirty):
    cleaned_df = cleaning.write_cleaned(store, dirty)

    order_text = array_join(
        array(*(col(c).cast("string") for c in ORDER_COLUMNS)), "|", ""
    )
    expected = {case: result for case, (_, result) in REPAIR_CASES.items()}
    assert dict(rows(cleaned_df.select("transaction_id", order_text))) == expected
    assert cleaned_df.schema == SALES_SCHEMA


@given(st.lists(ORDERS, min_size=100))
def test_repair_preserves_all_rows_and_non_null_values(spark, orders):
    def to_raw_sale(index, order):
        raw_values = ("ERROR" if value is None else str(value) for value in order)
        return raw_sale(str(index), **dict(zip(ORDER_COLUMNS, raw_values)))

    raw_df = inline_table(
        spark, [to_raw_sale(*entry) for entry in enumerate(orders)], RAW_SCHEMA
    )

    cleaned_rows = sorted(
        rows(clean_sales(raw_df.repartition(3))), key=lambda row: int(row[0])
    )

    for order, row in zip(orders, cleaned_rows, strict=True):
        assert all(before in (None, after) for before, after in zip(order, row[1:]))


def test_cleaning_rules_are_configurable(spark):
    rules = CleaningRules(
        ("n/a", "-1"), ("d.M.yyyy",), price_lookup={"Pie": Decimal(2)}
    )
    data = [
        raw_sale("a", item="N/A", quantity="-1", transaction_date="8.9.2023"),
        raw_sale("b", item="n/a", price_per_unit="7", location="ERROR"),
    ]
    raw_df = inline_table(spark, data, RAW_SCHEMA)

    assert rows(clean_sales(raw_df, rules)) == [
        sale("a", item="Pie"),
        sale(
            "b",
            item="Unknown",
            price_per_unit=7,
            location="ERROR",
            transaction_date=None,
        ),
    ]


def test_arithmetic_repairs_apply_without_product_rules(spark):
    raw_df = inline_table(spark, [raw_sale("a", item="", total_spent="")], RAW_SCHEMA)
    assert rows(clean_sales(raw_df, CleaningRules())) == [sale("a", item="Unknown")]


def test_rejects_ambiguous_price_lookup():
    with pytest.raises(ValueError, match="one item only"):
        CleaningRules(price_lookup={"Cake": Decimal(3), "Juice": Decimal("3.0")})


def test_rules_can_be_read_from_json():
    rules = CleaningRules.from_json(
        '{"price_lookup": {"Pie": 1.10}, "shared_prices": [3]}'
    )
    assert rules == CleaningRules(
        price_lookup={"Pie": Decimal("1.1")}, shared_prices=(Decimal(3),)
    )
    with pytest.raises(ValueError, match="unknown rules: .'marker'"):
        CleaningRules.from_json('{"marker": []}')
    for markers in ('"n/a"', "[-1]"):
        with pytest.raises(ValueError, match="not a list of texts"):
            CleaningRules.from_json(f'{{"markers": {markers}}}')


def test_backtest_distinguishes_correct_incorrect_and_missing_repairs(spark):
    data = [
        *[raw_sale("a", item="COFFEE")] * 2,
        raw_sale("b", item="Pie", price_per_unit="7", total_spent="14"),
        raw_sale("c", item="Cake", price_per_unit="3", total_spent="5"),
        raw_sale("incomplete", quantity="two"),
    ]

    result = rows(backtest_repairs(inline_table(spark, data, RAW_SCHEMA)))

    assert to_multiset(
        row[1:] for row in result if row[0] in ("item", "total_spent")
    ) == to_multiset(
        [
            ("item", 1, 2, 2),
            ("item", 5, 1, 0),
            ("item", None, 1, 0),
            ("total_spent", 2, 4, 3),
        ]
    )


def test_audit_trail_matches_dry_run_and_cleaned_rows(store, dirty):
    audit_df = cleaning.write_cleaned_with_trail(store, dirty)

    dry_run_df = count_repairs(dirty).select("rule_no", "cells_filled")
    assert to_multiset(audit_df.groupBy("rule_no").count()) == to_multiset(dry_run_df)
    assert ("trimmed first", "total_spent", " ERROR ", "4.50", 2) in to_multiset(
        audit_df
    )
    assert ("overflow", "total_spent", "", None, 2) in to_multiset(audit_df)
    assert to_multiset(store.read(cleaning.CLEANED_SALES)) == to_multiset(
        clean_sales(dirty)
    )


def test_rows_with_cast_failures_are_saved_with_raw_values(spark, store):
    invalid_row = raw_sale(
        " b ", quantity="two ", location="ERROR", transaction_date="2/30/2023"
    )
    raw_df = inline_table(spark, [raw_sale("a"), invalid_row], RAW_SCHEMA)

    typed_df = cleaning.write_typed(store, raw_df)

    failed_columns = "quantity,transaction_date"
    nulled_row = sale("b", quantity=None, location=None, transaction_date=None)
    assert to_multiset(typed_df) == to_multiset(
        [(*sale("a"), ""), (*nulled_row, failed_columns)]
    )
    assert rows(store.read(cleaning.UNCONVERTED_ROWS)) == [
        (*invalid_row, failed_columns)
    ]


def test_strict_mode_writes_nothing_on_cast_failure(spark, store):
    raw_df = inline_table(
        spark, [raw_sale("a"), raw_sale("b", item="x" * 21)], RAW_SCHEMA
    )

    with pytest.raises(DataQualityError, match="'item': 1"):
        cleaning.write_typed(store, raw_df, strict=True)

    assert not Path(store.root).exists()
    assert cleaning.write_typed(store, raw_df.limit(1), strict=True).count() == 1


def test_cast_schema_supports_arbitrary_tables(spark):
    df = inline_table(
        spark, [("9000000000.5", "1.25"), ("9" * 19, "1e3")], "a string, b string"
    )
    typed_df = cast_schema(df, {"a": LongType(), "b": FloatType()})
    assert rows(typed_df) == [(9000000001, 1.25, ""), (None, None, "a,b")]


def test_label_corrections_are_stored_with_row_counts(spark, store, menu):
    data = [
        raw_sale("a", item="Cofee"),
        raw_sale("b", item="Cofee", location="Instore"),
    ]

    corrected_df = cleaning.correct_labels(
        store, inline_table(spark, data, RAW_SCHEMA), menu
    )

    assert to_multiset(corrected_df) == to_multiset([raw_sale("a"), raw_sale("b")])
    assert to_multiset(store.read(cleaning.LABEL_CORRECTIONS)) == to_multiset(
        [("item", "Cofee", "Coffee", 2), ("location", "Instore", "In-store", 1)]
    )


def test_deep_clean_reconciles_row_counts(spark, store, menu):
    data = [
        raw_sale("a"),
        raw_sale("a", item="COFEE", transaction_date="2023-09-08"),
        raw_sale(" a", payment_method="cash\t", total_spent=""),
        raw_sale("b", item="pie", quantity="", price_per_unit=""),
        raw_sale("c", item="", price_per_unit="", total_spent=""),
        raw_sale(None),
    ]

    cleaned_df = cleaning.deep_clean(store, inline_table(spark, data, RAW_SCHEMA), menu)

    assert to_multiset(cleaned_df) == to_multiset(
        [(*sale("a"), 0), (*sale("b", item="Pie"), 2)]
    )
    dropped_df = store.read(cleaning.DROPPED_ROWS).select(
        "transaction_id", "reason", "copies"
    )
    assert to_multiset(dropped_df) == to_multiset(
        [
            ("a", "repeated row", 2),
            ("c", "neither item nor total is known", 1),
            (None, "transaction_id is missing", 1),
        ]
    )
    assert store.snapshot().records["deep_clean"] == {
        "cleaned_rows": 6,
        "different_rows": 4,
        "kept_rows": 2,
        "filled_rows": 1,
    }
