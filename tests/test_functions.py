import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import call_function, col, lit
from pyspark.sql.types import IntegerType

from salesprep.functions import dates, labels, numbers, text
from salesprep.functions.sql import register_marker_function
from salesprep.session import session_settings
from salesprep.sources.inline import inline_table

DATE_LIKE_STRINGS = st.from_regex(
    r"[01]?[0-3]/[0-3]?[0-9]/[0-2][059]0[04]", fullmatch=True
)


def evaluate(spark, function, values, data_type="string"):
    df = inline_table(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def check(spark, function, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, function, cases, data_type))) == cases


def test_null_markers_match_case_insensitively_without_trimming(spark):
    cases = {
        "": None,
        "ERROR": None,
        "unKnown": None,
        None: None,
        " ERROR": " ERROR",
        "Tea": "Tea",
    }
    check(spark, text.null_if_marker, cases)

    register_marker_function(spark)
    check(spark, lambda value: call_function("clean", value), cases)


def test_sql_marker_function_escapes_special_characters(spark):
    register_marker_function(spark, "clean_notes", ["don't know", "\\N"])
    cases = {"DON'T KNOW": None, "\\N": None, "N": "N", "": ""}
    check(spark, lambda value: call_function("clean_notes", value), cases)


def test_is_missing_trims_only_spaces(spark):
    cases = {" error ": True, "  ": True, None: True, "\t": False, "0": False}
    check(spark, text.is_missing, cases)


def test_text_equals_is_case_insensitive_by_default(spark):
    cases = {"TEA": True, "Te": False, None: None}
    check(spark, lambda value: text.text_equals(value, "Tea"), cases)
    check(
        spark,
        lambda value: text.text_equals(value, "Tea", True),
        {"TEA": False, "Tea": True},
    )


def test_fold_spelling_normalizes_case_and_whitespace_but_keeps_accents(spark):
    check(
        spark,
        text.fold_spelling,
        {"\xa0CRÈME \t Puff\t": "crème puff", "In-Store": "in-store"},
    )


@given(
    st.lists(
        st.from_regex(r"-?[0-9]{1,10}(\.[0459]{1,40})?", fullmatch=True), min_size=40
    )
)
def test_to_number_matches_decimal_half_up_rounding(spark, values):
    with localcontext(prec=80):
        rounded = [
            Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP) for value in values
        ]
    expected = [value if abs(value) < 10**8 else None for value in rounded]
    assert evaluate(spark, numbers.to_number, values) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_numbers_return_null_regardless_of_ansi_mode(spark, ansi):
    invalid = [
        "1e2",
        "+3",
        ".5",
        "5.",
        "４",
        "3\n",
        " 3",
        "1,5",
        "NaN",
        "-",
        "99999999.995",
    ]
    int_cases = {
        Decimal("2.5"): 3,
        Decimal("-2.5"): -3,
        Decimal("2.49"): 2,
        Decimal(2**31): None,
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check(spark, numbers.to_number, dict.fromkeys(invalid))
        check(
            spark,
            lambda value: numbers.round_to(value, IntegerType()),
            int_cases,
            "decimal(20,2)",
        )
        ratio_cases = {0: None, 3: Decimal("0.666667")}
        check(
            spark,
            lambda value: numbers.ratio(lit(Decimal(2)), value),
            ratio_cases,
            "int",
        )


@given(st.lists(DATE_LIKE_STRINGS, min_size=60))
def test_parse_date_accepts_only_valid_calendar_dates(spark, values):
    def parse_expected(value):
        month, day, year = map(int, re.findall("[0-9]+", value))
        try:
            return date(year, month, day)
        except ValueError:
            return None

    parsed = evaluate(spark, lambda value: dates.parse_date(value, "M/d/yyyy"), values)
    assert parsed == [parse_expected(value) for value in values]


def test_parse_date_uses_first_format_matching_entire_string(spark):
    cases = {
        "9/8/2023": date(2023, 9, 8),
        "13/8/2023": date(2023, 8, 13),
        "9/8/99": date(2099, 9, 8),
        "9/8/2023 10:00": None,
        "9/8/202": None,
    }
    check(
        spark,
        lambda value: dates.parse_date(value, "M/d/yyyy", "d/M/yyyy", "M/d/yy"),
        cases,
    )


@pytest.mark.parametrize(
    "pattern", ["yyyyMMdd", "M/d", "M/M/yyyy", "MMM-d-yyyy", "M/d-yyyy"]
)
def test_parse_date_rejects_unsupported_format(spark, pattern):
    with pytest.raises(ValueError, match="unsupported date format"):
        dates.parse_date(col("value"), pattern)


@pytest.mark.parametrize(
    ("function", "names"),
    [
        (dates.month_name, ["January", "December"]),
        (dates.day_name, ["Monday", "Sunday"]),
        (dates.quarter_name, ["Q1", "Q4"]),
        (dates.season_name, ["Winter", "Winter"]),
        (dates.year_month, ["2024-01", "2023-12"]),
    ],
)
def test_period_functions_return_names_and_propagate_nulls(spark, function, names):
    days = [date(2024, 1, 1), date(2023, 12, 31), None]
    assert evaluate(spark, function, days, "date") == [*names, None]


def test_order_sizes_and_categories(spark):
    check(
        spark,
        labels.order_size,
        {0: None, 1: "Single", 3: "Small", 5: "Large", 6: None},
        "int",
    )
    check(
        spark, labels.item_category, {"Tea": "Drinks", "Cake": "Desserts", "tea": None}
    )
    check(
        spark,
        labels.is_known,
        {None: False, "Unspecified": False, "unknown": True, "": True},
    )
