"""Column expressions for parsing dates and deriving calendar attributes."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    month,
    nullif,
    quarter,
    split,
    substring_index,
    weekday,
    when,
)

from salesprep.functions.labels import group_name
from salesprep.rules import PLACEHOLDER_DATE, SEASONS

_MONTH_NAMES = "January February March April May June July August September October November December"
_DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"

# Regex for each date format token. Year 0000 is rejected because the calendar has no year 0.
_PART_DIGITS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def parse_date(text: Column, *formats: str) -> Column:
    """Parse with the first format that fully matches and gives a valid date; null if none does.

    A format joins a year (``yyyy``, or ``yy`` for 2000 to 2099), a month (``M`` or ``MM``) and a
    day (``d`` or ``dd``) with one separator. Unlike ``to_date``, this does not convert via a
    timestamp, so it is independent of the session time zone and time parser policy.
    """
    return coalesce(*(_parse_format(text, date_format) for date_format in formats))


def _parse_format(text: Column, date_format: str) -> Column:
    format_match = re.fullmatch(r"(\w+)(\W)(\w+)\2(\w+)", date_format)
    parts = format_match.group(1, 3, 4) if format_match else ()
    units = [part[0] for part in parts if part in _PART_DIGITS]
    if len(set(units)) != 3:
        raise ValueError(f"unsupported date format: {date_format!r}")

    separator = format_match.group(2)
    fields = (
        substring_index(text, separator, 1),
        substring_index(substring_index(text, separator, 2), separator, -1),
        substring_index(text, separator, -1),
    )
    field_by_unit = dict(zip(units, fields))
    year = (
        concat(lit("20"), field_by_unit["y"]) if "yy" in parts else field_by_unit["y"]
    )
    ymd_text = concat_ws("-", year, field_by_unit["M"], field_by_unit["d"])
    pattern = re.escape(separator).join(_PART_DIGITS[part] for part in parts)
    return when(text.rlike(rf"\A{pattern}\z"), ymd_text.try_cast("date"))


def is_known_date(day: Column) -> Column:
    """Check that a date is neither null nor the placeholder. Never returns null."""
    return day.isNotNull() & (day != placeholder_date())


def nullify_placeholder_date(day: Column) -> Column:
    """Replace the placeholder date with null."""
    return nullif(day, placeholder_date())


def placeholder_date() -> Column:
    """Return the placeholder for missing dates, independent of time zone."""
    return lit(PLACEHOLDER_DATE.isoformat()).cast("date")


def month_name(day: Column) -> Column:
    """Return the full English month name, such as July."""
    return get(split(lit(_MONTH_NAMES), " "), month(day) - 1)


def day_name(day: Column) -> Column:
    """Return the full English weekday name, such as Monday."""
    return get(split(lit(_DAY_NAMES), " "), weekday(day))


def quarter_name(day: Column) -> Column:
    """Return the calendar quarter, Q1 to Q4."""
    return concat(lit("Q"), quarter(day).cast("string"))


def season_name(day: Column) -> Column:
    """Return the meteorological season, where winter is December to February."""
    return group_name(month(day), SEASONS)


def year_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(day.cast("string"), "-", 2)
