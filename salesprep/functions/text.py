"""Column expressions for raw text."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lower, regexp_replace, trim, when

from salesprep.rules import MISSING_VALUE_MARKERS


def is_marker(text: Column, markers: Iterable[str] = MISSING_VALUE_MARKERS) -> Column:
    """Check if the untrimmed text is a missing-value marker, ignoring case. Null for null input."""
    return lower(text).isin([marker.lower() for marker in markers])


def null_if_marker(
    text: Column, markers: Iterable[str] = MISSING_VALUE_MARKERS
) -> Column:
    """Replace missing-value markers with null, leaving other text unchanged."""
    return when(~is_marker(text, markers), text)


def is_missing(text: Column, markers: Iterable[str] = MISSING_VALUE_MARKERS) -> Column:
    """Check if the trimmed text is null or a missing-value marker. Never returns null."""
    return text.isNull() | is_marker(trim(text), markers)


def text_equals(text: Column, value: str, case_sensitive: bool = False) -> Column:
    """Compare text with a value, by default ignoring case."""
    return text == value if case_sensitive else lower(text) == value.lower()


def fold_spelling(text: Column) -> Column:
    """Normalize case and whitespace so that variants of a label compare equal."""
    return lower(trim(regexp_replace(text, r"[ \t\xA0]+", " ")))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions in input order, or '' if none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
