"""Multi-column predicates and the row filters built from them."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnull, lit, when

from salesprep.functions.dates import is_known_date
from salesprep.functions.labels import is_known
from salesprep.functions.text import is_missing
from salesprep.rules import MISSING_VALUE_MARKERS


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(map(isnull, columns))


def all_null(columns: Iterable[str]) -> Column:
    """Check whether all of the columns are null."""
    return all_of(map(isnull, columns))


def any_missing(
    columns: Iterable[str], markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> Column:
    """Check whether any raw column is null or a missing-value marker, ignoring case and padding."""
    return any_of(is_missing(col(name), markers) for name in columns)


def any_exact_marker(
    columns: Iterable[str], markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> Column:
    """Check whether any column holds a marker exactly as the POS systems emit it. Never null.

    This distinguishes a raw row (``UNKNOWN``) from its cleaned version (``Unknown`` or null).
    """
    return coalesce(any_of(col(name).isin(*markers) for name in columns), lit(False))


def rows_by_value(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Filter rows by a short list of values. For a long list, use ``joins.select_by_keys``."""
    return df.filter(col(column).isin(*values))


def rows_in_range(
    df: DataFrame,
    column: str,
    low: object,
    high: object,
    values: Sequence | None = None,
) -> DataFrame:
    """Return rows within an inclusive range, optionally restricted to a list of values."""
    in_range = df.filter(col(column).between(low, high))
    return in_range if values is None else rows_by_value(in_range, column, values)


def rows_matching_any(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Return rows where at least one column equals its entry in ``values``."""
    return df.filter(any_of(col(name) == value for name, value in values.items()))


def rows_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Return rows where the column, cast to string, matches a LIKE pattern."""
    return df.filter(col(column).cast("string").like(pattern))


def rows_any_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows where any of the columns is null."""
    return df.filter(any_null(columns))


def rows_all_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows where all of the columns are null."""
    return df.filter(all_null(columns))


def dirty_rows(
    df: DataFrame,
    columns: Sequence[str],
    markers: Sequence[str] = MISSING_VALUE_MARKERS,
) -> DataFrame:
    """Return raw rows where any of the columns is null or a missing-value marker."""
    return df.filter(any_missing(columns, markers))


def fillable_rows(df: DataFrame, target: str, inputs: Sequence[str]) -> DataFrame:
    """Return rows where the target is null and all inputs needed to derive it are non-null."""
    return filter_computed(df, isnull(target) & ~any_null(inputs))


def delete_marker_rows(
    df: DataFrame,
    columns: Sequence[str],
    markers: Sequence[str] = MISSING_VALUE_MARKERS,
) -> DataFrame:
    """Drop rows with an exact marker. Nulls, case variants and padded markers do not match."""
    return df.filter(~any_exact_marker(columns, markers))


def exclude_placeholders(
    df: DataFrame, labels: Sequence[str] = (), dates: Sequence[str] = ()
) -> DataFrame:
    """Return rows with known, non-placeholder values in all given label and date columns."""
    label_checks = [is_known(col(name)) for name in labels]
    date_checks = [is_known_date(col(name)) for name in dates]
    return df.filter(all_of(label_checks + date_checks))


def drop_incomplete(
    df: DataFrame,
    labels: Sequence[str] = (),
    values: Sequence[str] = (),
    how: Literal["any", "all"] = "any",
) -> tuple[DataFrame, int]:
    """Drop rows missing any or all given fields. Return the remaining rows and the number dropped.

    Columns in ``labels`` are missing if they fail ``is_known``, and those in ``values`` if null.
    """
    missing = [~is_known(col(name)) for name in labels] + [
        isnull(name) for name in values
    ]
    is_incomplete = {"any": any_of, "all": all_of}[how](missing)
    return df.filter(~is_incomplete), df.filter(is_incomplete).count()


def filter_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed or repaired columns while preventing predicate pushdown.

    Spark pushes a filter below a projection by inlining the expression of each referenced column.
    With chained repair rules, this parses the same string dozens of times per row. A generator
    that yields zero or one rows is equivalent to ``where`` but is not pushed down.
    """
    filter_generator = explode(when(condition, array(lit(True))))
    return df.withColumn("_keep", filter_generator).drop("_keep")
