"""Column-level transformations. Each is a projection, so no rows are shuffled, added or dropped."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, nullif, trim, when

from salesprep.functions.dates import placeholder_date
from salesprep.functions.text import null_if_marker
from salesprep.rules import MISSING_VALUE_MARKERS, UNKNOWN


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing spaces, preserving tabs, non-breaking spaces and inner spaces."""
    return df.withColumns({name: trim(name) for name in columns})


def lower_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Lowercase string columns for case-insensitive grouping and joins."""
    return df.withColumns({name: lower(name) for name in columns})


def nullify_markers(
    df: DataFrame,
    columns: Iterable[str],
    markers: Sequence[str] = MISSING_VALUE_MARKERS,
) -> DataFrame:
    """Replace missing-value markers with null, ignoring case."""
    return df.withColumns(
        {name: null_if_marker(col(name), markers) for name in columns}
    )


def preview_cleaning(
    df: DataFrame,
    columns: Sequence[str],
    markers: Sequence[str] = MISSING_VALUE_MARKERS,
) -> DataFrame:
    """Preview :func:`nullify_markers` by adding a ``new_<name>`` column after each given column."""
    projection: list[Column | str] = []
    for name in df.columns:
        projection.append(name)
        if name in columns:
            projection.append(null_if_marker(col(name), markers).alias(f"new_{name}"))
    return df.select(*projection)


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Overwrite columns with literals or expressions in the rows where the condition is true."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def fill_nulls(df: DataFrame, column: str, value: Column) -> DataFrame:
    """Fill nulls in a column with ``value``, leaving non-null values unchanged."""
    return df.withColumn(column, coalesce(column, value))


def fill_unknown_labels(
    df: DataFrame, columns: Sequence[str], label: str = UNKNOWN
) -> DataFrame:
    """Replace nulls in string columns with a label."""
    return df.fillna(label, list(columns))


def fill_placeholder_date(df: DataFrame, column: str) -> DataFrame:
    """Replace null dates with the placeholder date."""
    return fill_nulls(df, column, placeholder_date())


def placeholder_to_null(df: DataFrame, placeholders: Mapping[str, object]) -> DataFrame:
    """Replace each column's placeholder (a literal or an expression) with null."""
    return df.withColumns(
        {name: nullif(col(name), lit(value)) for name, value in placeholders.items()}
    )
