"""Cast string columns to their target types, and audit cast failures in advance."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    nvl2,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    VarcharType,
)

from salesprep.functions.dates import parse_date
from salesprep.functions.numbers import round_to, to_number
from salesprep.functions.text import is_missing, concat_matching_names
from salesprep.operators.reshape import aggregate_to_rows
from salesprep.rules import CAFE_RULES, DATE_FORMATS


def cast_text(
    text: Column, dtype: DataType, date_formats: Sequence[str] = CAFE_RULES.date_formats
) -> Column:
    """Cast a string column to ``dtype``, returning null on failure. Strings are never truncated."""
    match dtype:
        case VarcharType():
            return when(length(text) <= dtype.length, text)
        case StringType():
            return text
        case DateType():
            return parse_date(text, *date_formats)
        case DecimalType():
            return to_number(text, dtype)
        case LongType():
            return round_to(to_number(text, DecimalType(21, 2)), dtype)
        case IntegralType():
            return round_to(to_number(text), dtype)
        case FloatType() | DoubleType():
            return to_number(text, DecimalType(38, 18)).cast(dtype)
    raise TypeError(f"cannot read text as {dtype.simpleString()}")


def cast_schema(
    df: DataFrame,
    types: Mapping[str, DataType],
    date_formats: Sequence[str] = CAFE_RULES.date_formats,
) -> DataFrame:
    """Cast string columns, and list in ``failed_columns`` those whose value became null."""
    not_null_flags = {f"_had_{name}": isnotnull(name) for name in types}
    casts = {
        name: cast_text(col(name), dtype, date_formats) for name, dtype in types.items()
    }
    failed = concat_matching_names(
        {name: col(f"_had_{name}") & isnull(name) for name in types}
    )
    return (
        df.withColumns(not_null_flags | casts)
        .withColumn("failed_columns", failed)
        .drop(*not_null_flags)
    )


def audit_types(
    df: DataFrame,
    types: Mapping[str, DataType],
    date_formats: Sequence[str] = CAFE_RULES.date_formats,
) -> DataFrame:
    """Report each column's non-null count, cast failure count and smallest failing value."""
    failures = {
        f"_failed_{name}": when(
            cast_text(col(name), dtype, date_formats).isNull(), col(name)
        )
        for name, dtype in types.items()
    }
    # A minimum over strings cannot use Spark's hash aggregation, so first collapse the many rows
    # without failures into one with a count-only aggregation.
    counts = (
        df.withColumns(failures)
        .groupBy(*failures)
        .agg(*(count(name).alias(name) for name in types))
    )
    aggregates = {
        name: {
            "target_type": lit(dtype.simpleString()),
            "present_cells": zeroifnull(F.sum(name)),
            "failed_cells": zeroifnull(F.sum(nvl2(f"_failed_{name}", name, lit(0)))),
            "first_failure": F.min(f"_failed_{name}"),
        }
        for name, dtype in types.items()
    }
    return aggregate_to_rows(counts, "column_name", aggregates)


def classify_dates(
    df: DataFrame, source: str, target: str, formats: Mapping[str, str] = DATE_FORMATS
) -> DataFrame:
    """Parse the ``source`` column into a ``target`` date column, trying each named format.

    ``date_form`` is the name of the matching format, ``missing`` or ``invalid``.
    """
    text = col(source)
    attempts = {
        f"_as_{name}": parse_date(text, pattern) for name, pattern in formats.items()
    }
    matched_format = coalesce(
        *(when(isnotnull(attempt), name) for attempt, name in zip(attempts, formats)),
        when(is_missing(text), "missing").otherwise("invalid"),
    )
    output_columns = {target: coalesce(*attempts), "date_form": matched_format}
    return df.withColumns(attempts).withColumns(output_columns).drop(*attempts)
