"""Reshape per-column values and metrics into long format in a single table scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    count,
    explode,
    get,
    inline,
    lit,
    posexplode,
    struct,
)


def aggregate_to_rows(
    df: DataFrame, key_col: str, aggs_by_key: Mapping[object, Mapping[str, Column]]
) -> DataFrame:
    """Return one row per entry of ``aggs_by_key``: its key in ``key_col``, then its aggregates.

    The aggregates run over the whole table, and every row is returned even if the table is empty.
    """
    structs = (
        struct(
            lit(key).alias(key_col), *(expr.alias(name) for name, expr in aggs.items())
        )
        for key, aggs in aggs_by_key.items()
    )
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def cells(df: DataFrame, columns: Sequence[str], *id_cols: Column | str) -> DataFrame:
    """Unpivot columns of the same type into rows of zero-based ``column_no`` and ``value``."""
    return df.select(*id_cols, posexplode(array(*columns)).alias("column_no", "value"))


def column_name(columns: Sequence[str], index_col: str = "column_no") -> Column:
    """Map a column index from :func:`cells` back to its column name."""
    return get(lit(list(columns)), index_col)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each value, including null, as ``column_name, value, row_count``."""
    counts = (
        cells(df, columns)
        .groupBy("column_no", "value")
        .agg(count("*").alias("row_count"))
    )
    return counts.select(
        column_name(columns).alias("column_name"), "value", "row_count"
    )


def with_overall_group(partial_agg: DataFrame, group_col: str) -> DataFrame:
    """Add every row of a partial aggregate to the null group, which represents the whole table."""
    return partial_agg.withColumn(
        group_col, explode(array_distinct(array(group_col, lit(None))))
    )
