"""Impute numeric values that no repair rule can derive, using the group mean or median.

Nulls are filled with the group statistic, falling back to the overall statistic if the group key
is null or the group has no values. Statistics are exact and rounded once, to the column's type.
``filled_cells`` counts the imputed values in each row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from salesprep.functions.numbers import round_to
from salesprep.operators.joins import Lookup
from salesprep.operators.quantiles import group_quantiles
from salesprep.operators.reshape import cells, with_overall_group


def fill_with_mean(
    df: DataFrame, columns: Sequence[str], by: Column | None = None
) -> DataFrame:
    """Fill nulls in each column with its mean, optionally grouped by ``by``."""
    group = _group_key(by)
    aggs = {f"{name}_sum": F.sum(name) for name in columns}
    aggs |= {f"{name}_count": count(name) for name in columns}
    group_totals = df.groupBy(group.alias("_group")).agg(
        *(v.alias(k) for k, v in aggs.items())
    )
    means = (
        try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
        for name in columns
    )
    statistics = (
        with_overall_group(group_totals, "_group").groupBy("_group").agg(*means)
    )
    return _fill_from_statistics(df, columns, group, statistics)


def fill_with_median(
    df: DataFrame,
    columns: Sequence[str],
    by: Column | None = None,
    learn_from: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls in each column with its median, optionally grouped by ``by``.

    If ``learn_from`` is given, medians are computed from it instead of ``df``.
    """
    group = _group_key(by)
    values = cells(
        df if learn_from is None else learn_from, columns, group.alias("_group")
    )
    median_bounds = group_quantiles(
        values, "_group", "value", [50], within=["column_no"]
    )
    median = col("low") / 2 + col("high") / 2
    medians = (
        F.max(when(col("column_no") == idx, median)).alias(name)
        for idx, name in enumerate(columns)
    )
    return _fill_from_statistics(
        df, columns, group, median_bounds.groupBy("_group").agg(*medians)
    )


def _group_key(by: Column | None) -> Column:
    return lit(None).cast("string") if by is None else by


def _fill_from_statistics(
    df: DataFrame, columns: Sequence[str], group: Column, statistics: DataFrame
) -> DataFrame:
    rounded = (
        round_to(col(name), df.schema[name].dataType).alias(f"_{name}")
        for name in columns
    )
    lookup = Lookup.measure(statistics.select("_group", *rounded))
    overall_stats = lookup.rows.filter(isnull("_group")).select(struct("*")).scalar()

    fill_values = {
        f"_{name}": when(isnull(name), coalesce(f"_{name}", f"_overall._{name}"))
        for name in columns
    }
    updates = {name: coalesce(name, f"_{name}") for name in columns}
    updates["filled_cells"] = sum(
        isnotnull(fill_col).cast("int") for fill_col in fill_values
    )
    return (
        lookup.join(df, {"_group": group})
        .withColumn("_overall", overall_stats)
        .withColumns(fill_values)
        .withColumns(updates)
        .drop("_overall", *fill_values)
    )
