"""Ranking, top-k selection and comparisons with global aggregates, mostly for grouped data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, desc, struct


def top_k(
    df: DataFrame, measure: str, k: int, tiebreak_cols: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows by descending measure. Each task keeps only its local top ``k``."""
    return df.orderBy(desc(measure), *tiebreak_cols).limit(k)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], measure: str, k: int, rank_col: str
) -> DataFrame:
    """Return rows with the ``k`` highest measures per group, with the dense rank in ``rank_col``.

    Ties are kept, and nulls rank last. Rows that cannot qualify are pruned before the shuffle.
    """
    rank = dense_rank().over(Window.partitionBy(*group_cols).orderBy(desc(measure)))
    ranked = df.withColumn(rank_col, rank).filter(col(rank_col) <= k)
    return ranked.withColumn(rank_col, col(rank_col).cast("long"))


def top_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], measure: str
) -> DataFrame:
    """Return the rows with the highest measure in each group, including ties."""
    return top_k_per_group(df, group_cols, measure, 1, "_rank").drop("_rank")


def grand_total(grouped: DataFrame, measure: str) -> Column:
    """Return the sum of a measure over all groups as a scalar subquery."""
    return grouped.agg(F.sum(measure).cast(grouped.schema[measure].dataType)).scalar()


def filter_above_average(grouped: DataFrame, measure: str) -> DataFrame:
    """Return the groups whose measure is strictly above the mean of the non-null measures."""
    # Multiply by the count instead of dividing by it to avoid rounding errors.
    totals = struct(F.sum(measure).alias("total"), count(measure).alias("groups"))
    return (
        grouped.withColumn("_all", grouped.agg(totals).scalar())
        .filter(col(measure) * col("_all.groups") > col("_all.total"))
        .drop("_all")
    )
