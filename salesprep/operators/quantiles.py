"""Exact medians and other quantiles of amounts, for groups of any size.

Amounts repeat, so a table is first aggregated to a histogram: one row per group and value, with
its row count as the ``weight``. Spark's built-in percentile functions would instead shuffle all
values of a group, or every task's partial summary of them, to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, struct

from salesprep.operators.reshape import with_overall_group
from salesprep.sources.scratch import checkpoint

# At two decimal places, a band has at most 100,000 values, and 200,000 bands cover all amounts.
_BAND_WIDTH = 1000


def group_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Sequence[int],
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute quantiles per group, plus overall quantiles under a null group. Ignore null values.

    Return one row per group and percentile ``pct``, with the group's ``row_count``. ``low`` is the
    smallest value with at least ``pct`` percent of rows at or below it. ``high`` equals ``low``
    unless the percentile falls exactly between two values. Each combination of the ``within``
    columns is computed separately.
    """
    bin_cols = [group_col, *within, value_col]
    counts = df.dropna(subset=value_col).groupBy(bin_cols).count()
    histogram = (
        with_overall_group(counts, group_col)
        .groupBy(bin_cols)
        .agg(F.sum("count").alias("weight"))
    )
    banded = histogram.select(
        struct(group_col, *within).alias("series"),
        floor(col(value_col) / _BAND_WIDTH).alias("band"),
        col(value_col).alias("value"),
        "weight",
    )
    return _compute_quantiles_from_bands(checkpoint(banded), percentiles)


def _compute_quantiles_from_bands(
    banded: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Locate each percentile's band by cumulative weight, then search only that band's values."""
    weight = col("weight")
    cum_weight = col("reached")
    scaled_rank = col("row_count") * col("pct")
    spans_percentile = (100 * (cum_weight - weight) <= scaled_rank) & (
        100 * cum_weight >= scaled_rank
    )

    series_window = Window.partitionBy("series")
    target_bands = (
        banded.groupBy("series", "band")
        .agg(F.sum(weight).alias("weight"))
        .withColumn("reached", F.sum(weight).over(series_window.orderBy("band")))
        .withColumn("row_count", F.sum(weight).over(series_window))
        .withColumn("pct", explode(lit(list(percentiles))))
        .filter(spans_percentile)
        .select(
            "series", "band", "pct", "row_count", (cum_weight - weight).alias("below")
        )
    )
    band_window = Window.partitionBy("series", "band", "pct").orderBy("value")
    return (
        banded.join(target_bands, ["series", "band"])
        .withColumn("reached", col("below") + F.sum(weight).over(band_window))
        .filter(spans_percentile)
        .groupBy("series", "pct", "row_count")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .select("series.*", "pct", "row_count", "low", "high")
    )
