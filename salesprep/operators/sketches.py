"""Distinct counts and frequent values using fixed-size sketches to avoid shuffling every value."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from salesprep.functions.dates import year_month
from salesprep.operators.numbering import group_window
from salesprep.operators.reshape import cells, column_name

# HyperLogLog with 2^14 registers: about 8 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Number of hash buckets per potentially frequent value.
_BUCKETS_PER_VALUE = 12


def build_daily_sketches(df: DataFrame, date_col: str, key_col: str) -> DataFrame:
    """Build one mergeable HyperLogLog ``sketch`` of distinct keys per ``day``."""
    sketch = hll_sketch_agg(key_col, _HLL_LG_CONFIG_K)
    return df.groupBy(col(date_col).alias("day")).agg(sketch.alias("sketch"))


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct key count per day, per month and across ``all`` days."""
    day = col("day")
    period = explode(array(day.cast("string"), year_month(day)))
    period_estimates = (
        sketches.withColumn("period", period)
        .groupBy("period")
        .agg(_merged_hll_estimate())
    )
    return period_estimates.union(sketches.select(lit("all"), _merged_hll_estimate()))


def estimate_distinct_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the distinct key count over an inclusive date range."""
    return sketches.filter(col("day").between(start_date, end_date)).agg(
        _merged_hll_estimate()
    )


def _merged_hll_estimate() -> Column:
    # The estimate of an unmerged sketch depends on key insertion order. Union the sketch with
    # itself so that the estimate depends only on the set of keys.
    merged = hll_union_agg("sketch")
    return hll_sketch_estimate(hll_union(merged, merged)).alias("estimate")


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return non-null values that make up at least ``min_share`` of a column, with row counts.

    The first scan counts cells in a fixed number of hash buckets. A frequent value must be in a
    bucket that meets the threshold, and a column has at most ``1 / min_share`` such buckets. The
    second scan counts only their values, so a column of unique IDs is never shuffled and no
    frequent value is missed.
    """
    num_buckets = round(_BUCKETS_PER_VALUE / min_share)
    bucket = col("column_no") * num_buckets + pmod(xxhash64("value"), lit(num_buckets))
    hashed = cells(df, columns).withColumn("bucket", bucket)
    candidate_buckets = (
        hashed.groupBy("column_no", "bucket")
        .count()
        .withColumn(
            "min_rows", F.sum("count").over(group_window(["column_no"])) * min_share
        )
        .filter(col("count") >= col("min_rows"))
        .select("bucket", "min_rows")
    )
    return (
        hashed.filter(isnotnull("value"))
        .join(broadcast(candidate_buckets), "bucket")
        .groupBy("column_no", "value")
        .agg(count("*").alias("row_count"), F.max("min_rows").alias("min_rows"))
        .filter(col("row_count") >= col("min_rows"))
        .select(column_name(columns).alias("column_name"), "value", "row_count")
    )
