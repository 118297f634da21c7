"""Limit task size: detect hot keys, such as a stuck POS terminal's ID, and size partitions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, xxhash64

from salesprep.session import HOT_KEY_ROWS, TASK_ROWS, shuffle_partitions

# Expected number of sampled rows for a key with HOT_KEY_ROWS rows.
_SAMPLE_HITS = 100

# Minimum size of a hot key, as a fraction of an average shuffle partition.
_PARTITION_SHARE = 0.25


def split_hot_keys(
    df: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split into non-skewed rows and hot-key rows. The latter is ``None`` if no key is hot.

    Sampling only decides which side a key goes to: together the two sides always contain every
    row, and all rows of a key are on the same side. The non-skewed side is safe to shuffle by key.
    Since a hot key fills at least a quarter of a shuffle partition, there are at most four per
    partition regardless of table size, so one row per hot key is safe to collect or broadcast.
    """
    spark = df.sparkSession
    hot_key_rows = HOT_KEY_ROWS.get(spark)
    fraction = min(1.0, _SAMPLE_HITS / hot_key_rows)
    key_hash = xxhash64(*keys)
    sample_counts = (
        df.sample(fraction=fraction, seed=0).groupBy(key_hash.alias("digest")).count()
    )
    rows_per_partition = sample_counts.agg(
        F.sum("count") / shuffle_partitions(spark)
    ).scalar()
    threshold = greatest(
        lit(hot_key_rows * fraction), rows_per_partition * _PARTITION_SHARE
    )
    hot_keys = sample_counts.filter(col("count") >= threshold).collect()
    if not hot_keys:
        return df, None
    # Unlike a join, a filter is pushed down below cleaning, so each side cleans only its own rows.
    is_hot = key_hash.isin([row.digest for row in hot_keys])
    return df.filter(~is_hot), df.filter(is_hot)


def repartition_by_key(df: DataFrame, key_col: str, row_count: int) -> DataFrame:
    """Repartition up to ``row_count`` rows by key into partitions of about ``TASK_ROWS`` or fewer.

    By default, Spark sizes partitions by compressed bytes and never exceeds the session's shuffle
    partition count. In a hash table or a sort, the same rows need many times that much memory.
    """
    spark = df.sparkSession
    min_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return df.repartition(
        max(min_partitions, math.ceil(row_count / TASK_ROWS.get(spark))), key_col
    )
