"""Assign consecutive row numbers, globally or per group, without a single-task bottleneck.

``row_number()`` processes each window partition in one task. These operators produce the same
numbers but stay parallel when one partition holds most of the table.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from salesprep.operators.skew import split_hot_keys
from salesprep.session import shuffle_partitions
from salesprep.sources.inline import inline_table
from salesprep.sources.scratch import checkpoint

# Low bits that monotonically_increasing_id() uses for the row number, below the partition ID.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort the table and prepend a column of 1-based row numbers.

    Each range partition is numbered locally, then offset by the row count of the preceding
    partitions. Tied rows get consecutive numbers in arbitrary order.
    """
    # The source partition ID breaks ties, so equal rows can span multiple range partitions.
    # Set the partition count explicitly, or Spark would coalesce them as equal rows compress well.
    # Checkpoint to fix the range boundaries, which Spark would otherwise resample for each action.
    sorted_df = checkpoint(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(shuffle_partitions(df.sparkSession), *order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(*df.columns, monotonically_increasing_id().alias("_slot"))
    ).withColumn("_range", shiftright("_slot", _ROW_BITS))

    # Collects only one row per shuffle partition, regardless of table size.
    sizes = dict(sorted(sorted_df.groupBy("_range").count().collect()))
    start_positions = accumulate(sizes.values(), initial=1)
    offsets = [
        (part, start - (part << _ROW_BITS))
        for part, start in zip(sizes, start_positions)
    ]
    offsets_df = inline_table(df.sparkSession, offsets, "_range long, _shift long")
    row_num = (col("_slot") + col("_shift")).alias(output_col)
    return sorted_df.join(broadcast(offsets_df), "_range").select(row_num, *df.columns)


def number_in_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. Null keys are treated as equal."""
    regular_df, hot_df = split_hot_keys(df, group_by)
    window = group_window(group_by).orderBy(*order_by)
    # The window's own shuffle would include an incompressible hash in every row. Repartitioning
    # first replaces that shuffle, so the hash only becomes a column afterwards.
    # Set the partition count explicitly, or Spark would coalesce by byte size into larger sorts.
    partitioned = regular_df.repartition(
        shuffle_partitions(df.sparkSession), xxhash64(*group_by)
    )
    numbered = partitioned.withColumn(
        output_col, row_number().over(window).cast("long")
    )
    if hot_df is None:
        return numbered

    group = struct(*group_by)
    hot_ranked = number_rows(
        hot_df, [xxhash64(*group_by), *group_by, *order_by], "_position"
    )
    starts = hot_ranked.groupBy(group.alias("_group")).agg(
        F.min("_position").alias("_start")
    )
    row_num = (col("_position") - col("_start") + 1).alias(output_col)
    return numbered.unionByName(
        hot_ranked.join(broadcast(starts), group == col("_group")).select(
            *df.columns, row_num
        )
    )


def group_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys``, with a leading hash for faster sorting.

    Spark's sort compares an 8-byte prefix before comparing full rows. IDs and labels usually share
    that prefix, whereas a hash of the keys distinguishes nearly all groups.
    """
    return Window.partitionBy(xxhash64(*keys), *keys)
