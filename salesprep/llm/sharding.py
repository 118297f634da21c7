"""Assign indivisible groups of rows to shards using best-fit decreasing bin packing.

Groups are processed largest first, and each goes to the bin with the tightest fit. The algorithm is
sequential, so it runs in two stages. First, groups are hash-partitioned into tasks of bounded size,
which pack them into *chunks* that are a small fraction of a shard; an oversized group gets its own
chunk. Then the chunks, a few hundred per shard regardless of row count, are packed into shards.
"""

import heapq
import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from salesprep.llm.balanced_tree import BalancedTree
from salesprep.llm.columns import unique_column_name, with_struct_fields
from salesprep.operators.numbering import number_rows
from salesprep.shipping import distribute_library
from salesprep.sources.scratch import materialize, materialize_with_totals

# Smaller chunks pack more tightly. Very high shard counts use larger chunks to limit the total.
_MAX_CHUNKS_PER_SHARD = 512
_MIN_CHUNKS_PER_SHARD = 8
_TARGET_TOTAL_CHUNKS = 500_000


def pack_shards(
    df: DataFrame,
    group_column: str,
    size_column: str,
    order_by: Sequence[str],
    *,
    capacity: int | None = None,
    shard_count: int | None = None,
    rows_per_task: int = 20_000,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, without splitting any group.

    Pass ``capacity`` to get as few shards of that size as the heuristic finds, or ``shard_count``
    to get that many of roughly equal size (fewer only if there are fewer groups). An oversized
    group gets its own shard. Shards and slots are numbered consecutively from 0.

    Null keys form a single group, and null or negative sizes count as 0. Size ties are broken
    deterministically from the group key. Slots follow ``order_by``, and duplicate rows get distinct
    slots. The new columns overwrite any with the same name. Other columns go through two shuffles,
    so drop unneeded wide columns first. Empty input gives empty output.
    """
    if (capacity is None) == (shard_count is None) or (
        capacity or shard_count or 0
    ) < 1:
        raise ValueError("give either a positive capacity or a positive shard_count")
    distribute_library(df.sparkSession)
    size = greatest(col(size_column).cast("long"), lit(0))
    input_df, totals = materialize_with_totals(
        df, rows=count("*"), size=zeroifnull(F.sum(size))
    )

    estimated_shards = shard_count or max(1, math.ceil(totals["size"] / capacity))
    chunks_per_shard = np.clip(
        _TARGET_TOTAL_CHUNKS // estimated_shards,
        _MIN_CHUNKS_PER_SHARD,
        _MAX_CHUNKS_PER_SHARD,
    )
    chunk_capacity = (capacity or totals["size"] // estimated_shards) // int(
        chunks_per_shard
    )
    # Wrap the key in a struct to make the join below null-safe.
    group_key = struct(col(group_column).alias("value"))
    group_to_chunk_df = materialize(
        _pack_in_tasks(
            input_df.groupBy(group_key.alias("item")).agg(F.sum(size).alias("size")),
            max(1, math.ceil(totals["rows"] / rows_per_task)),
            partial(best_fit_decreasing, capacity=chunk_capacity),
        )
    )

    pack_into_shards = (
        partial(best_fit_decreasing, capacity=capacity)
        if capacity
        else partial(pack_evenly, bin_count=shard_count)
    )
    chunk_key = struct(col("bin").alias("value"))
    chunks_df = group_to_chunk_df.groupBy(chunk_key.alias("item")).agg(
        F.sum("size").alias("size")
    )
    chunk_to_shard_df = _pack_in_tasks(chunks_df, 1, pack_into_shards).select(
        col("item.value").alias("bin"), col("bin").cast("int").alias("shard")
    )

    # Materialize the mapping into a plain scan so Spark can split a skewed group in the join.
    group_to_shard_df = materialize(
        group_to_chunk_df.join(chunk_to_shard_df, "bin").select("item", "shard")
    )
    nested_df = input_df.select(group_key, struct(*order_by), struct("*")).toDF(
        "item", "order", "row"
    )
    assigned_df = _with_slots(nested_df.join(group_to_shard_df, "item").drop("item"))
    temp_column = unique_column_name(df, "place")
    output_columns = ("shard", "slot")
    flattened_df = assigned_df.select(
        "row.*", struct(*output_columns).alias(temp_column)
    )
    return with_struct_fields(flattened_df, col(temp_column), output_columns).drop(
        temp_column
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write the output of :func:`pack_shards` to a new directory as Parquet, partitioned by shard.

    Each file is sorted by slot. Shards with more than ``rows_per_file`` rows span multiple files.
    """
    (
        sharded_df.repartition("shard", floor(col("slot") / rows_per_file))
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .option("maxRecordsPerFile", rows_per_file)
        .parquet(path)
    )


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, numbered in creation order. An oversized item gets its own bin."""
    bin_ids = np.empty(len(sizes), np.int64)
    bins_by_free_space = BalancedTree()
    bin_count = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        free_space, bin_id = bins_by_free_space.pop_at_least((size, 0)) or (
            capacity,
            bin_count,
        )
        bin_ids[item], bin_count = bin_id, max(bin_count, bin_id + 1)
        if free_space >= size:
            bins_by_free_space.add((free_space - size, bin_id))
    return bin_ids


def pack_evenly(sizes: np.ndarray, bin_count: int) -> np.ndarray:
    """Run best-fit decreasing at the average bin load, moving overflow to the least-loaded bins."""
    # An item above the average load gets its own bin, which lowers the average for the rest.
    remaining_size = int(sizes.sum())
    remaining_bins = bin_count
    for size in np.sort(sizes)[::-1][: bin_count - 1].tolist():
        if size > remaining_size // remaining_bins:
            remaining_size = remaining_size - size
            remaining_bins = remaining_bins - 1
    bin_ids = best_fit_decreasing(sizes, remaining_size // remaining_bins)

    loads = np.bincount(bin_ids, sizes, bin_count)[:bin_count]
    load_heap = sorted(zip(loads.tolist(), range(bin_count)))
    for item in sorted(
        np.flatnonzero(bin_ids >= bin_count), key=lambda item: -sizes[item]
    ):
        load, bin_ids[item] = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[item], bin_ids[item]))
    return bin_ids


def _pack_in_tasks(
    items_df: DataFrame, task_count: int, pack_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Hash-partition (``item``, ``size``) rows into tasks, pack each, and add a ``bin`` column."""

    def pack_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("hash")
        bin_ids = (
            pack_fn(partition["size"].to_numpy()) * task_count
            + partition["task"].to_numpy()
        )
        return partition.select(["item", "size"]).append_column("bin", [bin_ids])

    return (
        items_df.withColumn("hash", xxhash64("item"))
        .withColumn("task", pmod("hash", lit(task_count)))
        .groupBy("task")
        .applyInArrow(pack_partition, items_df.withColumn("bin", col("size")).schema)
    )


def _with_slots(df: DataFrame) -> DataFrame:
    """Number the rows in each ``shard``, using a range sort so no task must hold a whole shard."""
    numbered_df = number_rows(df, ["shard", "order"], "position")
    shard_offsets_df = materialize(
        numbered_df.groupBy("shard").agg(F.min("position").alias("first"))
    )
    return numbered_df.join(shard_offsets_df, "shard").withColumn(
        "slot", col("position") - col("first")
    )
