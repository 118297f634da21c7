"""Estimate a contingency table from rows with partially missing labels.

A *cell* is a fully observed combination of labels. Each row distributes a weight of one across the
cells that match its known labels, in proportion to their current estimates. Iterating this update
is the EM algorithm (Dempster, Laird and Rubin, 1977), and its fixed point is the maximum-likelihood
table if labels are missing at random.

The input is scanned once. Later steps use only the row count of each distinct label *pattern* and
the *links* between patterns and their matching cells.
"""

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from salesprep.operators.joins import Lookup
from salesprep.shipping import distribute_library
from salesprep.sources.scratch import materialize, materialize_with_totals

# Convergence tolerances: iteration stops once no estimate's relative change exceeds them.
_BLOCK_TOLERANCE = 1e-13
_OVERALL_TOLERANCE = 1e-9
_MAX_ITERATIONS = 100_000


def allocate_rows(df: DataFrame, patterns_per_block: int = 100_000) -> DataFrame:
    """Return one row per cell with its ``observed`` and ``estimated`` row counts.

    Every column of ``df`` is a label, with null meaning unknown. Rows that match no cell are
    excluded. Put the highest-cardinality label first, since blocks are range-partitioned on it.
    """
    labels = df.columns
    patterns = Lookup.measure(
        df.groupBy(*labels)
        .agg(count("*").alias("rows"))
        .withColumn("pattern", monotonically_increasing_id())
    )
    cells = patterns.rows.dropna().withColumnsRenamed(
        {"pattern": "cell", "rows": "observed"}
    )
    pattern_lookup = patterns.narrow(
        lambda table: table.select(struct(*labels).alias("_view"), "pattern", "rows")
    )

    # Materialize to pin the partition ranges, so that all links of a cell land in the same block.
    num_blocks = max(1, math.ceil(patterns.row_count / patterns_per_block))
    partitioned = cells.repartitionByRange(num_blocks, *labels)
    cell_blocks = materialize(partitioned.withColumn("block", spark_partition_id()))
    exploded = cell_blocks.select(
        "cell", "block", explode(_matching_patterns(labels)).alias("view")
    )
    links = pattern_lookup.join(exploded, {"_view": col("view")}, "inner").drop("view")
    estimates = _solve_blocks(links)
    return cells.join(estimates, "cell").select(*labels, "observed", "estimated")


def _matching_patterns(labels: list[str]) -> Column:
    """Build all patterns matching a cell by nulling each subset of its labels, including none."""
    choices = [(col(name), lit(None).alias(name)) for name in labels]
    return array(*(struct(*pattern) for pattern in product(*choices)))


def _solve_blocks(links: DataFrame) -> DataFrame:
    """Split pattern counts across blocks by estimate and solve each block, until convergence.

    The rows shared between blocks are mostly those missing the first label. Each iteration scales
    the error by roughly their fraction of all rows, so few iterations are needed.
    """

    def solve_block(block: pa.Table) -> pa.Table:
        columns = (block[name].to_numpy() for name in ("cell", "pattern", "share"))
        return block.append_column("estimated", [_solve_fixed_point(*columns)])

    estimated = col("estimated")
    distribute_library(links.sparkSession)
    state = materialize(links.withColumn("estimated", lit(1.0)))
    for _ in range(_MAX_ITERATIONS):
        pattern_totals = Lookup.measure(
            state.groupBy(col("pattern").alias("_pattern")).agg(
                F.sum(estimated).alias("mass")
            )
        )
        allocated = pattern_totals.join(state, {"_pattern": col("pattern")}).select(
            *links.columns,
            estimated.alias("previous"),
            (col("rows") * estimated / col("mass")).alias("share"),
        )
        schema = allocated.withColumn("estimated", col("share")).schema
        state, metrics = materialize_with_totals(
            allocated.groupBy("block").applyInArrow(solve_block, schema),
            change=F.max(F.abs(estimated / col("previous") - 1)),
        )
        if (metrics["change"] or 0) <= _OVERALL_TOLERANCE:
            return state.filter(col("cell") == col("pattern")).select("cell", estimated)
    raise RuntimeError(f"the blocks did not settle in {_MAX_ITERATIONS} passes")


def _solve_fixed_point(
    cell_ids: np.ndarray, pattern_ids: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Return one block's EM fixed point, per link. A pattern's shares sum to its row count.

    Plain EM converges slowly when nearly all rows are incomplete, so steps are extrapolated
    whenever that improves the likelihood (Varadhan and Roland, "SQUAREM", 2008).
    """
    cell_idx, pattern_idx = (
        np.unique(ids, return_inverse=True)[1] for ids in (cell_ids, pattern_ids)
    )
    counts = np.bincount(pattern_idx, shares)

    def sum_by_pattern(estimates: np.ndarray) -> np.ndarray:
        return np.bincount(pattern_idx, estimates[cell_idx])

    def em_step(estimates: np.ndarray) -> np.ndarray:
        return estimates * np.bincount(
            cell_idx, (counts / sum_by_pattern(estimates))[pattern_idx]
        )

    def improves_likelihood(new: np.ndarray, old: np.ndarray) -> bool:
        return counts @ np.log1p(
            sum_by_pattern(new - old) / sum_by_pattern(old)
        ) >= np.sum(new - old)

    current = np.bincount(cell_idx, shares).astype(float)
    for _ in range(_MAX_ITERATIONS):
        updated = em_step(current)
        if np.allclose(updated, current, rtol=_BLOCK_TOLERANCE, atol=0):
            return updated[cell_idx]
        best = em_step(updated)
        delta = updated - current
        curvature = best - 2 * updated + current
        step_size = np.sqrt(
            np.sum(delta**2 / current) / (np.sum(curvature**2 / current) or np.inf)
        )
        while step_size > 1:
            proposal = current + 2 * step_size * delta + step_size**2 * curvature
            if np.all(proposal > 0) and improves_likelihood(
                refined := em_step(proposal), old=best
            ):
                best = refined
                break
            step_size /= 2
        current = best
    raise RuntimeError(f"the estimates did not settle in {_MAX_ITERATIONS} iterations")
