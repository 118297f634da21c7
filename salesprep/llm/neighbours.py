"""Approximate nearest neighbours along shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001).

Vectors are sorted along each of several curves using range partitioning. A query's candidates are
the rows within a window around its position on each curve. Candidates are scored exactly, block
by block, and the top results from all windows are merged.

The required window size depends on the data: small for clustered vectors, but a large part of the
table for unstructured ones. It is therefore calibrated by running a brute-force search for a sample
of the queries and choosing the smallest window that reaches the target recall.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from salesprep.llm.hilbert import Curves
from salesprep.operators.joins import Lookup
from salesprep.operators.numbering import number_rows
from salesprep.shipping import distribute_library
from salesprep.sources.inline import inline_table
from salesprep.sources.scratch import materialize, materialize_with_totals

_log = logging.getLogger(__name__)

_SCORES_SCHEMA = "query_id long, neighbour_id long, score double"

# Number of queries scored against a block at a time.
_TILE_SIZE = 64


class _Vectors(NamedTuple):
    """Ids and their double-precision vectors, zero-padded to the same length."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dimensions: int) -> "_Vectors":
        lengths = pc.list_value_length(rows["vector"]).to_numpy()
        matrix = np.zeros((len(rows), dimensions))
        has_value = np.arange(dimensions) < lengths[:, None]
        matrix[has_value] = pc.list_flatten(rows["vector"]).to_numpy()
        return cls(rows["id"].to_numpy(), matrix)


def nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    curve_count: int = 8,
    target_recall: float = 0.96,
    window: int | None = None,
    fit_rows: int = 4096,
    calibration_queries: int = 256,
    block_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query by inner product.

    The result has columns ``query_id``, ``rank``, ``neighbour_id`` and ``score``.

    The curves are fitted to at most ``fit_rows`` vectors, and every vector is indexed. Each query
    scans ``window`` rows on either side. By default, the window is calibrated to reach
    ``target_recall`` on a sample of at most ``calibration_queries`` queries. Each task holds
    ``block_rows`` vectors and about as many queries.

    A query never matches the row with its own id, and matches all others if there are fewer than
    ``k``. Ties are broken by the smaller id. Rows are skipped if their id is null, or their vector
    is null, zero or has a null or non-finite component. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the smallest vector. Other columns are ignored, and the result is
    empty if either input is.
    """
    spark = vectors_df.sparkSession
    distribute_library(spark)
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    aggregates = {
        "count": count("*"),
        "length": F.max(size("vector")),
        "square": F.max(squared_norm),
    }
    corpus_df, corpus_stats = materialize_with_totals(
        _select_valid_vectors(vectors_df, id_column, vector_column), **aggregates
    )
    queries_df, query_stats = materialize_with_totals(
        _select_valid_vectors(queries_df, id_column, vector_column), **aggregates
    )
    if not corpus_stats["count"] or not query_stats["count"]:
        return _top_k_per_query(spark.createDataFrame([], _SCORES_SCHEMA), k)
    dimensions = max(corpus_stats["length"], query_stats["length"])

    sample = _sample_vectors(corpus_df, fit_rows, dimensions).matrix
    curves = Curves.fit(sample, math.sqrt(corpus_stats["square"]), curve_count, seed)
    positions_df = _compute_curve_positions(
        corpus_df, queries_df, curves, corpus_stats["count"], dimensions
    )
    if window is None:
        ground_truth_df = _brute_force_search(
            corpus_df, _sample_vectors(queries_df, calibration_queries, dimensions), k
        )
        window = _calibrate_window(positions_df, ground_truth_df, target_recall)
        _log.info(
            "searching %d of %d rows to each side on every curve",
            window,
            corpus_stats["count"],
        )

    search = _WindowSearch(
        k, max(window, k + 1), corpus_stats["count"], block_rows, dimensions
    )
    return _top_k_per_query(search.run(corpus_df, queries_df, positions_df), k)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(col(id_column).cast("long"), vector_column).toDF(
        "id", "vector"
    )
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    valid_df = vectors_df.filter(
        isnotnull("id") & is_finite & exists("vector", lambda x: x != 0)
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _sample_vectors(df: DataFrame, limit: int, dimensions: int) -> _Vectors:
    """Collect up to ``limit`` vectors, sampling ids first to avoid transferring the rest."""
    sampled_ids_df = df.select("id").orderBy(xxhash64("id")).limit(limit)
    return _Vectors.of(
        df.join(broadcast(sampled_ids_df), "id").toArrow().sort_by("id"), dimensions
    )


def _compute_curve_positions(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    curves: Curves,
    row_count: int,
    dimensions: int,
) -> DataFrame:
    """Compute ``place``, the number of preceding corpus rows, per curve for each row and query."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = curves.keys(
                _Vectors.of(batch, dimensions).matrix, np.asarray(batch["is_query"])
            )
            for curve, key in enumerate(keys):
                columns = [
                    batch["id"],
                    batch["is_query"],
                    np.full(len(key), curve),
                    key,
                ]
                yield pa.record_batch(columns, ["id", "is_query", "curve", "key"])

    is_query = col("is_query")
    combined_df = corpus_df.withColumn("is_query", lit(False)).union(
        queries_df.select("*", lit(True))
    )
    keys_df = materialize(
        combined_df.mapInArrow(
            compute_keys, "id long, is_query boolean, curve long, key long"
        )
    )
    # Sort queries first among equal keys so they are next to the smallest ids, which win ties.
    numbered_df = number_rows(
        keys_df, ["curve", "key", ~is_query, "id"], "merged"
    ).drop("key")
    # Number corpus rows and queries separately so that preceding queries can be subtracted.
    renumbered_df = number_rows(numbered_df, ["is_query", "merged"], "apart")
    query_rank = col("apart") - len(curves.projections) * row_count
    preceding_rows = when(is_query, col("merged") - query_rank).otherwise(
        col("apart") - 1
    )
    position = preceding_rows - col("curve") * row_count
    return materialize(
        renumbered_df.select("id", "is_query", "curve", position.alias("place"))
    )


def _brute_force_search(corpus_df: DataFrame, queries: _Vectors, k: int) -> DataFrame:
    """Find the exact neighbours of a small set of queries in one scan of the corpus."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = np.tile([0, len(batch)], (len(queries.ids), 1))
            yield from _top_k_within_bounds(
                _Vectors.of(batch, queries.matrix.shape[1]), queries, bounds, k
            )

    return _top_k_per_query(corpus_df.mapInArrow(scan_partition, _SCORES_SCHEMA), k)


def _calibrate_window(
    positions_df: DataFrame, ground_truth_df: DataFrame, target_recall: float
) -> int:
    """Return the smallest window that reaches ``target_recall``, counting hits on any curve."""
    pairs = ground_truth_df.select("query_id", "neighbour_id").collect()
    if not pairs:
        return 0
    ids_df = inline_table(
        positions_df.sparkSession, {(id_,) for pair in pairs for id_ in pair}, "id long"
    )
    curve_positions = sort_array(collect_list(struct("curve", "place")))["place"]
    rows = (
        positions_df.join(broadcast(ids_df), "id")
        .groupBy("id", "is_query")
        .agg(curve_positions)
        .collect()
    )
    positions = {
        (id_, is_query): np.array(curve_positions)
        for id_, is_query, curve_positions in rows
    }
    distances = [
        np.abs(positions[query_id, True] - positions[row_id, False]).min()
        for query_id, row_id in pairs
    ]
    return int(np.quantile(distances, target_recall, method="higher"))


class _WindowSearch(NamedTuple):
    """Cogroups each block of a curve with the queries whose windows overlap it, and scores them."""

    k: int
    window: int
    row_count: int
    block_rows: int
    dimensions: int

    def run(
        self, corpus_df: DataFrame, queries_df: DataFrame, positions_df: DataFrame
    ) -> DataFrame:
        position = col("place")
        first_block = floor(greatest(position - self.window, lit(0)) / self.block_rows)
        last_block = floor(
            least(position + self.window, lit(self.row_count - 1)) / self.block_rows
        )
        query_positions_df = positions_df.filter("is_query").drop("is_query")
        probed_block = explode(sequence(first_block, last_block))

        # Salt hot blocks to limit skew: replicate them per lane and split their queries by lane.
        salt_counts = Lookup.measure(
            query_positions_df.select(
                col("curve").alias("of_curve"), probed_block.alias("of_block")
            )
            .groupBy("of_curve", "of_block")
            .agg(ceil(count("*") / self.block_rows).alias("lanes"))
        )
        join_keys = {"of_curve": col("curve"), "of_block": col("block")}
        probes_df = salt_counts.join(
            query_positions_df.join(queries_df, "id").withColumn("block", probed_block),
            join_keys,
            "inner",
        )
        probes_df = probes_df.withColumn("lane", pmod(xxhash64("id"), "lanes"))
        indexed_df = (
            positions_df.filter(~col("is_query")).drop("is_query").join(corpus_df, "id")
        )
        blocks_df = salt_counts.join(
            indexed_df.withColumn("block", floor(position / self.block_rows)),
            join_keys,
            "inner",
        )
        blocks_df = blocks_df.withColumn(
            "lane", explode(sequence(lit(0), col("lanes") - 1))
        )

        def group_by_task(df: DataFrame) -> GroupedData:
            # Both sides share a lineage. Re-alias their columns to avoid ambiguous references.
            columns = ("curve", "block", "lane", "id", "place", "vector")
            return df.select(*columns).toDF(*columns).groupBy(*columns[:3])

        def search(block: pa.Table, probes: pa.Table) -> pa.Table:
            return self._search_block(block, probes)

        return (
            group_by_task(blocks_df)
            .cogroup(group_by_task(probes_df))
            .applyInArrow(search, _SCORES_SCHEMA)
        )

    def _search_block(self, block: pa.Table, probes: pa.Table) -> pa.Table:
        block, probes = block.sort_by("place"), probes.sort_by("place")
        window_ranges = probes["place"].to_numpy()[:, None] + [
            -self.window,
            self.window + 1,
        ]
        bounds = np.searchsorted(block["place"].to_numpy(), window_ranges)
        corpus, queries = (
            _Vectors.of(table, self.dimensions) for table in (block, probes)
        )
        schema = pa.schema(
            {"query_id": "int64", "neighbour_id": "int64", "score": "double"}
        )
        return pa.Table.from_batches(
            _top_k_within_bounds(corpus, queries, bounds, self.k), schema
        )


def _top_k_within_bounds(
    corpus: _Vectors, queries: _Vectors, bounds: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` corpus rows for each query within its ``[start, stop)`` bounds."""
    tolerance = 1e-12 * np.linalg.norm(corpus.matrix, axis=1).max(initial=0)
    for start in range(0, len(queries.ids), _TILE_SIZE):
        ids, matrix, tile_bounds = (
            array[start : start + _TILE_SIZE] for array in (*queries, bounds)
        )
        span = np.arange(tile_bounds.min(), tile_bounds.max())
        is_candidate = (span >= tile_bounds[:, :1]) & (span < tile_bounds[:, 1:])
        is_candidate &= corpus.ids[span] != ids[:, None]
        approx_scores = np.where(
            is_candidate,
            matrix @ corpus.matrix[tile_bounds.min() : tile_bounds.max()].T,
            -np.inf,
        )
        kth_score = np.partition(approx_scores, -min(k, len(span)), axis=1)[
            :, -min(k, len(span))
        ]
        threshold = kth_score - tolerance * np.linalg.norm(matrix, axis=1)
        query_idx, span_idx = np.nonzero(
            is_candidate & (approx_scores >= threshold[:, None])
        )
        row_idx = span[span_idx]

        # Matrix product rounding depends on the shape. Rescore in a fixed order to preserve ties.
        scores = np.zeros(len(row_idx))
        for dim in range(matrix.shape[1]):
            scores += matrix[query_idx, dim] * corpus.matrix[row_idx, dim]
        order = np.lexsort((corpus.ids[row_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        columns = [ids[query_idx[top_k]], corpus.ids[row_idx[top_k]], scores[top_k]]
        yield pa.record_batch(columns, ["query_id", "neighbour_id", "score"])


def _top_k_per_query(scores_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "neighbour_id")
    # A neighbour found on several curves has the same dense rank each time.
    ranked_df = scores_df.withColumn("rank", dense_rank().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked_df.select("query_id", "rank", "neighbour_id", "score").distinct()
