"""Connected components using alternating large-star and small-star operations.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
never increases the edge count and converges in a few iterations, even on long chains.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from salesprep.operators.joins import Lookup
from salesprep.shipping import distribute_library
from salesprep.sources.scratch import materialize, materialize_with_totals


def connected_components(
    edge_list: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edge_list`` has two columns of integer node IDs. Root nodes have no row in the result. Before
    iterating, blocks of about ``edges_per_task`` edges are each contracted in memory.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges, totals = materialize_with_totals(_simplify_edges(edges), edges=count("*"))
    num_blocks = max(1, math.ceil(totals["edges"] / edges_per_task))
    distribute_library(edge_list.sparkSession)
    edges = (
        edges.withColumn("block", pmod(xxhash64("high", "low"), lit(num_blocks)))
        .groupBy("block")
        .applyInArrow(_contract_block, "high long, low long")
    )
    while True:
        edges = materialize(_simplify_edges(edges))
        # Converged when the graph is a star forest: any node with a smaller neighbour has degree 1.
        neighbourhoods, totals = materialize_with_totals(
            _neighbourhoods(edges),
            unsettled=count_if((col("least") < col("node")) & (col("degree") > 1)),
        )
        if not totals["unsettled"]:
            return edges.toDF("node", "root")
        edges = _small_star(_large_star(edges, Lookup.measure_stored(neighbourhoods)))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(col("high") != col("low")).distinct()


def _contract_block(edges: pa.Table) -> pa.Table:
    """Contract each component in a block of edges to a star using hooking and pointer jumping."""
    endpoint_ids = np.concatenate([edges["high"].to_numpy(), edges["low"].to_numpy()])
    nodes, endpoints = np.unique(endpoint_ids.astype(np.int64), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[parent]
    return pa.table({"high": nodes[is_non_root], "low": nodes[parent][is_non_root]})


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node's degree and the minimum ID among the node and its neighbours."""
    return (
        edges.select(explode(array("high", "low")).alias("node"), "low")
        .groupBy("node")
        .agg(F.min("low").alias("least"), count("*").alias("degree"))
    )


def _large_star(edges: DataFrame, lookup: Lookup) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return lookup.join(edges, {"node": col("low")}).select(
        "high", col("least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    min_neighbours = Lookup.measure(
        edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("least"))
    )
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return min_neighbours.join(edges, {"node": col("high")}).select(
        new_high.alias("high"), col("least").alias("low")
    )
