"""Cluster the spelling variants in a column without a reference vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    right,
    sequence,
    sha2,
    sqrt,
    substr,
    unhex,
)

from salesprep.operators.components import connected_components
from salesprep.operators.duplicates import find_duplicate_key_rows
from salesprep.operators.filters import filter_computed
from salesprep.operators.joins import Lookup
from salesprep.operators.numbering import group_window, number_rows
from salesprep.session import shuffle_partitions
from salesprep.sources.scratch import checkpoint

# Minimum block size in code points. Long strings are processed one block at a time, with the rest
# replaced by a hash. The block size grows with the square root of the string length.
_MIN_BLOCK = 32


def cluster_spellings(df: DataFrame, column: str) -> DataFrame:
    """Return one row per distinct ``spelling``, with the most frequent spelling in its cluster.

    Clusters are the connected components of the graph linking spellings that are one insertion,
    deletion or substitution apart. Ties for ``canonical`` are broken by code point order.
    """
    counts = df.groupBy(col(column).alias("spelling")).agg(
        count("*").alias("row_count")
    )
    # Assign IDs by descending frequency, so a cluster's smallest ID is its canonical spelling.
    spellings = number_rows(
        filter_computed(counts, isnotnull("spelling")),
        [desc("row_count"), "spelling"],
        "id",
    )
    components = connected_components(_one_edit_links(spellings))

    variant_counts = components.groupBy(col("root").alias("id")).count()
    clusters = spellings.join(variant_counts, "id").select(
        col("id").alias("cluster"),
        col("spelling").alias("canonical"),
        (col("count") + 1).alias("cluster_size"),
    )
    with_root = Lookup.measure(components).join(spellings, {"node": col("id")})
    with_canonical = Lookup.measure(clusters).join(
        with_root, {"cluster": coalesce("root", "id")}
    )
    return with_canonical.select(
        "spelling",
        "row_count",
        coalesce("canonical", "spelling").alias("canonical"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _one_edit_links(spellings: DataFrame) -> DataFrame:
    """Build enough edges to connect all spellings at edit distance 1, without pairwise comparison.

    Patterns replace one code point with a wildcard (``t?a``) or insert one (``te?a``). Two
    spellings are one edit apart if and only if they share a pattern. Spellings with the same
    pattern are linked to the smallest ID among them, and the alphabet size bounds each group.
    """
    # Repartition explicitly: Spark sizes tasks by input bytes and cannot anticipate the fan-out.
    repartitioned = spellings.repartition(
        shuffle_partitions(spellings.sparkSession), "id"
    )
    blocks = checkpoint(_wildcard_blocks(repartitioned))
    block = col("block")
    position = col("wildcard")
    # Most blocks of long free text have a unique context, so prune them before the explode.
    patterns = (
        find_duplicate_key_rows(blocks, "context")
        .withColumn("wildcard", explode(sequence(lit(1), "width")))
        .withColumn(
            "rest",
            concat(
                left(block, position - 1), substr(block, position + col("replaces"))
            ),
        )
    )
    min_id = F.min("id").over(group_window(["context", "wildcard", "rest"]))
    return patterns.select("id", min_id.alias("first"))


def _wildcard_blocks(spellings: DataFrame) -> DataFrame:
    """Return one row per spelling, wildcard type and range of wildcard positions.

    ``block`` is the substring in that range and ``context`` is a hash of the rest, which keeps
    patterns small even for long spellings.
    """
    text = col("spelling")
    size = col("pattern_size")
    start = col("start")
    block_size = greatest(lit(_MIN_BLOCK), (4 * sqrt(size)).cast("int"))
    width = least(size - start, block_size)
    suffix_length = size - start - width
    context = concat_ws(":", size, start, left(text, start), right(text, suffix_length))
    return (
        spellings.withColumn("replaces", explode(lit([0, 1])))
        .withColumn("pattern_size", length(text) + 1 - col("replaces"))
        .filter(size > 0)
        .withColumn("start", explode(sequence(lit(0), size - 1, block_size)))
        .select(
            "id",
            "replaces",
            width.alias("width"),
            substr(text, start + 1, length(text) - start - suffix_length).alias(
                "block"
            ),
            unhex(sha2(context, 256)).alias("context"),
        )
    )
