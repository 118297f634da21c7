"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Exact duplicates are reduced to one representative. Representatives that share a signature from
:mod:`salesprep.llm.signatures` form candidate pairs, which are verified on their full shingle sets.
Nothing is sampled or capped; the only approximation is that shingles are compared by 64-bit hashes.

A signature may be shared by a third of the corpus, so its posting list is not expanded into all
pairs. Each posting is first compared with one *leader*, which connects most of a near-duplicate
cluster in a single pass. After that, only postings still in different components are compared.

Throughout this module, a text that is null or has no words has an empty shingle set and matches
nothing, not even its exact duplicates. Texts are never truncated. Rows with a null id are dropped,
and rows are deduplicated by id, keeping the greatest text. Empty input yields an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from salesprep.llm.columns import text_digest, unique_column_name, text_of
from salesprep.llm.shingles import ShingleSet, map_shingle_sets
from salesprep.llm.signatures import PrefixScheme
from salesprep.operators.components import connected_components
from salesprep.operators.filters import filter_computed
from salesprep.operators.joins import Lookup
from salesprep.session import session_defaults
from salesprep.shipping import distribute_library
from salesprep.sources.scratch import materialize, materialize_with_totals

_SETS_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "size": pa.int64(),
        "shared": pa.list_(pa.int64()),
        "signatures": pa.list_(
            pa.struct({"signature": pa.int64(), "reach": pa.int64()})
        ),
    }
)

# Once the shingle sets are materialized, the two large upstream shuffles are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Fields of a posting: a document's entry for one signature in the inverted index.
_POSTING_FIELDS = ("doc", "size", "reach", "component")


@dataclass(frozen=True)
class ShingleIndex:
    """Materialized shingle ``sets`` of representatives, and their exact duplicates (``copies``)."""

    threshold: Fraction
    sets: DataFrame
    copies: DataFrame
    holders_per_block: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        shingle_words: int = 5,
        threshold: float = 0.8,
        class_limits: tuple[int, ...] = (16, 256),
        holders_per_block: int = 1000,
    ) -> "ShingleIndex":
        """Index shingles of ``shingle_words`` words for a similarity of at least ``threshold``.

        ``class_limits`` are the document frequencies above which shingles are combined into pairs,
        triples and so on. They and ``holders_per_block`` affect performance, never the result.
        """
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        distribute_library(docs.sparkSession)
        df = docs.select(col(id_column).cast("long"), text_of(text_column)).toDF(
            "doc", "text"
        )
        texts = _deduplicate_by_id(df, "doc", "text")
        duplicates, text_bytes = _find_exact_duplicates(texts)
        scheme = PrefixScheme(
            Fraction(threshold).limit_denominator(10**6), class_limits
        )

        def compute_signatures(sets: Iterator[ShingleSet]) -> pa.Table:
            rows = []
            for shingle_set in sets:
                signatures = list(scheme.signatures(shingle_set).items())
                shared = shingle_set.shared if signatures else None
                rows.append((shingle_set.doc, shingle_set.size, shared, signatures))
            return pa.Table.from_struct_array(pa.array(rows, pa.struct(_SETS_SCHEMA)))

        duplicate_ids = Lookup.measure_stored(
            duplicates.select(col("doc").alias("copy"))
        )
        unique_texts = duplicate_ids.join(texts, {"copy": col("doc")}, "left_anti")
        schema = from_arrow_schema(_SETS_SCHEMA)
        sets = map_shingle_sets(
            unique_texts, shingle_words, text_bytes, compute_signatures, schema
        )
        with session_defaults(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return cls(
                scheme.threshold, materialize(sets), duplicates, holders_per_block
            )

    def links(self) -> DataFrame:
        """Return all similar representative pairs (``doc`` < ``other``) with overlap and jaccard.

        Output is quadratic in near-duplicate cluster size. To deduplicate, use :meth:`components`.
        """
        postings = self._holders()
        counts = (
            postings.groupBy("signature")
            .agg(count("*").alias("crowd"))
            .where("crowd > 1")
        )
        all_pairs_columns = {"outsiders": col("crowd"), "is_outsider": lit(True)}
        postings = postings.join(materialize(counts), "signature").withColumns(
            all_pairs_columns
        )
        return self._verify(self._pairs_in_blocks(postings))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

        ``component_id`` is the smallest id in the document's connected component.
        """
        postings = self._holders()
        roots = self.sets.select(
            col("doc").alias("node"), col("doc").alias("root")
        ).limit(0)
        prev_cost = float("inf")
        while True:
            followers = self._follow_leaders(postings)
            leader_pairs = followers.select(
                "doc", col("leader").alias("other")
            ).dropna()
            roots = self._connect(roots, leader_pairs)
            postings, stats = self._undecided(followers.where("crowd > 2"), roots)
            # Another leader pass is worthwhile only while each pass halves the remaining
            # comparisons and they still far outnumber the postings.
            if (
                not self.holders_per_block * stats["holders"]
                < stats["comparisons"]
                < prev_cost / 2
            ):
                break
            prev_cost = stats["comparisons"]
        if stats["comparisons"]:
            roots = self._connect(roots, self._pairs_in_blocks(postings))

        originals = materialize(_with_component(self.sets.select("doc", "size"), roots))
        duplicates = self.copies.join(
            originals.withColumnRenamed("doc", "original"), "original"
        )
        component = when(col("size") > 0, col("component")).otherwise(col("doc"))
        result = originals.unionByName(duplicates.drop("original")).select(
            "doc", "size", component
        )
        return result.toDF("doc_id", "n_shingles", "component_id")

    def _holders(self) -> DataFrame:
        return self.sets.select(
            "doc", "size", inline("signatures"), col("doc").alias("component")
        )

    def _is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether the overlap meets the Jaccard threshold, using exact integer arithmetic."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator)
            >= (size + other_size) * numerator
        )

    def _may_link(self, other: Column) -> Column:
        """Check whether two postings are in different components and could meet the threshold."""
        max_overlap = least("reach", other["reach"])
        components_differ = col("component") != other["component"]
        return components_differ & self._is_enough(
            max_overlap, col("size"), other["size"]
        )

    def _follow_leaders(self, postings: DataFrame) -> DataFrame:
        """Return each signature's non-leader postings, with ``leader`` set for candidate pairs.

        The leader has the fewest rarer shingles preceding the signature. Among near duplicates,
        that makes it the closest to their common source.
        """
        priority = struct(col("reach") - col("size"), -col("doc"))
        leaders = postings.groupBy("signature").agg(
            max_by(_posting_struct(), priority).alias("other"),
            count("*").alias("crowd"),
        )
        leader = col("other")
        return materialize(
            postings.select("signature", *_POSTING_FIELDS)
            .join(materialize(leaders.where("crowd > 1")), "signature")
            .where(col("doc") != leader["doc"])
            .withColumn("leader", when(self._may_link(leader), leader["doc"]))
            .drop("other", "component")
        )

    def _undecided(
        self, followers: DataFrame, roots: DataFrame
    ) -> tuple[DataFrame, dict]:
        """Return postings whose signature still spans multiple components, and a cost estimate.

        ``outsiders`` counts the postings outside a signature's largest component.
        """
        postings = _with_component(
            followers.select("signature", "doc", "size", "reach"), roots
        )
        component_stats = postings.groupBy("signature", "component").agg(
            count("*").alias("members"), F.min("size").alias("smallest")
        )
        signature_stats = component_stats.groupBy("signature").agg(
            F.sum("members").alias("crowd"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            F.max(struct("members", "component"))["component"].alias("largest"),
            F.min("smallest").alias("smallest"),
        )
        unresolved = (
            postings.join(
                materialize(signature_stats.where("outsiders > 0")), "signature"
            )
            .where(self._is_enough(col("reach"), col("size"), col("smallest")))
            .withColumn("is_outsider", col("component") != col("largest"))
        )
        comparisons = F.sum(when(col("is_outsider"), col("crowd").cast("double")))
        return materialize_with_totals(
            unresolved, holders=count("*"), comparisons=zeroifnull(comparisons)
        )

    def _pairs_in_blocks(self, postings: DataFrame) -> DataFrame:
        """Generate candidate pairs between ``is_outsider`` postings and others of their signature.

        Both sides are hashed into blocks, and each pair of blocks gets its own join key.
        """
        n_left, n_right = (
            ceil(col(n) / self.holders_per_block) for n in ("outsiders", "crowd")
        )
        left = postings.where("is_outsider").select(
            "signature",
            pmod(xxhash64("doc"), n_left).alias("across"),
            explode(sequence(lit(0), n_right - 1)).alias("down"),
            *_POSTING_FIELDS,
        )
        right = postings.select(
            "signature",
            explode(sequence(lit(0), n_left - 1)).alias("across"),
            pmod(xxhash64("doc"), n_right).alias("down"),
            _posting_struct().alias("other"),
            col("is_outsider").alias("meets_twice"),
        )
        other = col("other")
        is_canonical_pair = ~col("meets_twice") | (col("doc") < other["doc"])
        joined = left.join(right, ["signature", "across", "down"])
        candidates = joined.where(is_canonical_pair & self._may_link(other))
        return candidates.select("doc", other["doc"].alias("other"))

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Return the (``doc``, ``other``) pairs that meet the Jaccard threshold.

        ``other`` may be the leader of a very large cluster, so its shingle set is joined last to
        avoid shuffling it once per pair.
        """
        sets = self.sets.select("doc", "size", "shared").where(isnotnull("shared"))
        size = col("size")
        other_size = col("other_size")
        overlap = col("overlap")
        with_overlap = (
            pairs.distinct()
            .join(sets, "doc")
            .join(sets.toDF("other", "other_size", "other_shared"), "other")
            .withColumn("overlap", F.size(array_intersect("shared", "other_shared")))
        )
        similar = filter_computed(
            with_overlap, self._is_enough(overlap, size, other_size)
        )
        jaccard = overlap / (size + other_size - overlap)
        return similar.select("doc", "other", "overlap", jaccard.alias("jaccard"))

    def _connect(self, roots: DataFrame, pairs: DataFrame) -> DataFrame:
        return connected_components(
            roots.union(self._verify(pairs).select("doc", "other"))
        )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: object,
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    ``options`` are passed to :meth:`ShingleIndex.build`.
    """
    docs, join_key = _deduplicate_by_id(
        docs, id_column, text_column
    ), unique_column_name(docs, "dropped")
    index = ShingleIndex.build(
        docs, id_column=id_column, text_column=text_column, **options
    )
    duplicates = index.components().where(col("doc_id") != col("component_id"))
    duplicate_ids = Lookup.measure(duplicates.select(col("doc_id").alias(join_key)))
    return duplicate_ids.join(docs, {join_key: col(id_column)}, "left_anti")


def _deduplicate_by_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Drop null ids and keep the row with the greatest text for each id.

    Ids are usually unique. Checking first reads only one column and can avoid shuffling the texts.
    """
    docs = docs.where(isnotnull(id_column))
    if (
        docs.select(col(id_column).alias("id"))
        .groupBy("id")
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        return docs
    max_row = max_by(struct("*"), text_of(text_column)).alias(
        row := unique_column_name(docs, "row")
    )
    return docs.groupBy(id_column).agg(max_row).select(f"{row}.*")


def _find_exact_duplicates(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the exact duplicates and the total size of all texts in bytes.

    Each duplicate ``doc`` is mapped to its ``original``, the smallest id with the same text.
    """
    digests, totals = materialize_with_totals(
        texts.select(
            "doc",
            text_digest("text").alias("digest"),
            octet_length("text").alias("bytes"),
        ),
        bytes=zeroifnull(F.sum("bytes")),
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc").alias("original"), count("*").alias("n")
    )
    joined = digests.join(materialize(groups.where("n > 1")), "digest")
    return (
        materialize(joined.where("doc != original").select("doc", "original")),
        totals["bytes"],
    )


def _posting_struct() -> Column:
    return struct(*_POSTING_FIELDS)


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc"), "doc", "left")
    return joined.withColumn("component", coalesce("root", "doc")).drop("root")
