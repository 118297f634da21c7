"""Standardize label spellings against a vocabulary.

Matching runs on the distinct labels, which are far fewer than the rows::

    labels = count_labels(df, columns)
    labels = correct_spellings(standardize_spellings(labels, vocabulary), vocabulary)
    df = apply_corrections(df, get_corrections(labels), columns)

A vocabulary has one row per ``column_name`` and ``entry``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    floor,
    levenshtein,
    lit,
    lower,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from salesprep.functions.text import fold_spelling
from salesprep.operators.joins import Lookup
from salesprep.operators.reshape import value_counts
from salesprep.rules import LOCATIONS, PAYMENT_METHODS
from salesprep.sources.inline import inline_table


def build_sales_vocabulary(menu: DataFrame) -> DataFrame:
    """Build a vocabulary of menu items, payment methods and locations."""
    static_entries = [("payment_method", entry) for entry in PAYMENT_METHODS]
    static_entries += [("location", entry) for entry in LOCATIONS]
    items = menu.select(lit("item").alias("column_name"), col("item").alias("entry"))
    return items.unionByName(
        inline_table(menu.sparkSession, static_entries, items.schema)
    )


def count_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per column and ``label``, initializing ``spelling`` to the label."""
    label = col("value")
    return (
        value_counts(df, columns)
        .filter(label.isNotNull())
        .select(
            "column_name", label.alias("label"), label.alias("spelling"), "row_count"
        )
    )


def standardize_spellings(labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace a spelling if exactly one vocabulary entry matches, ignoring case and spacing."""
    entry_lookup = Lookup.measure(
        vocabulary.groupBy(
            col("column_name").alias("_column"),
            fold_spelling(col("entry")).alias("_folded"),
        ).agg(when(F.min("entry") == F.max("entry"), F.min("entry")).alias("entry"))
    )
    join_keys = {
        "_column": col("column_name"),
        "_folded": fold_spelling(col("spelling")),
    }
    matched = entry_lookup.join(labels, join_keys)
    return matched.withColumn("spelling", coalesce("entry", "spelling")).drop("entry")


def correct_spellings(
    labels: DataFrame, vocabulary: DataFrame, max_edits: int = 1
) -> DataFrame:
    """Fuzzy-match each spelling to the unique nearest entry within ``max_edits``, ignoring case.

    This avoids a cross join. If an entry within the edit distance is split into ``max_edits + 1``
    segments, at least one appears unchanged in the label at nearly the same position (Li et al.,
    "Pass-Join", 2011). An equi-join on segments therefore finds every such entry, with few false
    positives.
    """

    def explode_range(low: Column | int, high: Column | int, text: Column) -> Column:
        return explode_outer(when(text.isNotNull(), sequence(lit(low), lit(high))))

    def hash_segment(
        text: Column, length: Column, segment_no: Column, shift: Column | int = 0
    ) -> Column:
        start, end = (
            floor(length * i / (max_edits + 1)) for i in (segment_no, segment_no + 1)
        )
        return xxhash64(
            length, segment_no, substr(text, start + shift + 1, end - start)
        )

    entry = lower("entry")
    text = col("text")
    segment_no = col("piece_no")
    segment_lookup = Lookup.measure(
        vocabulary.withColumn("piece_no", explode_range(0, max_edits, entry)).select(
            col("column_name").alias("_column"),
            hash_segment(entry, F.length(entry), segment_no).alias("_piece"),
            "entry",
        )
    )
    # Labels too long to match any entry, such as pasted notes, pass through unsegmented.
    max_length = segment_lookup.rows.agg(F.max(F.length(entry)) + max_edits).scalar()
    probes = (
        labels.withColumn(
            "text", when(F.length("spelling") <= max_length, lower("spelling"))
        )
        .withColumn("growth", explode_range(-max_edits, max_edits, text))
        .withColumn("piece_no", explode_range(0, max_edits, text))
        .withColumn("shift", explode_range(-segment_no, segment_no, text))
    )
    probe_key = hash_segment(
        text, F.length(text) + col("growth"), segment_no, col("shift")
    )
    candidates = segment_lookup.join(
        probes, {"_column": col("column_name"), "_piece": probe_key}
    )

    # levenshtein() returns -1 above its threshold. The nearest entry is unique if it sorts both
    # first and last among the entries at the minimum distance.
    distance = col("distance")
    first_match = F.min(when(distance >= 0, struct(distance, "entry")))["entry"]
    last_match = F.max(when(distance >= 0, struct(-distance, "entry")))["entry"]
    return (
        candidates.withColumn("distance", levenshtein(text, entry, max_edits))
        .groupBy(*labels.columns)
        .agg(when(first_match == last_match, first_match).alias("nearest"))
        .withColumn("spelling", coalesce("nearest", "spelling"))
        .drop("nearest")
    )


def get_corrections(labels: DataFrame) -> DataFrame:
    """Return the labels whose spelling was changed."""
    return labels.filter(col("label") != col("spelling"))


def apply_corrections(
    df: DataFrame, corrections: DataFrame, columns: Sequence[str], stored: bool = False
) -> DataFrame:
    """Apply label corrections to the given columns, leaving unmatched labels and nulls unchanged.

    If ``stored``, the corrections are sized in place; otherwise they are materialized first.
    """
    lookup = (Lookup.measure_stored if stored else Lookup.measure)(
        corrections.select(
            col("column_name").alias("_column"),
            col("label").alias("_label"),
            col("spelling").alias("_spelling"),
        )
    )
    for name in columns:
        df = _correct_column(df, lookup, name)
    return df


def correct_spelling(
    df: DataFrame, columns: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Run all steps: standardize case and spacing, then correct typos within edit distance 1."""
    labels = standardize_spellings(count_labels(df, columns), vocabulary)
    return apply_corrections(
        df, get_corrections(correct_spellings(labels, vocabulary)), columns
    )


def _correct_column(df: DataFrame, lookup: Lookup, column: str) -> DataFrame:
    column_lookup = lookup.narrow(
        lambda rows: rows.filter(col("_column") == column).drop("_column")
    )
    matched = column_lookup.join(df, {"_label": col(column)})
    return matched.withColumn(column, coalesce("_spelling", column)).drop("_spelling")
