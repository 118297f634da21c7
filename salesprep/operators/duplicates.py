"""Find, number and merge duplicate rows, using null-safe equality and exact string matching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    row_number,
    when,
)

from salesprep.functions.text import concat_matching_names
from salesprep.operators.changes import checksum
from salesprep.operators.joins import Lookup, select_by_keys
from salesprep.operators.numbering import group_window, number_in_groups
from salesprep.operators.skew import split_hot_keys, repartition_by_key
from salesprep.sources.scratch import checkpoint


def find_duplicate_groups(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value combinations that occur in more than one row, with their ``row_count``."""
    return (
        df.groupBy(*columns)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def find_duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicated non-null key."""
    return select_by_keys(
        df, Lookup.measure(find_duplicate_groups(df, [key]).select(key)), key
    )


def number_duplicates(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a ``row_num`` within each group of rows that match on the given columns."""
    return number_in_groups(df, columns, order_by, "row_num")


def find_redundant_rows(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return all but the first row of each group of rows that match on the given columns."""
    return number_duplicates(df, columns, order_by).filter(col("row_num") > 1)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order.

    Spark plans this filter as a window group limit on both sides of the shuffle. Each input
    partition therefore emits one row per key, so hot keys do not cause skew.
    """
    rank = row_number().over(group_window(keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return distinct rows with their occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def split_duplicate_counts(df: DataFrame) -> DataFrame:
    """Return each distinct row, plus a second row flagged ``is_surplus`` if it has duplicates.

    ``copies`` is the number of input rows each output row represents, and sums to the input count.
    """
    copies = col("copies")
    surplus_flags = when(copies > 1, lit([False, True])).otherwise(lit([False]))
    return (
        deduplicate_with_counts(df)
        .withColumn("is_surplus", explode(surplus_flags))
        .withColumn("copies", when(col("is_surplus"), copies - 1).otherwise(1))
    )


def count_versions(df: DataFrame, key: str, eligible: Column) -> DataFrame:
    """Deduplicate rows and add ``versions``, the number of distinct eligible rows per key."""
    regular_df, hot_df = split_hot_keys(df, [key])
    # Deduplication and the window share a single shuffle by key.
    counted = deduplicate_with_counts(
        repartition_by_key(regular_df, key, df.count())
    ).withColumn("versions", count_if(eligible).over(group_window([key])))
    if hot_df is None:
        return counted

    deduped = checkpoint(deduplicate_with_counts(hot_df))
    versions = deduped.groupBy(col(key).alias("_key")).agg(
        count_if(eligible).alias("versions")
    )
    join_condition = col(key).eqNullSafe(col("_key"))
    return counted.unionByName(
        deduped.join(broadcast(versions), join_condition).drop("_key")
    )


def merge_versions(df: DataFrame, key: str) -> DataFrame:
    """Return one merged row for each non-null key that has multiple distinct rows.

    Nulls are not conflicts and are filled from other versions. If versions have different non-null
    values, the result is null and the column is listed in ``conflicting_columns``.
    """
    value_cols = [name for name in df.columns if name != key]
    has_conflict = {name: F.min(name) != F.max(name) for name in value_cols}
    return (
        df.filter(isnotnull(key))
        .distinct()
        .groupBy(key)
        .agg(
            *(
                when(~has_conflict[name], F.min(name)).alias(name)
                for name in value_cols
            ),
            count("*").alias("versions"),
            concat_matching_names(has_conflict).alias("conflicting_columns"),
        )
        .filter(col("versions") > 1)
    )


def find_identical_groups(df: DataFrame, group_col: str) -> DataFrame:
    """Return groups whose rows exactly match those of another group, named in ``original``.

    Among identical groups, the first by name is the original. Groups are compared by checksum,
    which avoids both shuffling the rows and pairwise comparisons between copies of a group.
    """
    content_hash = checksum([name for name in df.columns if name != group_col]).alias(
        "content"
    )
    groups = checkpoint(
        df.groupBy(group_col).agg(content_hash, count("*").alias("row_count"))
    )
    originals = Lookup.measure(
        groups.groupBy(col("content").alias("_content"))
        .agg(when(count("*") > 1, F.min(group_col)).alias("original"))
        .dropna()
    )
    return (
        originals.join(groups, {"_content": col("content")}, "inner")
        .filter(col(group_col) != col("original"))
        .select(group_col, "original", "row_count")
    )
