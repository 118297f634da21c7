"""Diff and merge two snapshots of a table, using null-safe equality."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from salesprep.functions.text import concat_matching_names
from salesprep.operators.joins import Lookup, full_join, full_join_large_tables
from salesprep.operators.reshape import aggregate_to_rows

OUTCOMES = ("inserted", "updated", "unchanged")


def diff_tables(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return one row per inserted, deleted or updated key. The key must be unique and non-null.

    For updates, ``changed_cells`` counts the changed values and ``changed_columns`` names them.
    """
    value_columns = [name for name in after.columns if name != key]
    row = struct(*value_columns)
    joined = full_join_large_tables(
        before.select(key, row.alias("old")), after.select(key, row.alias("new")), key
    )
    old, new = col("old"), col("new")
    changed = {name: ~old[name].eqNullSafe(new[name]) for name in value_columns}
    change_kind = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    in_both = old.isNotNull() & new.isNotNull()
    return joined.filter(~old.eqNullSafe(new)).select(
        key,
        change_kind.alias("change_kind"),
        when(in_both, sum(flag.cast("int") for flag in changed.values())).alias(
            "changed_cells"
        ),
        when(in_both, concat_matching_names(changed)).alias("changed_columns"),
    )


def merge_by_key(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert whole rows on a key that is unique on both sides, recording each row's ``outcome``.

    ``source`` is read more than once, so it should be materialized.
    """
    value_columns = [name for name in target.columns if name != key]
    changes = Lookup.measure_stored(
        source.select(key, struct(*value_columns).alias("new"))
    )
    joined = full_join(
        target.select(key, struct(*value_columns).alias("old")), changes, key
    )
    old, new = col("old"), col("new")
    inserted, updated, unchanged = OUTCOMES
    outcome = (
        when(old.isNull(), inserted).when(old != new, updated).otherwise(unchanged)
    )
    merged = joined.select(
        key, coalesce(new, old).alias("row"), outcome.alias("outcome")
    )
    return merged.select(key, "row.*", "outcome")


def count_changes(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Dry-run a transform, counting the values it would fill, nullify or modify in each column.

    The original values are carried in an extra column, so comparing them needs no key or join.
    The transform must pass unknown columns through.
    """
    aggregates = {}
    for name in columns:
        old, new = col("_before")[name], col(name)
        aggregates[name] = {
            "filled_cells": count_if(old.isNull() & new.isNotNull()),
            "cleared_cells": count_if(old.isNotNull() & new.isNull()),
            "altered_cells": count_if(old != new),
        }
    transformed = transform(df.withColumn("_before", struct(*columns)))
    return aggregate_to_rows(transformed, "column_name", aggregates)


def checksum(columns: Sequence[str]) -> Column:
    """Build an aggregate checksum for comparing two datasets without shuffling their rows.

    It sums per-row hashes, so it is order-independent but sensitive to duplicates. The collision
    probability is about one in 2^64.
    """
    # xxhash64 skips nulls, so hash the null flags too. Sum 16-bit chunks to avoid overflow.
    digest = xxhash64(*columns, *map(isnull, columns))
    chunks = (
        shiftrightunsigned(digest, bit).bitwiseAND(0xFFFF) for bit in range(0, 64, 16)
    )
    return concat_ws(":", count("*"), *map(F.sum, chunks))
