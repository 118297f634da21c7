"""Validate primary key, not-null and length constraints, which Parquet cannot enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    length,
    when,
    zeroifnull,
)

from salesprep.errors import DataQualityError
from salesprep.operators.reshape import aggregate_to_rows
from salesprep.operators.skew import split_hot_keys, repartition_by_key
from salesprep.schema import KEY, MAX_LENGTHS


def rejection_reason(
    key: str = KEY, max_lengths: Mapping[str, int] = MAX_LENGTHS
) -> Column:
    """Return the first reason a row fails row-level validation, or null if it passes."""
    reason = when(isnull(key) | (col(key) == ""), f"{key} is missing")
    for name, limit in max_lengths.items():
        reason = reason.when(length(name) > limit, f"{name} is too long")
    return reason


def row_violations(
    key: str = KEY,
    max_lengths: Mapping[str, int] = MAX_LENGTHS,
    not_null: Sequence[str] = (),
) -> dict[str, Column]:
    """Build a violation count per row-level constraint. These can be collected during a write."""
    violations = {f"{name}_not_null": isnull(name) for name in (key, *not_null)}
    violations |= {
        f"{name}_length": length(name) > limit for name, limit in max_lengths.items()
    }
    return {name: count_if(condition) for name, condition in violations.items()}


def count_key_violations(df: DataFrame, key: str = KEY) -> dict[str, int]:
    """Return the number of key uniqueness violations, keyed by constraint name."""
    return {
        f"{key}_unique": _key_counts(df, key).agg(_duplicate_key_count()).first()[0]
    }


def count_violations(
    df: DataFrame,
    key: str = KEY,
    max_lengths: Mapping[str, int] = MAX_LENGTHS,
    not_null: Sequence[str] = (),
) -> DataFrame:
    """Return one row per constraint with ``constraint_name``, ``violations`` and ``passed``.

    A key shared by n rows counts as n - 1 uniqueness violations. Nulls pass length checks.
    """
    # Count keys separately to keep the other counters out of the shuffle, which has a row per key.
    counts = row_violations(key, max_lengths, not_null)
    row_checks = {name: {"violations": count} for name, count in counts.items()}
    key_check = {f"{key}_unique": {"violations": _duplicate_key_count()}}
    return (
        aggregate_to_rows(_key_counts(df, key), "constraint_name", key_check)
        .unionByName(aggregate_to_rows(df, "constraint_name", row_checks))
        .withColumn("passed", col("violations") == 0)
    )


def enforce_constraints(
    df: DataFrame, key: str = KEY, max_lengths: Mapping[str, int] = MAX_LENGTHS
) -> None:
    """Raise :class:`DataQualityError` if a primary key or length constraint is violated."""
    checks = count_violations(df, key, max_lengths).collect()
    raise_on_violations({check.constraint_name: check.violations for check in checks})


def raise_on_violations(counts: Mapping[str, int]) -> None:
    """Raise :class:`DataQualityError` if any constraint has a non-zero violation count."""
    if failed := {name: count for name, count in counts.items() if count}:
        raise DataQualityError(f"constraints violated: {failed}")


def _key_counts(df: DataFrame, key: str) -> DataFrame:
    """Return the row ``count`` for each non-null key.

    Only hot keys are aggregated before the shuffle. Other keys rarely repeat, so map-side
    aggregation would save nothing and each task would hold all of its input keys in memory.
    """
    keys = df.select(col(key).alias("key")).filter(isnotnull("key"))
    regular_df, hot_df = split_hot_keys(keys, ["key"])
    counts = repartition_by_key(regular_df, "key", df.count()).groupBy("key").count()
    return counts if hot_df is None else counts.union(hot_df.groupBy("key").count())


def _duplicate_key_count() -> Column:
    return zeroifnull(F.sum(col("count") - 1))
