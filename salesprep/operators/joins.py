"""Joins between a large table and a lookup table whose size is not known in advance."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from salesprep.operators.skew import split_hot_keys
from salesprep.session import BROADCAST_BYTES
from salesprep.sources.scratch import checkpoint_with_aggregates

# Per-row and per-field overhead in a join's hash table, excluding variable-length data.
_ROW_BYTES = 32
_CELL_BYTES = 16


@dataclass(frozen=True)
class Lookup:
    """A table with one or a few rows per join key that tracks whether it can be broadcast.

    Spark estimates the size of an aggregate from its input. With a large input, it would shuffle
    the fact table on a skewed key such as the item, even if the lookup has only a few rows.
    Measuring the lookup first avoids that shuffle.
    """

    rows: DataFrame
    is_small: bool
    row_count: int | None = None

    @classmethod
    def measure(cls, df: DataFrame) -> "Lookup":
        """Checkpoint the DataFrame and estimate its size in the same pass."""
        return cls._of_size(*checkpoint_with_aggregates(df, **_size_aggregates(df)))

    @classmethod
    def measure_stored(cls, df: DataFrame) -> "Lookup":
        """Estimate the size of a DataFrame read directly from a table, without checkpointing."""
        stats = df.agg(
            *(expr.alias(name) for name, expr in _size_aggregates(df).items())
        )
        return cls._of_size(df, stats.first().asDict())

    @classmethod
    def _of_size(cls, df: DataFrame, stats: Mapping[str, int]) -> "Lookup":
        return cls(
            df, stats["bytes"] <= BROADCAST_BYTES.get(df.sparkSession), stats["rows"]
        )

    def narrow(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Filter, project or aggregate the lookup. It is not re-measured, so it must not grow."""
        return Lookup(transform(self.rows), self.is_small)

    def join(
        self, facts: DataFrame, on: Mapping[str, Column], how: str = "left"
    ) -> DataFrame:
        """Join the fact table to the lookup; ``how`` is left, inner, left_semi or left_anti.

        ``on`` maps each join key of the lookup to an expression over ``facts``. The two sides
        must not share column names, and the lookup's join keys are dropped from the result.

        A small lookup is broadcast. Otherwise a shuffle join is used, except for hot keys, whose
        few lookup rows are broadcast so that their fact rows are not shuffled.
        """
        conditions = [col(name) == key for name, key in on.items()]
        if self.is_small:
            return facts.join(broadcast(self.rows), conditions, how).drop(*on)

        regular_df, hot_df = split_hot_keys(facts, list(on.values()))
        joined = regular_df.join(self.rows, conditions, how)
        if hot_df is not None:
            hot_keys = hot_df.select(
                *(key.alias(name) for name, key in on.items())
            ).distinct()
            hot_entries = self.rows.join(broadcast(hot_keys), list(on), "left_semi")
            joined = joined.unionByName(
                hot_df.join(broadcast(hot_entries), conditions, how)
            )
        return joined.drop(*on)


def build_key_lookup(df: DataFrame, key: str) -> Lookup:
    """Build a lookup from the distinct non-null values of a column."""
    return Lookup.measure(df.select(key).dropna().distinct())


def flag_by_keys(df: DataFrame, keys: Lookup, key: str, flag_col: str) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's ``key`` is in the lookup."""
    flagged = _listed(keys, key).narrow(
        lambda keys_df: keys_df.withColumn(flag_col, lit(True))
    )
    return flagged.join(df, {"_listed": col(key)}).fillna(False, [flag_col])


def select_by_keys(df: DataFrame, keys: Lookup, key: str) -> DataFrame:
    """Return rows whose ``key`` is in the lookup (semi join)."""
    return _listed(keys, key).join(df, {"_listed": col(key)}, "left_semi")


def delete_by_keys(df: DataFrame, keys: Lookup, key: str) -> DataFrame:
    """Drop rows whose ``key`` is in the lookup (anti join). Rows with a null key are kept."""
    return _listed(keys, key).join(df, {"_listed": col(key)}, "left_anti")


def find_existing_keys(large_df: DataFrame, keys: Lookup, key: str) -> Lookup:
    """Build a lookup for checking which keys exist in ``large_df``, where ``key`` is unique.

    An anti or outer join from the small side would shuffle every key of the large table. For a
    small key set, this only needs a scan. For a large key set, the shuffle is cheaper.
    """
    if not keys.is_small:
        return Lookup(large_df.select(key), is_small=False)
    return Lookup.measure(select_by_keys(large_df.select(key), keys, key))


def full_join_large_tables(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join two large tables on a key that is unique in each.

    Also joining on the key's hash speeds up Spark's prefix sort, since most IDs share a prefix.
    Tables bucketed by the key should be joined directly instead, which avoids the shuffle.
    """
    right = right.withColumn(key, col(key).cast(left.schema[key].dataType))
    left, right = (side.withColumn("_digest", xxhash64(key)) for side in (left, right))
    return left.join(right, ["_digest", key], "full").drop("_digest")


def full_join(large_df: DataFrame, changes: Lookup, key: str) -> DataFrame:
    """Full outer join on a unique key, avoiding a shuffle when ``changes`` can be broadcast."""
    if not changes.is_small:
        return full_join_large_tables(large_df, changes.rows, key)
    renamed = changes.narrow(lambda df: df.withColumnRenamed(key, "_listed"))
    unmatched = delete_by_keys(
        changes.rows, find_existing_keys(large_df, changes, key), key
    )
    joined = renamed.join(large_df, {"_listed": col(key)})
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _size_aggregates(df: DataFrame) -> dict[str, Column]:
    row_bytes = lit(_ROW_BYTES) + _cell_bytes(df.schema, col)
    return {"rows": count("*"), "bytes": zeroifnull(F.sum(row_bytes))}


def _cell_bytes(schema: StructType, get_column: Callable[[str], Column]) -> Column:
    size = lit(_CELL_BYTES * len(schema)).cast("long")
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += zeroifnull(octet_length(get_column(field.name)))
        elif isinstance(field.dataType, StructType):
            size += _cell_bytes(field.dataType, get_column(field.name).getField)
        elif isinstance(field.dataType, ArrayType | MapType):
            size += zeroifnull(octet_length(to_json(get_column(field.name))))
    return size


def _listed(keys: Lookup, key: str) -> Lookup:
    return keys.narrow(lambda df: df.select(col(key).alias("_listed")))
