"""Discover functional dependencies between columns, for use in filling missing values.

Each operator first reduces the table to its distinct value pairs. Rows where either value is null
provide no evidence of a dependency and are excluded.
"""

from collections.abc import Sequence
from decimal import Decimal
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    sort_array,
    stack,
    struct,
    when,
)

from salesprep.operators.filters import filter_computed
from salesprep.operators.joins import Lookup
from salesprep.operators.reshape import column_name
from salesprep.sources.inline import inline_table


def list_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return each key's distinct values as a ``value_count`` and an ascending ``value_list``."""
    ordered = sort_array(collect_list(value)).cast("array<string>")
    return (
        _distinct_non_null_pairs(df, key, value)
        .groupBy(key)
        .agg(
            count("*").alias("value_count"),
            array_join(ordered, ", ").alias("value_list"),
        )
    )


def learn_lookup(df: DataFrame, key: str, value: str) -> DataFrame:
    """Build a key-value lookup from the keys that map to exactly one distinct value."""
    return (
        _distinct_non_null_pairs(df, key, value)
        .groupBy(key)
        .agg(F.min(value).alias(value), count("*").alias("_values"))
        .filter(col("_values") == 1)
        .drop("_values")
    )


def functional_dependency(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return the :func:`learn_lookup` result with ``key_count`` and ``value_is_unique`` added.

    These give the number of keys in the lookup and whether only one key maps to the value.
    """
    lookup = Lookup.measure(learn_lookup(df, key, value))
    value_uniqueness = lookup.narrow(
        lambda lookup_df: lookup_df.groupBy(col(value).alias("_value")).agg(
            (count("*") == 1).alias("value_is_unique")
        )
    )
    with_key_count = lookup.rows.withColumn(
        "key_count", lit(lookup.row_count).cast("long")
    )
    return value_uniqueness.join(with_key_count, {"_value": col(value)})


def dominant_values(
    df: DataFrame,
    key: str,
    value: str,
    min_rows: int = 5,
    min_share: Decimal = Decimal("0.9"),
    weight: Column | int = 1,
) -> DataFrame:
    """Map each key to its mode if that value covers at least ``min_share`` of its non-null rows.

    ``known_rows`` counts a key's rows with a non-null value and must be at least ``min_rows``.
    ``value_rows`` counts rows with the dominant value, and ``fillable_rows`` those with a null.
    ``weight`` is the number of rows that each input row represents.
    """
    pair_counts = df.groupBy(key, value).agg(F.sum(lit(weight)).alias("rows"))
    row_count = col("rows")
    has_value = isnotnull(value)
    return (
        filter_computed(pair_counts, isnotnull(key))
        .groupBy(key)
        .agg(
            F.max(when(has_value, struct(row_count.alias("value_rows"), value))).alias(
                "top"
            ),
            F.sum(when(has_value, row_count).otherwise(0)).alias("known_rows"),
            F.sum(when(has_value, 0).otherwise(row_count)).alias("fillable_rows"),
        )
        .select(key, f"top.{value}", "top.value_rows", "known_rows", "fillable_rows")
        .filter(col("known_rows") >= min_rows)
        .filter(col("value_rows") >= col("known_rows") * min_share)
    )


def measure_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure functional dependency strength for every ordered pair of same-type columns.

    ``row_count`` counts rows where both values are non-null, ``from_values`` the distinct values of
    the first column, and ``ambiguous_values`` those that map to multiple values of the second.
    ``agreeing_rows`` counts the rows that the best possible lookup would predict correctly.
    """
    pairs = list(combinations(range(len(columns)), 2))
    first_idx, second_idx = (
        get(lit(list(indices)), "pair_no") for indices in zip(*pairs)
    )
    # Aggregate value pairs map-side, since pairs repeat far more often than whole rows.
    # Each pair is counted once and reused for both directions.
    pair_counts = (
        df.select(array(*columns).alias("cells"))
        .withColumn("pair_no", explode(lit(list(range(len(pairs))))))
        .select(
            "pair_no",
            get("cells", first_idx).alias("first"),
            get("cells", second_idx).alias("second"),
        )
        .dropna()
        .groupBy("pair_no", "first", "second")
        .agg(count("*").alias("rows"))
    )
    directions = stack(
        lit(2), first_idx, second_idx, "first", second_idx, first_idx, "second"
    )
    value_stats = (
        pair_counts.select("rows", directions.alias("from_no", "to_no", "from_value"))
        .groupBy("from_no", "to_no", "from_value")
        .agg(
            F.sum("rows").alias("rows"),
            count("*").alias("partners"),
            F.max("rows").alias("top"),
        )
        .select(
            column_name(columns, "from_no").alias("from_column"),
            column_name(columns, "to_no").alias("to_column"),
            "rows",
            "partners",
            "top",
        )
    )
    zero_counts = [
        (first, second, 0, 0, 0) for first, second in permutations(columns, 2)
    ]
    return (
        value_stats.unionByName(
            inline_table(df.sparkSession, zero_counts, value_stats.schema)
        )
        .groupBy("from_column", "to_column")
        .agg(
            F.sum("rows").alias("row_count"),
            count_if(col("partners") > 0).alias("from_values"),
            count_if(col("partners") > 1).alias("ambiguous_values"),
            F.sum("top").alias("agreeing_rows"),
        )
    )


def _distinct_non_null_pairs(df: DataFrame, key: str, value: str) -> DataFrame:
    return filter_computed(
        df.select(key, value).distinct(), isnotnull(key) & isnotnull(value)
    )
