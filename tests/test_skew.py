"""Check that skew-aware operators match standard Spark results and spread work across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from salesprep.operators import constraints, duplicates
from salesprep.operators.joins import Lookup
from salesprep.operators.numbering import number_in_groups, number_rows
from salesprep.operators.skew import split_hot_keys
from salesprep.session import BROADCAST_BYTES, TASK_ROWS, session_settings
from salesprep.sources.inline import inline_table
from tests.support import to_multiset, physical_plan, rows, shuffled_columns


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about a third of the keys are ``hot`` and another third are null."""
    rng = random.Random(1)
    data = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(60)}"]),
            rng.choice([None, 1, 1, 2, 3]),
        )
        for _ in range(600)
    ]
    return inline_table(spark, data, "key string, value int")


def partition_sizes(df):
    return Counter(row[0] for row in df.select(spark_partition_id()).collect())


def test_split_hot_keys_preserves_rows_and_returns_disjoint_keys(skewed, as_if_huge):
    regular_df, hot_df = split_hot_keys(skewed, ["key"])

    assert to_multiset(regular_df) + to_multiset(hot_df) == to_multiset(skewed)
    assert {row.key for row in hot_df.collect()} == {"hot", None}
    assert not {row.key for row in regular_df.collect()} & {"hot", None}


def test_sampling_detects_hot_key_at_default_threshold(spark):
    id_col = col("id")
    df = spark.range(600_000).select(
        when(id_col % 3 == 0, -1).otherwise(id_col).alias("key")
    )

    assert split_hot_keys(df, ["key"])[1].count() == 200_000
    assert split_hot_keys(df.filter("key >= 0"), ["key"])[1] is None


def test_frequent_keys_are_not_hot_when_many_share_a_partition(spark, as_if_huge):
    df = spark.range(3000).select((col("id") % 30).alias("key"))
    assert split_hot_keys(df, ["key"])[1] is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, any_size, how):
    lookup_rows = [
        ("hot", "Hot"),
        ("k1", "One"),
        ("k2", None),
        ("unused", "Unused"),
        (None, "Null"),
    ]
    lookup_df = inline_table(spark, lookup_rows, "listed string, name string")

    joined_df = Lookup.measure(lookup_df).join(skewed, {"listed": col("key")}, how)

    expected_df = skewed.join(lookup_df, col("listed") == col("key"), how)
    assert to_multiset(joined_df) == to_multiset(expected_df.drop("listed"))


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed):
    def get_join_plan(name):
        lookup = Lookup.measure(
            inline_table(spark, [("hot", name)], "listed string, name string")
        )
        return physical_plan(lookup.join(skewed, {"listed": col("key")}))

    settings = {
        BROADCAST_BYTES.key: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        assert "BroadcastHashJoin" in get_join_plan("short")
        assert "Broadcast" not in get_join_plan("long" * 1000)


@pytest.mark.parametrize("measure", [Lookup.measure, Lookup.measure_stored])
@pytest.mark.parametrize("wrap", [col, struct, array])
def test_lookup_size_includes_nested_strings(spark, measure, wrap):
    def is_small(name):
        df = inline_table(spark, [(name,)], "name string")
        return measure(df.select(wrap("name").alias("wrapped"))).is_small

    with session_settings(spark, {BROADCAST_BYTES.key: "1000"}):
        assert (is_small("short"), is_small("long" * 1000)) == (True, False)


def test_rows_are_numbered_and_returned_in_order(skewed, any_size):
    order_by = [desc("value"), "key"]
    expected = [
        (row_number, *row)
        for row_number, row in enumerate(rows(skewed.orderBy(*order_by)), 1)
    ]
    assert rows(number_rows(skewed, order_by, "place")) == expected


def test_identical_rows_are_numbered_across_multiple_partitions(spark, any_size):
    duplicates_df = spark.range(0, 900, numPartitions=9).select(
        lit("same").alias("key")
    )

    numbered_df = number_rows(duplicates_df, ["key"], "place")

    assert sorted(row.place for row in numbered_df.collect()) == list(range(1, 901))
    assert max(partition_sizes(numbered_df).values()) <= 450


def test_number_in_groups_matches_window_row_number(skewed, any_size):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value"))
    numbered_df = number_in_groups(skewed, ["key"], ["value"], "place")
    assert to_multiset(numbered_df) == to_multiset(
        skewed.withColumn("place", row_number)
    )


@pytest.mark.parametrize("key_type", ["string", "double"])
def test_find_redundant_rows_shuffles_once_without_helper_columns(spark, key_type):
    df = spark.range(50).withColumn("key", (col("id") % 7).cast(key_type))
    assert shuffled_columns(duplicates.find_redundant_rows(df, ["key"], ["id"])) == [
        ["id", "key"]
    ]


def test_compressible_groups_are_not_coalesced_into_one_partition(spark):
    df = spark.range(4000).withColumn("key", col("id") % 400)
    assert (
        max(
            partition_sizes(
                duplicates.find_redundant_rows(df, ["key"], ["id"])
            ).values()
        )
        <= 1000
    )


def test_find_redundant_rows_distinguishes_null_from_empty_and_keeps_duplicate_ids(
    spark, any_size
):
    groups = [(None, None), ("", None), (None, ""), ("", ""), ("x", None), (None, "x")]
    data = [(key, *group) for group in groups for key in ("b", "a", None, "a")]
    df = inline_table(
        spark, [*data, ("c", "x", "x")], "id string, one string, two string"
    )

    redundant_df = duplicates.find_redundant_rows(df, ["one", "two"], ["id"])

    assert to_multiset(redundant_df) == to_multiset(
        (key, *group, row_number)
        for group in groups
        for row_number, key in enumerate("aab", 2)
    )
    assert (
        rows(duplicates.find_redundant_rows(df.limit(0), ["one", "two"], ["id"])) == []
    )


def test_hot_key_is_numbered_across_multiple_partitions(spark, as_if_huge):
    hot_df = spark.range(900).withColumn("key", lit("hot"))
    assert (
        max(
            partition_sizes(number_in_groups(hot_df, ["key"], ["id"], "place")).values()
        )
        <= 450
    )


def test_count_versions_counts_distinct_eligible_rows_per_key(skewed, any_size):
    row_counts = to_multiset(skewed)
    version_counts = Counter(key for key, value in row_counts if value is not None)

    counts_df = duplicates.count_versions(skewed, "key", isnotnull("value"))

    assert to_multiset(counts_df) == to_multiset(
        (*row, count, version_counts[row[0]]) for row, count in row_counts.items()
    )


@pytest.mark.parametrize("size", [2000, 8000])
def test_aggregation_partition_size_stays_bounded_as_input_grows(spark, size):
    df = spark.range(size).select(col("id").cast("string").alias("key"))

    with session_settings(
        spark, {TASK_ROWS.key: "500", "spark.sql.shuffle.partitions": "2"}
    ):
        version_partition_sizes = partition_sizes(
            duplicates.count_versions(df, "key", lit(True))
        )
        key_partition_sizes = partition_sizes(constraints._key_counts(df, "key"))

    assert version_partition_sizes.total() == key_partition_sizes.total() == size
    assert max(*version_partition_sizes.values(), *key_partition_sizes.values()) <= 600


def test_key_violations_count_hot_and_regular_duplicates_but_not_nulls(
    skewed, any_size
):
    keys = [key for key, _ in rows(skewed) if key is not None]

    assert constraints.count_key_violations(skewed, "key") == {
        "key_unique": len(keys) - len(set(keys))
    }
    assert constraints.count_key_violations(skewed.limit(0), "key") == {"key_unique": 0}


def test_keep_first_applies_group_limit_before_shuffle(skewed):
    deduplicated_df = duplicates.keep_first(skewed, ["key"], [desc("value")])

    assert "row_number(), 1, Partial" in physical_plan(deduplicated_df)
    assert to_multiset(deduplicated_df) == to_multiset(
        skewed.groupBy("key").agg(F.max("value"))
    )
