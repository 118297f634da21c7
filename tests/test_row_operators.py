"""Tests for filters, column transformations and comparisons on non-sales schemas."""

import pytest
from pyspark.sql.functions import col

from salesprep.errors import DataQualityError
from salesprep.operators import changes, columns, duplicates, filters, ranking
from salesprep.operators.constraints import count_violations, enforce_constraints
from salesprep.operators.headers import normalize_headers
from salesprep.operators.profile import profile_text
from salesprep.sources.inline import inline_table
from tests.support import to_multiset, rows


@pytest.fixture
def table(spark):
    data = [
        (1, "x", 10),
        (2, None, 20),
        (3, "ERROR", None),
        (4, None, None),
        (5, "Unknown", 30),
    ]
    return inline_table(spark, data, "id int, word string, size int")


@pytest.mark.parametrize(
    ("operator", "arguments", "ids"),
    [
        (filters.rows_by_value, ("size", [10, 30, 40]), [1, 5]),
        (filters.rows_in_range, ("size", 20, 30), [2, 5]),
        (filters.rows_in_range, ("size", 20, 30, [10, 20]), [2]),
        (filters.rows_matching_any, ({"word": "x", "size": 20},), [1, 2]),
        (filters.rows_like, ("size", "2%"), [2]),
        (filters.rows_any_null, (["word", "size"],), [2, 3, 4]),
        (filters.rows_all_null, (["word", "size"],), [4]),
        (filters.dirty_rows, (["word"],), [2, 3, 4, 5]),
        (filters.fillable_rows, ("word", ["id", "size"]), [2]),
        (filters.delete_marker_rows, (["word"],), [1, 2, 4, 5]),
        (filters.exclude_placeholders, (["word"],), [1, 3]),
    ],
)
def test_filters(table, operator, arguments, ids):
    assert [row.id for row in table.transform(operator, *arguments).collect()] == ids


def test_filter_computed_treats_null_as_false(table):
    condition = col("size") > 10
    assert rows(filters.filter_computed(table, condition)) == rows(
        table.filter(condition)
    )


@pytest.mark.parametrize(("how", "ids"), [("any", [1]), ("all", [1, 2, 3, 5])])
def test_drop_incomplete_returns_dropped_row_count(table, how, ids):
    valid_df, dropped_count = filters.drop_incomplete(table, ["word"], ["size"], how)
    assert ([row.id for row in valid_df.collect()], dropped_count) == (
        ids,
        5 - len(ids),
    )


def test_update_where_evaluates_assignments_against_original_values(table):
    updated_df = columns.update_where(
        table, col("size") == 10, {"size": col("id"), "id": 0}
    )
    assert rows(updated_df) == [(0, "x", 1), *rows(table)[1:]]


def test_dry_run_counts_changes_by_type(table):
    def apply_changes(df):
        df = columns.fill_unknown_labels(df, ["word"])
        df = columns.placeholder_to_null(df, {"size": 30})
        return columns.update_where(df, col("id") == 1, {"size": 11})

    counts_df = changes.count_changes(table, apply_changes, ["word", "size"])
    assert rows(counts_df) == [("word", 2, 0, 0), ("size", 0, 1, 1)]


def test_checksum_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def compute_checksum(*data):
        df = inline_table(spark, data, "a int, b int")
        return df.agg(changes.checksum(df.columns)).first()[0]

    baseline = compute_checksum((1, None), (2, 3))
    assert compute_checksum((2, 3), (1, None)) == baseline
    assert compute_checksum((None, 1), (2, 3)) != baseline
    assert compute_checksum((1, None), (2, 3), (2, 3)) != baseline


def test_merge_versions_fills_nulls_and_flags_conflicts(spark):
    versions = [
        *[("copies", 1, 2)] * 2,
        *[("gaps", 1, None), ("gaps", None, 2), ("gaps", None, None)],
        *[("clash", 1, 2), ("clash", 1, 3), (None, 1, 2), (None, 3, 4)],
    ]
    df = inline_table(spark, versions, "id string, a int, b int")
    merged_df = duplicates.merge_versions(df, "id")
    assert to_multiset(merged_df) == to_multiset(
        [("gaps", 1, 2, 3, ""), ("clash", 1, None, 2, "b")]
    )


def test_constraints_support_arbitrary_columns(table):
    assert to_multiset(
        count_violations(table, "word", {"word": 5}, not_null=["size"])
    ) == to_multiset(
        [
            ("word_unique", 0, True),
            ("word_not_null", 2, False),
            ("size_not_null", 2, False),
            ("word_length", 1, False),
        ]
    )
    enforce_constraints(table, "id", {})
    with pytest.raises(DataQualityError, match="'id_unique': 5"):
        enforce_constraints(table.union(table), "id", {})


def test_profile_text_supports_arbitrary_string_columns(table):
    assert rows(profile_text(table, ["word"])) == [("word", 5, 2, 0, 1, 1, 0, 3, 7)]


def test_normalize_headers_strips_byte_order_mark(table):
    raw_df = table.toDF("ï»¿Transaction ID", '\ufeff "Price-per  Unit" ', "Qty.")
    normalized_df = normalize_headers(raw_df, {"qty": "quantity"})
    assert normalized_df.columns == ["transaction_id", "price_per_unit", "quantity"]


def test_normalize_headers_disambiguates_empty_and_duplicate_names(table):
    raw_df = table.toDF("Total", "合計", "total!")
    assert normalize_headers(raw_df).columns == ["total", "column_2", "total_3"]


def test_top_k_per_group_uses_dense_rank_with_nulls_last(spark):
    scores = [("a", 9), ("a", 9), ("a", 5), ("a", 1), ("b", -1), ("b", None)]
    df = inline_table(spark, scores, "team string, points int")
    ranked_df = ranking.top_k_per_group(df, ["team"], "points", 2, "rank")
    assert to_multiset(ranked_df) == to_multiset(
        [("a", 9, 1), ("a", 9, 1), ("a", 5, 2), ("b", -1, 1), ("b", None, 2)]
    )


def test_filter_above_average_excludes_values_equal_to_average(table):
    assert [
        row.id for row in ranking.filter_above_average(table, "size").collect()
    ] == [5]
