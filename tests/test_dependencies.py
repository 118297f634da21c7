"""Tests for measuring functional dependencies between columns from value-pair counts."""

from itertools import permutations

from salesprep.operators.dependencies import measure_dependencies
from salesprep.sources.inline import inline_table
from tests.support import to_multiset, shuffled_columns

COLUMNS = ("item", "price", "note")
SCHEMA = "item string, price string, note string"


def test_does_not_shuffle_full_rows(spark):
    df = inline_table(spark, [("tea", "2", "hot")], SCHEMA)

    shuffles = shuffled_columns(measure_dependencies(df, COLUMNS))

    assert len(shuffles) == 3
    assert not any(set(COLUMNS) <= set(shuffle_columns) for shuffle_columns in shuffles)


def test_counts_duplicates_and_empty_strings_but_ignores_nulls(spark, any_size):
    complete_rows = [("tea", "2")] * 3 + [
        ("tea", "2.0"),
        ("", "2"),
        ("cake", ""),
        ("bun", ""),
    ]
    rows_with_nulls = [("tea", None), (None, "2"), (None, None)]
    df = inline_table(
        spark, [(*row, None) for row in complete_rows + rows_with_nulls], SCHEMA
    )

    assert to_multiset(measure_dependencies(df, COLUMNS)) == to_multiset(
        [
            ("item", "price", 7, 4, 1, 6),
            ("price", "item", 7, 3, 2, 5),
            *(
                (*pair, 0, 0, 0, 0)
                for pair in permutations(COLUMNS, 2)
                if "note" in pair
            ),
        ]
    )


def test_empty_table_returns_zeros_for_every_pair(spark):
    result_df = measure_dependencies(inline_table(spark, [], SCHEMA), COLUMNS)
    assert to_multiset(result_df) == to_multiset(
        (*pair, 0, 0, 0, 0) for pair in permutations(COLUMNS, 2)
    )
