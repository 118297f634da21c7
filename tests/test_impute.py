import random
import statistics
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from salesprep.operators.impute import fill_with_mean, fill_with_median
from salesprep.operators.quantiles import group_quantiles
from salesprep.sources.inline import inline_table
from tests.support import to_multiset

IMPUTATION_CASES = [
    (fill_with_mean, statistics.mean),
    (fill_with_median, statistics.median),
]


@pytest.mark.parametrize(("fill", "statistic"), IMPUTATION_CASES)
def test_imputes_nulls_with_exact_group_statistic(spark, any_size, fill, statistic):
    rng = random.Random(2)
    groups = {
        f"{size}/{spread}": [
            Decimal(rng.randint(-spread, spread)) / 100 for _ in range(size)
        ]
        for size in (0, 1, 2, 3, 4, 9, 10)
        for spread in (2, 500, 10**9)
    }
    all_values = [value for values in groups.values() for value in values]
    non_null_rows = [
        (group, value) for group, values in groups.items() for value in values
    ]
    null_rows = [(group, None) for group in (*groups, None)]
    df = inline_table(
        spark, non_null_rows + null_rows, "kind string, amount decimal(10,2)"
    )

    imputed_df = fill(df, ["amount"], by=col("kind"))

    def expected(group):
        return statistic(groups.get(group) or all_values).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )

    assert to_multiset(imputed_df) == to_multiset(
        [(*row, 0) for row in non_null_rows]
        + [(group, expected(group), 1) for group, _ in null_rows]
    )


@pytest.mark.parametrize("fill", [fill_with_mean, fill_with_median])
def test_global_imputation_rounds_half_away_from_zero_and_skips_all_null_column(
    spark, fill
):
    df = inline_table(spark, [(-1, None), (-2, None), (None, None)], "a int, b int")
    assert to_multiset(fill(df, ["a", "b"])) == to_multiset(
        [(-1, None, 0), (-2, None, 0), (-2, None, 1)]
    )


def test_group_quantiles_match_exact_order_statistics(spark, any_size):
    rng = random.Random(6)
    data = [
        (
            rng.choice([None, "a", "a", "b"]),
            rng.choice([None, rng.randint(-spread, spread)]),
        )
        for spread in (1, 5000, 2**31 - 1)
        for _ in range(100)
    ] + [("one", 7), ("two", 999), ("two", 1000), ("none", None)]
    df = inline_table(spark, data, "kind string, amount int")
    percentiles = (1, 25, 50, 99, 100)

    expected = []
    for group in (None, "a", "b", "one", "two"):
        values = sorted(v for k, v in data if v is not None and group in (None, k))
        for pct in percentiles:
            rank, remainder = divmod(len(values) * pct, 100)
            low = values[rank - (remainder == 0)]
            high = values[min(rank, len(values) - 1)]
            expected.append((group, pct, len(values), low, high))
    assert to_multiset(
        group_quantiles(df, "kind", "amount", percentiles)
    ) == to_multiset(expected)
