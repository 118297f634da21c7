"""Test sketches against exact results, and models against holdout data or their definitions."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, date_add, explode, lit, sequence

from salesprep.functions.labels import nullify_missing_label
from salesprep.models import allocation, missing_labels, naive_bayes
from salesprep.models.allocation import allocate_rows
from salesprep.models.forecast import (
    REVENUE_FORECAST,
    backtest_forecast,
    forecast_revenue,
)
from salesprep.operators import sketches
from salesprep.queries import estimates
from salesprep.queries import shared_sql as sql
from salesprep.schema import LABEL_COLUMNS, SALES_SCHEMA
from salesprep.sources.inline import inline_table
from salesprep.sources.tables import read_table
from tests.support import (
    to_multiset,
    connect_duckdb,
    record_size_estimates,
    rows,
    sale,
    write_parquet,
)

MISSING_LABELS = (None, "Unknown", "Unspecified")


@pytest.fixture(scope="module")
def large(data_root):
    return data_root / "sf0.1"


@pytest.mark.parametrize("folder", ["sf0.1", "awkward"], indirect=True)
def test_approx_distinct_orders_are_within_five_percent(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT coalesce(left(transaction_date::TEXT, width), 'all'), count(DISTINCT transaction_id)
        FROM (SELECT *, unnest([10, 7, NULL]) AS width FROM {sql.parse_rows("till_export")})
        WHERE transaction_id <> '' AND transaction_date IS NOT NULL
        GROUP BY ALL""")

    estimated = dict(rows(estimates.approx_distinct_orders(spark, str(folder))))

    assert estimated == pytest.approx(dict(exact.fetchall()), rel=0.05, abs=2)


def test_sketches_merge_over_date_range_and_ignore_duplicates_and_partitioning(spark):
    day = date_add(lit(date(2023, 1, 1)), (col("id") / 20_000).cast("int"))
    df = spark.range(0, 60_000, numPartitions=1).select(
        day.alias("d"), col("id") % 30_000
    )
    df = df.toDF("d", "key")
    original = sketches.build_daily_sketches(df, "d", "key")
    duplicated = sketches.build_daily_sketches(df.union(df).repartition(5), "d", "key")

    assert to_multiset(sketches.estimate_distinct_by_period(original)) == to_multiset(
        sketches.estimate_distinct_by_period(duplicated)
    )
    two_day_df = sketches.estimate_distinct_between(
        original, date(2023, 1, 2), date(2023, 1, 3)
    )
    assert two_day_df.first().estimate == pytest.approx(30_000, rel=0.05)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, large):
    totals = defaultdict(list)
    predicate = f"{sql.is_known_label('item')} AND total_spent IS NOT NULL"
    query = f"SELECT item, total_spent FROM till_ledger WHERE {predicate} ORDER BY total_spent"
    for item, total in connect_duckdb(large).sql(query).fetchall():
        totals[item].append(total)
        totals[None].append(total)

    quantiles = rows(estimates.approx_spend_quantiles(spark, str(large)))

    assert len(quantiles) == 5 * len(totals)
    for item, pct, size, estimate in quantiles:
        min_rank = bisect_left(totals[item], estimate) + 1
        max_rank = bisect_right(totals[item], estimate)
        tolerance = 0.001 * size + 1
        assert size == len(totals[item])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= size * pct / 100 <= max_rank + tolerance
        )


def apply_allocation_step(patterns, estimated):
    """Allocate each pattern's count to its matching cells in proportion to their estimates."""
    allocated = Counter()
    for pattern, count in patterns.items():
        cells = [
            c
            for c in estimated
            if all(p in (None, label) for p, label in zip(pattern, c))
        ]
        total_weight = sum(estimated[cell] for cell in cells)
        allocated.update(
            {cell: count * estimated[cell] / total_weight for cell in cells}
        )
    return dict(allocated)


@pytest.mark.parametrize("folder", ["sf0.01", "awkward"], indirect=True)
def test_allocated_orders_are_a_fixed_point(spark, folder):
    ledger = connect_duckdb(folder).table("till_ledger")
    patterns = Counter(
        tuple(None if label in MISSING_LABELS else label for label in row)
        for row in ledger.select("item, payment_method, location").fetchall()
    )

    cells = rows(estimates.allocate_unknown_orders(spark, str(folder)))

    assert {c[:3]: c[3] for c in cells} == {
        p: n for p, n in patterns.items() if None not in p
    }
    estimated = {cell[:3]: cell[4] for cell in cells}
    assert estimated == pytest.approx(
        apply_allocation_step(patterns, estimated), rel=1e-10
    )


def test_allocation_converges_when_nearly_all_rows_are_incomplete(spark):
    counts = [
        ("a", "x", 1),
        ("a", "y", 3),
        ("a", None, 400_000),
        ("b", "x", 2),
        ("c", None, 9),
    ]
    counts_df = inline_table(spark, counts, "kind string, place string, n int")
    labels_df = counts_df.withColumn("n", explode(sequence(lit(1), "n"))).drop("n")

    estimated = {row[:2]: row[3] for row in rows(allocate_rows(labels_df))}

    assert estimated == pytest.approx(
        {("a", "x"): 100_001, ("a", "y"): 300_003, ("b", "x"): 2}
    )


def test_blockwise_allocation_converges_to_same_fixed_point(spark):
    rng = random.Random(5)
    data = [(rng.choice("abcdef"), rng.choice([*"xyz", None])) for _ in range(2000)]
    labels_df = inline_table(
        spark, [*data, (None, "x"), (None, None)], "kind string, place string"
    )

    single_block, multi_block = (
        {row[:2]: row[3] for row in rows(allocate_rows(labels_df, patterns_per_block))}
        for patterns_per_block in (1000, 13)
    )

    assert multi_block == pytest.approx(single_block, rel=1e-7)


def test_ledger_allocation_converges_in_four_blocks_with_bounded_state(
    spark, data_root, monkeypatch
):
    ledger_df = read_table(spark, str(data_root / "sf0.1"), "till_ledger")
    labels_df = ledger_df.select(
        *(nullify_missing_label(col(name)).alias(name) for name in LABEL_COLUMNS)
    )
    single_block = {row[:3]: row[4] for row in rows(allocate_rows(labels_df))}
    sizes = record_size_estimates(monkeypatch, allocation)

    multi_block = rows(allocate_rows(labels_df, labels_df.distinct().count() // 4 + 1))

    assert {row[:3]: row[4] for row in multi_block} == pytest.approx(
        single_block, rel=1e-7
    )
    # The initial state is smaller than later ones because its uniform values compress well.
    assert len(sizes) > 5 and max(sizes) < 1.1 * sizes[1]


def test_forecast_starts_after_last_trading_day_despite_outlier_date(
    spark, tmp_path, caplog
):
    def revenue(item, day):
        return {"Tea": 10, "Cake": 30}[item] * (2 if day.weekday() == 5 else 1)

    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(128)]
    sales = [
        sale(
            f"{item}{day}",
            item=item,
            total_spent=Decimal(revenue(item, day)),
            transaction_date=day,
        )
        for item in ("Tea", "Cake")
        for day in days[:100]
    ]
    sales.append(sale("typo", item="Pie", transaction_date=date(2032, 1, 2)))
    write_parquet(tmp_path / "till_ledger.parquet", sales, SALES_SCHEMA)

    forecasts = rows(estimates.forecast_coming_weeks(spark, str(tmp_path)))

    expected = {
        (item, day): revenue(item, day)
        for item in ("Tea", "Cake")
        for day in days[100:]
    }
    assert {row[:2]: row[2] for row in forecasts} == pytest.approx(expected)
    assert "1 stray dates" in caplog.text and "only" not in caplog.text
    forecast_revenue(read_table(spark, str(tmp_path), "till_ledger"))
    assert "only 1 of the 28 days" in caplog.text


def test_naive_bayes_sums_evidence_and_ignores_unseen_values(spark):
    schema = "shop string, hint string, yes boolean"
    train_df = inline_table(
        spark, [("s", "up", True), ("s", "down", False)] * 20, schema
    )
    features = {"hint": col("hint")}
    model = naive_bayes.train(train_df, col("yes"), col("shop"), features)
    expected = {
        ("s", "up"): 0.75,
        ("s", "down"): 0.25,
        ("s", None): 0.5,
        ("new", "up"): 0.5,
    }
    test_df = inline_table(spark, expected, "shop string, hint string")

    scored_df = naive_bayes.score(test_df, model, col("shop"), features, "chance")

    assert {row[:2]: row[2] for row in rows(scored_df)} == pytest.approx(expected)


@pytest.mark.parametrize(
    ("choice", "label", "candidates", "baseline_by"),
    [
        (missing_labels.channel_choice, "location", "['In-store', 'Takeaway']", "item"),
        (
            missing_labels.staple_choice,
            "item",
            "MAP {3: ['Cake', 'Juice'], 4: ['Sandwich', 'Smoothie']}[price_per_unit]",
            "location",
        ),
    ],
)
def test_predictions_beat_the_baseline(
    spark, store, large, choice, label, candidates, baseline_by
):
    cases = connect_duckdb(large).sql(f"""
        SELECT transaction_id, {label}, {candidates} AS pair, {baseline_by},
            coalesce(transaction_date >= DATE '2023-07-01', false)
        FROM till_ledger WHERE pair IS NOT NULL""")
    train_counts, expected = Counter(), {}
    for key, actual, pair, group, is_holdout in cases.fetchall():
        if actual in pair and not is_holdout:
            train_counts[group, actual] += 1
        elif actual in (*pair, *MISSING_LABELS):
            expected[key] = (actual if actual in pair else None, pair, group)

    ledger_df = read_table(spark, str(large), "till_ledger")
    result = missing_labels.predict_label(
        store, ledger_df, choice(), estimates.HOLDOUT_START_DATE
    ).collect()

    assert to_multiset((r.transaction_id, r.actual) for r in result) == to_multiset(
        (key, case[0]) for key, case in expected.items()
    )
    assert all(row.predicted in expected[row.transaction_id][1] for row in result)
    assert all(0 < row.second_chance < 1 for row in result)
    is_correct = [row.predicted == row.actual for row in result if row.actual]
    baseline = mean(
        actual == pair[train_counts[group, pair[1]] > train_counts[group, pair[0]]]
        for actual, pair, group in expected.values()
        if actual
    )
    assert len(is_correct) >= 1000 and mean(is_correct) > baseline + 0.03
    assert store.snapshot().records[f"{label}_predictions"] == pytest.approx(
        {
            "held_out_rows": len(is_correct),
            "accuracy": mean(is_correct),
            "baseline_accuracy": baseline,
        }
    )
    priors_df = store.read(f"{label}_model").filter(col("feature") == naive_bayes.PRIOR)
    assert sum(row.rows for row in priors_df.collect()) == train_counts.total()


def test_models_learn_synthetic_pattern_without_holdout_leakage(spark, tmp_path):
    train_date = date(2023, 6, 30)
    holdout_date = estimates.HOLDOUT_START_DATE

    def make_sale(key, item, location, day, price=3):
        fields = {"item": item, "location": location, "payment_method": None}
        return sale(
            key, price_per_unit=price and Decimal(price), transaction_date=day, **fields
        )

    # Training includes undated sales but must exclude the many contradictory holdout sales.
    pattern = [("Cake", "In-store"), ("Juice", "Takeaway")]
    train_rows = [
        make_sale(f"{item} {i}", item, location, day)
        for item, location in pattern
        for i, day in enumerate([train_date, None, date(1900, 1, 1)] * 10)
    ]
    holdout_rows = [
        make_sale(f"late {i}", "Cake", "Takeaway", holdout_date) for i in range(200)
    ]
    # The misspellings are synthetic test data.
    edge_cases = [
        make_sale("no item", "Unspecified", "Takeaway", None),
        make_sale("no channel", "Juice", None, None),
        make_sale("neither", None, "Unknown", None, price=4),
        make_sale("nothing", None, None, None, price=None),
        make_sale("misspelt", "Jiuce", "takeaway", holdout_date),
    ]
    write_parquet(
        tmp_path / "till_ledger.parquet",
        train_rows + holdout_rows + edge_cases,
        SALES_SCHEMA,
    )

    items = rows(estimates.predict_missing_item(spark, str(tmp_path)))
    channels = rows(estimates.predict_missing_channel(spark, str(tmp_path)))

    assert {row[0]: row[2:4] for row in items} == {
        **{row[0]: ("Cake", "Juice") for row in holdout_rows},
        "no item": (None, "Juice"),
        "neither": (None, "Sandwich"),
    }
    assert all(0.5 <= row[4] < 1 for row in items)
    assert {row[0]: row[1:3] for row in channels} == {
        **{row[0]: ("Takeaway", "In-store") for row in holdout_rows},
        **dict.fromkeys(["no channel", "neither", "nothing"], (None, "Takeaway")),
    }


def test_backtest_covers_every_training_item_on_every_test_day(spark, awkward):
    revenue = Counter()
    for _, item, _, _, total, _, _, day in (
        connect_duckdb(awkward).table("till_ledger").fetchall()
    ):
        if item not in MISSING_LABELS and day not in (None, date(1900, 1, 1)):
            revenue[item, day] += total or 0
    days = [max(day for _, day in revenue) - timedelta(days=lag) for lag in range(28)]
    items = {item for item, day in revenue if day < days[-1]}

    result = rows(estimates.forecast_daily_revenue(spark, str(awkward)))

    expected = [(item, day, revenue[item, day]) for item in items for day in days]
    assert to_multiset(row[:3] for row in result) == to_multiset(expected)
    assert all(math.isfinite(row[3]) for row in result)


def test_forecast_beats_weekday_median_baseline(spark, store, large):
    daily_totals = connect_duckdb(large).sql(f"""
        SELECT item, transaction_date, coalesce(sum(total_spent), 0) FROM till_ledger
        WHERE {sql.is_known_label("item")} AND {sql.HAS_KNOWN_DATE} GROUP BY ALL""")
    revenue = Counter(
        {(item, day): total for item, day, total in daily_totals.fetchall()}
    )
    start = max(day for _, day in revenue) - timedelta(days=27)
    items = {item for item, day in revenue if day < start}
    test_keys = [
        (item, start + timedelta(days=offset)) for item in items for offset in range(28)
    ]

    def predict_baseline(item, day):
        first_week_day = start + timedelta(days=(day - start).days % 7)
        return median(
            revenue[item, first_week_day - timedelta(weeks=lag)] for lag in range(1, 9)
        )

    result = backtest_forecast(
        store, read_table(spark, str(large), "till_ledger")
    ).collect()

    assert to_multiset(row[:3] for row in result) == to_multiset(
        (*key, revenue[key]) for key in test_keys
    )
    error = sum(abs(row.forecast_revenue - float(row.actual_revenue)) for row in result)
    baseline_error = sum(
        abs(float(predict_baseline(*key)) - float(revenue[key])) for key in test_keys
    )
    assert error < baseline_error
    assert store.snapshot().records[REVENUE_FORECAST] == pytest.approx(
        {"error": error, "baseline_error": baseline_error}
    )


@pytest.mark.parametrize("held_out_days", [0, 7])
def test_forecast_preserves_weekly_seasonality_despite_outlier_week(
    spark, held_out_days
):
    by_weekday = [0, 10, 10, 20, 20, 50, 40]
    days = [date(2023, 1, 2) + timedelta(days=offset) for offset in range(70)]
    totals = {
        day: by_weekday[day.weekday()] * (9 if day in days[-7:] else 1) for day in days
    }
    sales = [
        sale(str(day), transaction_date=day, total_spent=Decimal(total))
        for day, total in totals.items()
        if total
    ]

    result = forecast_revenue(
        inline_table(spark, sales, SALES_SCHEMA), 7, held_out_days
    ).collect()

    assert len(result) == 7
    for row in result:
        assert row.forecast_revenue == pytest.approx(
            by_weekday[row.transaction_date.weekday()]
        )
        assert row.actual_revenue == totals.get(row.transaction_date)
