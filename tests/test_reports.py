"""Tests for report sort order, which unordered comparisons miss, and cross-report consistency."""

from datetime import date

import pytest

from salesprep.operators.reports import distinct_order_kpis, distinct_orders_by_period
from salesprep.queries import reports
from salesprep.queries.dashboard import slicer_cube
from salesprep.queries.profiling import ledger_overview
from salesprep.schema import SALES_SCHEMA
from salesprep.sources.inline import inline_table
from tests.support import rows, sale


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    ("report", "measure"),
    [
        (reports.item_sales, "revenue"),
        (reports.units_by_item, "units"),
        (reports.above_average_items, "revenue"),
        (reports.large_orders_by_item, "order_count"),
        (reports.share_by_location, "revenue_pct"),
        (reports.share_by_payment, "revenue_pct"),
        (reports.revenue_by_day, "revenue"),
        (reports.revenue_by_month, "revenue"),
        (reports.orders_by_weekday, "orders"),
        (reports.orders_by_month, "orders"),
    ],
)
def test_report_is_sorted_descending_with_nulls_last(spark, data_dir, report, measure):
    values = [row[measure] for row in report(spark, data_dir).collect()]

    non_null_values = [value for value in values if value is not None]
    assert len(non_null_values) > 1
    assert values[: len(non_null_values)] == sorted(non_null_values, reverse=True)


def test_sales_trend_is_sorted_chronologically(spark, data_dir):
    periods = [row[:2] for row in rows(reports.sales_trend(spark, data_dir))]
    assert periods == sorted(periods)


def test_revenue_shares_sum_to_100_percent(spark, data_dir):
    shares = reports.share_by_payment(spark, data_dir).collect()
    assert sum(row.revenue_pct for row in shares) == pytest.approx(100, abs=1e-5)


def test_each_cube_grouping_set_sums_to_ledger_row_count(spark, data_dir):
    order_counts = {}
    for row in slicer_cube(spark, data_dir).collect():
        grouping_set = tuple(value is not None for value in row[:5])
        order_counts[grouping_set] = order_counts.get(grouping_set, 0) + row.orders

    assert (
        list(order_counts.values())
        == [ledger_overview(spark, data_dir).first().row_count] * 32
    )


def test_orders_are_counted_by_distinct_id_when_ids_are_duplicated(spark):
    data = [
        sale("a"),
        sale("a"),
        sale("a", transaction_date=date(2023, 9, 9)),
        sale("b"),
    ]
    sales_df = inline_table(spark, [*data, sale("c", item="Unknown")], SALES_SCHEMA)

    assert rows(distinct_order_kpis(sales_df)) == [(16, 2, 8, 8.0, 2.0)]
    assert rows(distinct_orders_by_period(sales_df, "weekday")) == [
        ("Friday", 2),
        ("Saturday", 1),
    ]
    assert rows(distinct_orders_by_period(sales_df, "month")) == [("September", 2)]
