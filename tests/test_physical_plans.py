"""Query plan checks for performance properties that results on small tables cannot reveal."""

import re

import pytest
from pyspark.sql.functions import col

from salesprep.operators import spelling
from salesprep.operators.cleaning import clean_sales, normalize_labels
from salesprep.operators.duplicates import split_duplicate_counts
from salesprep.operators.filters import filter_computed
from salesprep.operators.repair_review import clean_with_trace
from salesprep.plans.cleaning import ANY_DATE_RULES
from salesprep.queries import reports
from salesprep.queries.catalog import all_queries
from salesprep.schema import LABEL_COLUMNS
from salesprep.session import session_settings
from salesprep.sources.tables import read_table
from tests.support import physical_plan

REPORTS = {
    name: query.run for name, query in all_queries().items() if query.topic == "reports"
}

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
COMPILED_METHOD_LIMIT = 8000


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def raw(spark, data_dir):
    return read_table(spark, data_dir, "till_export")


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_in_jvm_and_aggregates_before_shuffle(spark, data_dir, name):
    plan = physical_plan(REPORTS[name](spark, data_dir))

    assert not re.search("Python|Cartesian|NestedLoop", plan)
    for above_scan in plan.split("FileScan")[:-1]:
        assert "HashAggregate" in above_scan.rpartition("Exchange")[2]


def test_report_prunes_columns_and_pushes_down_filters(spark, data_dir, capsys):
    reports.orders_by_weekday(spark, data_dir).explain("formatted")

    plan = capsys.readouterr().out
    assert "ReadSchema: struct<item:string,transaction_date:date>" in plan
    assert "Not(In(item, [Unknown,Unspecified]))" in plan
    assert "Not(EqualTo(transaction_date,1900-01-01))" in plan


def test_large_order_filter_is_pushed_down_to_parquet(spark, data_dir, capsys):
    reports.large_orders_by_item(spark, data_dir).explain("formatted")
    assert "In(quantity, [4,5])" in capsys.readouterr().out


def test_cleaning_uses_single_scan_without_shuffle_or_join(raw):
    plan = physical_plan(clean_sales(raw))
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Join|Python", plan)


def test_filter_on_repaired_columns_parses_each_field_once(raw):
    filtered_df = filter_computed(clean_sales(raw), col("quantity") > 1)
    assert physical_plan(filtered_df).count("RLIKE") == 4


def deep_cleaning(raw, menu):
    corrected_df = spelling.correct_spelling(
        normalize_labels(raw), LABEL_COLUMNS, spelling.build_sales_vocabulary(menu)
    )
    return split_duplicate_counts(clean_sales(corrected_df, ANY_DATE_RULES))


@pytest.mark.parametrize("clean", [deep_cleaning, lambda raw, _: clean_with_trace(raw)])
def test_generated_methods_stay_below_jit_size_limit(
    spark, data_dir, raw, capsys, clean
):
    # Disable AQE because an adaptive plan has no generated code until it is executed.
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        clean(raw, read_table(spark, data_dir, "menu")).explain("codegen")

    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < COMPILED_METHOD_LIMIT
