"""Test that downstream consumers find exactly one complete, validated extract at the output path."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from salesprep.errors import DataQualityError
from salesprep.plans import extracts
from salesprep.plans.extracts import export_for_dashboard, read_extract, refresh_extract
from salesprep.schema import SALE_COLUMNS, SALES_SCHEMA
from salesprep.sources import files
from salesprep.sources.inline import inline_table
from tests.support import (
    Stopped,
    to_multiset,
    rows,
    rows_read_by,
    sale,
    stop,
    write_parquet,
)


@pytest.fixture
def sales(spark):
    return lambda *records: inline_table(spark, records, SALES_SCHEMA)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "dashboard")


@pytest.mark.parametrize("file_format", extracts.FILE_FORMATS)
def test_refresh_overwrites_extract_but_rejects_duplicate_ids(
    spark, sales, path, file_format
):
    assert refresh_extract(sales(sale("old")), path, file_format).accepted
    extra_column_df = sales(sale("new")).selectExpr("'x' AS outcome", "*")
    assert refresh_extract(extra_column_df, path, file_format).accepted

    result = refresh_extract(sales(sale("a"), sale("a")), path, file_format)

    assert result == (False, "repeats of a transaction_id: expected 0, found 1")
    assert rows(read_extract(spark, path, file_format)) == [sale("new")]
    assert spark.read.load(path, file_format, header=True).columns == list(SALE_COLUMNS)


def test_export_overwrites_extract_only_if_control_totals_match(
    spark, sales, path, monkeypatch
):
    sales_df = sales(sale("a", item=None, transaction_date=date(1900, 1, 1)))
    expected = [sale("a", item="Unknown", transaction_date=None)]

    extract_df = export_for_dashboard(sales_df, path)
    assert rows(export_for_dashboard(extract_df, path)) == expected

    monkeypatch.setattr(extracts, "_extract", lambda df: df.limit(0))
    with pytest.raises(DataQualityError, match="totals of the extract"):
        export_for_dashboard(sales_df, path)
    assert rows(read_extract(spark, path)) == expected


@pytest.mark.parametrize("file_format", extracts.FILE_FORMATS)
def test_refresh_scans_source_and_staged_extract_once_each(
    spark, tmp_path, path, file_format
):
    ledger_path = tmp_path / "ledger.parquet"
    write_parquet(ledger_path, [sale(str(i)) for i in range(100)], SALES_SCHEMA)

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", path)
    try:
        assert refresh_extract(
            spark.read.parquet(str(ledger_path)), path, file_format
        ).accepted
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    assert rows_read_by(spark, job_group=path) == 200


@pytest.mark.parametrize("file_format", extracts.FILE_FORMATS)
@pytest.mark.parametrize(
    "content",
    [
        [],
        [sale(None), sale(None), sale("")],
        [sale("a", quantity=None, total_spent=None)],
    ],
)
def test_accepts_empty_input_null_ids_and_null_amounts(
    spark, sales, path, file_format, content
):
    assert refresh_extract(sales(*content), path, file_format).accepted
    assert to_multiset(read_extract(spark, path, file_format)) == to_multiset(content)


@pytest.mark.parametrize("amount", ["quantity", "total_spent"])
def test_corrupted_amounts_fail_control_total_check(sales, path, monkeypatch, amount):
    original_write_csv = extracts.write_csv

    # Simulate data corruption during the write.
    def write_zeros(df, output_dir):
        original_write_csv(df.withColumn(amount, lit(0)), output_dir)

    monkeypatch.setattr(extracts, "write_csv", write_zeros)

    result = refresh_extract(sales(sale("a"), sale("a")), path, "csv")

    assert result.reason.startswith("totals of the extract")


def test_accepts_valid_extract_when_metrics_are_double_counted(sales, monkeypatch):
    sales_df = sales(sale("a"))
    original_with_totals = extracts.with_control_totals

    # Simulate task re-execution after executor loss.
    def double_count_totals(df, metrics):
        duplicated_df, observed_totals = original_with_totals(df.union(df), metrics)
        duplicated_df.collect()
        return df, observed_totals

    monkeypatch.setattr(extracts, "with_control_totals", double_count_totals)

    extracts._validate_extract(extracts.control_totals(sales_df), sales_df)


@pytest.mark.parametrize(("renames", "survivor"), [(0, "old"), (1, "new"), (2, "new")])
def test_extract_is_recoverable_after_interrupted_overwrite(
    spark, sales, path, monkeypatch, renames, survivor
):
    export_for_dashboard(sales(sale("old")), path)
    side_effects = iter([*[files.rename] * renames, stop])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "rename", lambda *args: next(side_effects)(*args))
        export_for_dashboard(sales(sale("new")), path)

    assert not refresh_extract(sales(sale("a"), sale("a")), path).accepted

    assert rows(read_extract(spark, path)) == [sale(survivor)]


def test_export_does_not_overwrite_unrelated_directory(sales, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")

    with pytest.raises(FileExistsError, match="other than an extract"):
        export_for_dashboard(sales(sale("a")), str(tmp_path))

    assert [entry.name for entry in tmp_path.iterdir()] == ["notes.txt"]
