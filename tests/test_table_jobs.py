"""Tests for table jobs: reported counts, failure safety and idempotency."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from salesprep.errors import DataQualityError
from salesprep.operators import reports
from salesprep.plans import ledger, maintenance, publishing, reporting, staging
from salesprep.plans.edits import Edit, edit_table
from salesprep.plans.ledger import LEDGER, REJECTED_DELIVERIES
from salesprep.plans.questions import run_query, save_query_result
from salesprep.schema import FEED_SCHEMA, MENU_SCHEMA, RAW_SCHEMA, SALES_SCHEMA
from salesprep.sources.inline import inline_table
from salesprep.sources.manifests import ManifestFolder
from salesprep.sources.store import TableStore
from tests.support import Stopped, to_multiset, raw_sale, rows, sale, stop


@pytest.fixture
def sales(spark):
    return lambda *records: inline_table(spark, records, SALES_SCHEMA)


@pytest.fixture
def feed(spark):
    noon = datetime(2023, 9, 8, 12)
    one_pm = datetime(2023, 9, 8, 13)
    messages = [
        (one_pm, raw_sale("old", location="Takeaway")),
        (noon, raw_sale("old", location="Too early")),
        (noon, raw_sale("new", item="First")),
        (noon, raw_sale(" new", item="Second")),
        (one_pm, raw_sale("new", item="x" * 21)),
        (noon, raw_sale(None)),
        (noon, raw_sale(None)),
    ]
    feed_rows = [
        (i, sent_at, one_pm, *fields) for i, (sent_at, fields) in enumerate(messages)
    ]
    return inline_table(spark, feed_rows, FEED_SCHEMA)


def test_staging_is_idempotent(spark, store):
    raw_df = inline_table(
        spark, [raw_sale(" ERROR ", item=" error", location="")] * 2, RAW_SCHEMA
    )
    expected = [raw_sale("ERROR", item=None, location="Unknown")] * 2

    assert rows(staging.stage_sales(store, raw_df)) == expected
    assert rows(staging.stage_sales(store, store.read(staging.STAGING))) == expected


def test_append_is_idempotent_and_double_load_is_recoverable(spark, store):
    raw_rows = [
        raw_sale("clean"),
        raw_sale("dirty", location="UNKNOWN"),
        raw_sale("odd", item="error"),
    ]
    staged_rows = rows(
        staging.stage_sales(store, inline_table(spark, raw_rows, RAW_SCHEMA))
    )
    second_load_df = inline_table(
        spark, [*raw_rows, raw_sale("raw only", item="")], RAW_SCHEMA
    )

    for _ in range(2):
        reordered_df = second_load_df.select(*reversed(second_load_df.columns))
        append_counts = maintenance.append_idempotent(
            store, staging.STAGING, reordered_df, "monday"
        )
        assert append_counts == {"rows_before": 3, "rows_after": 7}
    recovery_counts = staging.recover_double_load(store, store.read(staging.STAGING))

    assert to_multiset(store.read(staging.STAGING)) == to_multiset(
        [*staged_rows, raw_rows[2]]
    )
    assert store.read(staging.STAGING_BEFORE_RECOVERY).count() == 7
    assert to_multiset(store.read(staging.UNRECOVERED_IDS)) == to_multiset(
        [("odd", 2, 2), ("raw only", 1, 0)]
    )
    assert recovery_counts == {
        "input_rows": 7,
        "repeated_ids_before": 3,
        "marker_rows": 2,
        "surplus_copies": 1,
        "survivors": 4,
        "lost_ids": 1,
        "repeated_ids_after": 1,
    }


def test_append_rejects_schema_mismatch(spark, store, sales):
    store.replace("table", sales(sale("a")))
    for df in (
        sales(sale("b")).drop("item"),
        inline_table(spark, [raw_sale("b")], RAW_SCHEMA),
    ):
        with pytest.raises(ValueError, match="has the columns"):
            maintenance.append_idempotent(store, "table", df, "monday")


def test_reload_maps_columns_by_position_and_preserves_schema(spark, store):
    store.replace("table", inline_table(spark, [("old", "old")], "a string, b string"))
    source_df = inline_table(
        spark, [(Decimal("-0.5"), date(2023, 9, 8))], "b decimal(10,2), a date"
    )

    reloaded_df = maintenance.reload_table(store, "table", source_df)

    assert [row.asDict() for row in reloaded_df.collect()] == [
        {"a": "-0.50", "b": "2023-09-08"}
    ]
    with pytest.raises(ValueError, match="2 columns, the source 1"):
        maintenance.reload_table(store, "table", source_df.drop("a"))


def test_restore_recovers_table_and_rejects_checksum_mismatch(store, sales):
    store.replace("table", sales(sale("a"), sale("b", quantity=None)))

    totals_df = maintenance.run_restore_drill(store, "table", lambda df: df.dropna())

    assert {row.stage: row.row_count for row in totals_df.collect()} == {
        "original": 2,
        "edited": 1,
        "backup": 2,
        "restored": 2,
    }
    store.replace("table_backup", sales(sale("a"), sale("b")))
    with pytest.raises(DataQualityError, match="checksum"):
        maintenance.restore(store, "table")
    assert to_multiset(store.read("table")) == to_multiset(
        [sale("a"), sale("b", quantity=None)]
    )


def test_month_partitions_are_sorted_selectively_overwritten_and_pruned(store, sales):
    dates = [
        date(2023, 1, 5),
        date(2023, 2, 5),
        date(2023, 3, 5),
        date(1900, 1, 1),
        None,
    ]
    records = [
        sale(f"{d}{item}", item=item, transaction_date=d)
        for item in "cab"
        for d in dates
    ]
    maintenance.write_clustered(store, "table", sales(*records))

    def get_partition_paths():
        return {
            path.rpartition("=")[2]: Path(path)
            for path in store.snapshot().folders("table")
        }

    paths_before = get_partition_paths()
    assert sorted(paths_before) == ["2023-01", "2023-02", "2023-03", "undated"]
    for file in Path(store.root).rglob("*.parquet"):
        items = pq.ParquetFile(file).read()["item"].to_pylist()
        assert items == sorted(items)

    feb_sale = sale("new", transaction_date=dates[1])
    maintenance.write_clustered(
        store, "table", sales(feb_sale, records[0]), ["2023-02", "2023-03"]
    )
    assert {
        month
        for month, path in get_partition_paths().items()
        if paths_before[month] == path
    } == {
        "2023-01",
        "undated",
    }
    assert "2023-03" not in get_partition_paths()

    # Corrupt the other partitions to verify that partition pruning skips them.
    for file in [
        *paths_before["2023-01"].glob("*.parquet"),
        *paths_before["undated"].glob("*.parquet"),
    ]:
        file.write_bytes(b"not parquet")
    assert rows(store.read("table").filter("sale_month = '2023-02'")) == [
        (*feb_sale, "2023-02")
    ]


def test_every_row_is_published_quarantined_or_deduplicated(store, sales):
    valid_rows = [sale("a"), sale("b")]
    rejections = {
        sale("b", item="x" * 21): "item is too long",
        sale("c"): publishing.CONFLICT_REASON,
        sale("c", quantity=None): publishing.CONFLICT_REASON,
        sale(""): "transaction_id is missing",
    }

    for _ in range(2):
        counts = publishing.publish_sales(
            store, sales(*valid_rows, *rejections, sale("a"), sale("c"))
        )

        assert counts == {"published": 2, "quarantined": 4, "merged_copies": 2}
        assert (
            to_multiset(store.read("sales"))
            == to_multiset(store.read("sales_backup"))
            == to_multiset(valid_rows)
        )
        assert {
            row[:-1]: row[-1] for row in rows(store.read("rejected_sales"))
        } == rejections
    assert (
        store.spark.read.parquet(*store.snapshot().folders("sales")).schema
        == SALES_SCHEMA
    )
    maintenance.restore(store, "sales")


def test_invalid_or_interrupted_publish_leaves_table_unchanged(
    store, sales, monkeypatch
):
    store.replace("sales", sales(sale("old")))
    store.replace("candidate", sales(sale("a"), sale("a")))

    with pytest.raises(DataQualityError, match="transaction_id_unique"):
        publishing.publish_table(store, "candidate", "sales")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(ManifestFolder, "add", stop)
        publishing.publish_sales(store, sales(sale("new")))
    assert rows(store.read("sales")) == [sale("old")]

    publishing.publish_sales(store, sales(sale("new")))
    assert rows(store.read("sales")) == [sale("new")]


def test_insert_preserves_existing_files_and_is_idempotent(store, sales, feed):
    store.replace(LEDGER, sales(sale("old")))
    folders_before = store.snapshot().folders(LEDGER)

    assert rows(ledger.insert_new_sales(store, feed)) == [
        (*sale("new", item="First"), 2)
    ]
    assert rows(ledger.insert_new_sales(store, feed)) == []

    assert to_multiset(store.read(LEDGER)) == to_multiset(
        [sale("old"), sale("new", item="First")]
    )
    assert store.snapshot().folders(LEDGER)[:1] == folders_before
    assert sorted(
        row.delivery_id for row in store.read(REJECTED_DELIVERIES).collect()
    ) == [4, 5, 6]


def test_upsert_is_atomic_and_idempotent(store, sales, feed, monkeypatch):
    store.replace(LEDGER, sales(sale("old"), sale("other")))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(ledger, "enforce_constraints", stop)
        ledger.upsert_sales(store, feed)
    assert to_multiset(store.read(LEDGER)) == to_multiset([sale("old"), sale("other")])

    expected_rows = [
        sale("old", location="Takeaway"),
        sale("other"),
        sale("new", item="Second"),
    ]
    for expected_counts in ((1, 1, 1), (0, 0, 3)):
        ledger.upsert_sales(store, feed)

        counts = store.snapshot().records["upsert_sales"]
        assert (
            counts["inserted"],
            counts["updated"],
            counts["unchanged"],
        ) == expected_counts
        assert to_multiset(store.read(LEDGER)) == to_multiset(expected_rows)
        assert store.read(REJECTED_DELIVERIES).count() == 3


def test_delete_archives_rows_and_counts_unmatched_keys(spark, store, sales):
    store.replace(LEDGER, sales(sale("a"), sale("b")))
    ids_df = inline_table(
        spark, [("a",), ("a",), ("B",), (None,)], "transaction_id string"
    )

    assert ledger.delete_sales(store, ids_df) == {
        "remaining": 1,
        "deleted": 1,
        "unmatched_keys": 1,
    }
    assert ledger.delete_sales(store, ids_df) == {
        "remaining": 1,
        "deleted": 0,
        "unmatched_keys": 2,
    }
    assert rows(store.read(LEDGER)) == [sale("b")]
    assert rows(store.read(ledger.DELETED_SALES)) == [sale("a")]


def test_fill_from_menu_is_idempotent(spark, store, sales):
    store.replace(
        LEDGER, sales(sale("a", price_per_unit=None), sale("b", item="Unspecified"))
    )
    menu_df = inline_table(spark, [("Coffee", Decimal(2), None)], MENU_SCHEMA)

    for expected_columns in ({"price_per_unit", "item"}, {None}):
        result_df = ledger.fill_ledger_from_menu(store, menu_df)

        assert {row.filled_column for row in result_df.collect()} == expected_columns
        assert to_multiset(store.read(LEDGER)) == to_multiset([sale("a"), sale("b")])


def test_ledger_close_is_atomic_and_safe_to_rerun(
    spark, store, sales, feed, monkeypatch
):
    rows_before = [
        sale("old"),
        sale("gone", price_per_unit=None),
        sale("gap", price_per_unit=None),
    ]
    store.replace(LEDGER, sales(*rows_before))
    voided_ids_df = inline_table(spark, [("gone",), ("new",)], "transaction_id string")
    menu_df = inline_table(spark, [("Coffee", Decimal(2), None)], MENU_SCHEMA)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(ledger, "enforce_constraints", stop)
        ledger.close_ledger(store, feed, voided_ids_df, menu_df)
    assert list(store.snapshot()) == [LEDGER] and to_multiset(
        store.read(LEDGER)
    ) == to_multiset(rows_before)

    rows_after = [sale("old", location="Takeaway"), sale("gap")]
    for expected_backup, expected_counts in (
        (rows_before, (1, 1, 2, 1)),
        (rows_after, (1, 0, 1, 0)),
    ):
        counts = ledger.close_ledger(store, feed, voided_ids_df, menu_df)

        metrics = ("inserted", "updated", "deleted", "filled")
        assert tuple(counts[metric] for metric in metrics) == expected_counts
        assert to_multiset(store.read(LEDGER)) == to_multiset(rows_after)
        assert to_multiset(store.read("ledger_backup")) == to_multiset(expected_backup)
        assert to_multiset(store.read(ledger.DELETED_SALES)) == to_multiset(
            [rows_before[1], sale("new", item="Second")]
        )
        assert store.read(REJECTED_DELIVERIES).count() == 3


def test_edits_apply_sequentially_and_count_only_changed_rows(store, sales):
    rows_before = [
        sale("a", item="Tee"),
        sale("b", item="Tea", quantity=3),
        sale("c", item=None),
    ]
    store.replace(LEDGER, sales(*rows_before))
    edits = [
        Edit("item = 'Tee'", {"item": "'Tea'"}),
        Edit("item = 'Tea'", {"quantity": "'3'"}),
    ]

    assert edit_table(store, LEDGER, edits, dry_run=True) == [1, 1]
    assert list(store.snapshot()) == [LEDGER] and to_multiset(
        store.read(LEDGER)
    ) == to_multiset(rows_before)

    assert edit_table(store, LEDGER, edits) == [1, 1]
    assert to_multiset(store.read(LEDGER)) == to_multiset(
        [sale("a", item="Tea", quantity=3), *rows_before[1:]]
    )
    assert store.read(LEDGER).dtypes == sales().dtypes
    assert rows(store.read("ledger_edits")) == [("a", "1,2")]
    assert edit_table(store, LEDGER, edits) == [0, 0]


@pytest.mark.parametrize(
    ("values", "problem"),
    [
        ({"quantity": "item"}, "quantity is no int"),
        ({"transaction_id": "'a'"}, "id_unique"),
    ],
)
def test_failed_edit_leaves_table_unchanged(store, sales, values, problem):
    store.replace(LEDGER, sales(sale("a"), sale("b")))

    with pytest.raises(Exception, match=problem):
        edit_table(
            store, LEDGER, [Edit("true", {"location": "NULL"}), Edit("true", values)]
        )

    assert to_multiset(store.read(LEDGER)) == to_multiset([sale("a"), sale("b")])


def test_query_result_is_saved_untruncated_and_overwrite_requires_replace(
    spark, store, sales
):
    store.replace(LEDGER, sales(sale("a", item="x" * 999), sale("b", item="error")))
    query = "WITH own AS (TABLE ledger) SELECT clean(item) AS item, '{}' AS b FROM own -- all\n;"

    assert save_query_result(store, query, "answer") == 2
    store.replace(LEDGER, sales())
    with pytest.raises(ValueError, match="table answer already"):
        save_query_result(store, query, "answer")
    for invalid_sql in (
        "SELECT x FROM ledger",
        "DROP TABLE answer",
        "INSERT INTO ledger SELECT 1",
    ):
        with pytest.raises(AnalysisException):
            save_query_result(store, invalid_sql, "answer", replace=True)

    saved_df = run_query(
        TableStore(spark.newSession(), store.root), "SELECT * FROM Answer ORDER BY item"
    )
    assert rows(saved_df) == [(None, "{}"), ("x" * 999, "{}")]
    assert save_query_result(store, "SELECT 1 AS one", "answer", replace=True) == 1


def test_report_pack_is_overwritten_only_if_totals_reconcile(store, sales, monkeypatch):
    reporting.write_report_pack(store, sales(sale("a", quantity=5)))
    assert len(store.snapshot().folders(reporting.REPORT_PACK)) == 9
    report_rows = to_multiset(
        reporting.write_report_pack(store, sales(sale("a", item="Pie")))
    )
    assert ("revenue_by_category", "Other", 4) in report_rows
    assert not any(report == "large_orders_by_item" for report, _, _ in report_rows)

    original_item_sales = reports.item_sales
    monkeypatch.setattr(
        reports, "item_sales", lambda df: original_item_sales(df).limit(0)
    )
    with pytest.raises(DataQualityError, match="revenue of all items"):
        reporting.write_report_pack(store, sales(sale("a")))
    assert to_multiset(store.read(reporting.REPORT_PACK)) == report_rows


def test_daily_summary_refresh_writes_only_changed_days(store, sales):
    unchanged_day, updated_day, removed_day, new_day = (
        date(2023, 9, day) for day in (1, 2, 3, 4)
    )
    before_df = sales(
        *(
            sale(str(d.day), transaction_date=d)
            for d in (unchanged_day, updated_day, removed_day)
        )
    )
    after_df = sales(
        sale("1", transaction_date=unchanged_day),
        sale("2", transaction_date=updated_day, location=None),
        sale("3", transaction_date=new_day),
    )
    reporting.refresh_daily_summary(store, before_df)

    for days_written, refreshed in ((3, True), (0, False)):
        assert reporting.refresh_daily_summary(store, after_df) == days_written
        assert to_multiset(
            reporting.read_daily_summary(store.snapshot())
        ) == to_multiset(
            [
                (unchanged_day, 1, 2, 4, False),
                (updated_day, 1, 2, 4, refreshed),
                (new_day, 1, 2, 4, refreshed),
            ]
        )
