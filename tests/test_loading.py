"""Tests for the CSV-to-dashboard pipeline. All inputs, including malformed lines, are synthetic."""

import gzip
from datetime import date
from pathlib import Path

import pytest

from salesprep.errors import DataQualityError
from salesprep.plans import end_to_end, loading
from salesprep.plans.cleaning import CLEANED_SALES, clean_new_rows
from salesprep.plans.end_to_end import run_csv_to_dashboard
from salesprep.plans.loading import (
    LOADED_FILES,
    MALFORMED_LINES,
    RAW_SALES,
    load_exports,
)
from salesprep.rules import CleaningRules
from salesprep.schema import LINE_ARCHIVE_SCHEMA, RAW_SCHEMA, SALE_COLUMNS
from salesprep.session import session_settings
from salesprep.sources import csv_exports, csv_tables
from salesprep.sources.inline import inline_table
from salesprep.sources.store import TableStore, Update
from tests.support import (
    Stopped,
    to_multiset,
    physical_plan,
    raw_sale,
    rows,
    sale,
    stop,
)

HEADER = "\ufeffTransaction ID,Item,Qty.,Price,Total,Payment,Location,Date"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def make_csv_line(transaction_id, **fields):
    return ",".join(raw_sale(transaction_id, **fields))


def write_export_file(directory, name, *lines, line_end="\n"):
    (directory / name).write_bytes(
        "".join(line + line_end for line in (HEADER, *lines)).encode()
    )


def test_preserves_raw_values_and_quarantines_malformed_lines(store, inbox):
    name = "till [1] + 100%.csv"
    malformed_lines = {
        make_csv_line("c", transaction_date='"9/8/2023'): csv_exports.BAD_QUOTE,
        make_csv_line("d") + ",extra": csv_exports.BAD_FIELD_COUNT,
        "  ": csv_exports.BAD_FIELD_COUNT,
    }
    valid_lines = [
        make_csv_line(" a ", item='"Soup, ""Large"""', quantity=""),
        make_csv_line("#b", location='""'),
    ]
    write_export_file(
        inbox,
        name,
        valid_lines[0],
        "",
        *malformed_lines,
        valid_lines[1],
        line_end="\r\n",
    )

    load_exports(store, str(inbox))

    assert to_multiset(store.read(RAW_SALES)) == to_multiset(
        [
            (name, *raw_sale(" a ", item='Soup, "Large"', quantity="")),
            (name, *raw_sale("#b", location="")),
        ]
    )
    assert to_multiset(store.read(MALFORMED_LINES)) == to_multiset(
        (name, reason, line) for line, reason in malformed_lines.items()
    )
    assert rows(store.read(LOADED_FILES)) == [(name, 6, 1, 3, 2)]


def test_loads_compressed_exports_and_skips_incomplete_uploads(store, inbox):
    (inbox / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n\n{make_csv_line('a')}".encode())
    )
    write_export_file(inbox, ".uploading.csv", make_csv_line("b"))
    write_export_file(inbox, "_uploading.csv", make_csv_line("c"))

    load_exports(store, str(inbox))

    assert rows(store.read(RAW_SALES)) == [("packed.csv.gz", *raw_sale("a"))]
    assert rows(store.read(LOADED_FILES)) == [("packed.csv.gz", 2, 1, 0, 1)]


def test_drops_only_header_when_file_spans_multiple_partitions(spark, inbox):
    write_export_file(inbox, "long.csv", *(make_csv_line(str(i)) for i in range(100)))

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        records = csv_exports.read_exports(spark, [str(inbox / "long.csv")]).collect()

    assert sorted(int(row.transaction_id) for row in records) == list(range(100))


def test_large_archived_file_unpacks_into_parts_and_loads_as_one_file(
    spark, store, tmp_path
):
    lines = [HEADER, *(make_csv_line(str(i)) for i in range(9))]
    archive = [("a.csv", line_no, line) for line_no, line in enumerate(lines, 1)]
    df = inline_table(
        spark, archive[::-1], "file_name string, line_no long, line_text string"
    )

    csv_exports.unpack_archive(df, str(tmp_path / "unpacked"), lines_per_part=4)
    load_exports(store, str(tmp_path / "unpacked"))

    parts = sorted((tmp_path / "unpacked").rglob("part-*.txt"))
    assert len(parts) == 3
    assert parts[0].read_text("utf-8").splitlines() == lines[:4]
    assert rows(store.read(LOADED_FILES)) == [("a.csv", 9, 0, 0, 9)]


def test_treats_only_first_line_as_header_even_if_blank(spark, store, inbox):
    for name, header in {
        "empty.csv": "",
        "spaces.csv": "  ",
        "sale.csv": make_csv_line("a"),
    }.items():
        (inbox / name).write_text(
            f"{header}\n{make_csv_line('a')}\n{make_csv_line('b')}\n"
        )
    (inbox / "nothing.csv").touch()

    single_task_conf = {"spark.sql.files.minPartitionNum": "1"}
    with session_settings(
        spark, single_task_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        load_exports(store, str(inbox))

    assert to_multiset(store.read(RAW_SALES).select("transaction_id")) == {
        ("a",): 3,
        ("b",): 3,
    }
    assert (
        physical_plan(csv_exports.read_exports(spark, [str(inbox)])).count("FileScan")
        == 1
    )


def test_unpack_archive_preserves_long_non_ascii_file_name(spark, store, tmp_path):
    name = "Продажи кофейни на Невском за январь, " * 3 + ".csv"
    archive_df = inline_table(
        spark, [(name, 1, ""), (name, 2, make_csv_line("a"))], LINE_ARCHIVE_SCHEMA
    )

    csv_exports.unpack_archive(archive_df, str(tmp_path / "un packed"))
    load_exports(store, str(tmp_path / "un packed"))

    assert rows(store.read(RAW_SALES)) == [(name, *raw_sale("a"))]


@pytest.mark.parametrize("loaded_in_between", [False, True])
def test_rejects_duplicate_file_name_across_directories(
    store, inbox, loaded_in_between
):
    for subdir in ("d1", "d2"):
        if subdir == "d2" and loaded_in_between:
            load_exports(store, str(inbox))
        (inbox / subdir).mkdir()
        write_export_file(inbox / subdir, "sales.csv", make_csv_line(subdir))

    with pytest.raises(
        DataQualityError, match=r"\['d1', 'd2'\] share the name 'sales.csv'"
    ):
        load_exports(store, str(inbox))

    (inbox / "d2" / "sales.csv").rename(inbox / "d2" / "more sales.csv")
    load_exports(store, str(inbox))
    assert sorted(row.transaction_id for row in store.read(RAW_SALES).collect()) == [
        "d1",
        "d2",
    ]


def test_lists_input_directory_once_across_batches(store, inbox, monkeypatch):
    calls = []
    original_list = csv_exports.list_exports
    monkeypatch.setattr(
        csv_exports, "list_exports", lambda *a: calls.append(a) or original_list(*a)
    )
    for name in "abc":
        write_export_file(inbox, f"{name}.csv", make_csv_line(name))

    assert (load_exports(store, str(inbox), files_per_batch=1), len(calls)) == (3, 1)


def test_positional_load_flags_reordered_columns_and_header_load_maps_them(
    spark, store, inbox, caplog
):
    rows_by_file = {
        "plain.csv": [SALE_COLUMNS, raw_sale("a")],
        "swapped.csv": [
            ("Till", *SALE_COLUMNS[::-1]),
            ("7", *raw_sale("b")[::-1]),
            ("cut",),
            ("",),
        ],
        "twice.csv": [(*SALE_COLUMNS, "Qty."), (*raw_sale("c"), "2"), ("",)],
    }
    for name, file_rows in rows_by_file.items():
        (inbox / name).write_text("".join(",".join(row) + "\n" for row in file_rows))

    positional_store = TableStore(spark, f"{store.root}-by-position")
    load_exports(positional_store, str(inbox))
    loading.load_exports_by_header(store, str(inbox))

    assert "2 exports have an unusual header" in caplog.text
    for target_store, is_rejected in ((positional_store, False), (store, True)):
        headers_df = target_store.read(loading.EXPORT_HEADERS).select(
            "file_name", "is_standard", "refused"
        )
        assert sorted(rows(headers_df)) == [
            ("plain.csv", True, False),
            ("swapped.csv", False, False),
            ("twice.csv", False, is_rejected),
        ]
    assert to_multiset(store.read(RAW_SALES).select(*SALE_COLUMNS)) == to_multiset(
        map(raw_sale, "ab")
    )
    assert to_multiset(
        store.read(MALFORMED_LINES).select("file_name", "reason")
    ) == to_multiset(
        [
            ("swapped.csv", csv_exports.BAD_FIELD_COUNT),
            ("twice.csv", loading.INVALID_HEADER_REASON),
        ]
    )
    assert ("", "twice.csv", 2, 1, 1, 0) in to_multiset(store.read(LOADED_FILES))


def test_loads_each_file_exactly_once_across_restarts_and_new_files(
    spark, store, inbox, monkeypatch
):
    assert load_exports(store, str(inbox)) == 0
    for name in "abc":
        write_export_file(inbox, f"{name}.csv", make_csv_line(name))
    assert load_exports(store, str(inbox), max_files=1) == 1

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Update, "compact", stop)
        load_exports(store, str(inbox))
    assert store.read(RAW_SALES).count() == store.read(LOADED_FILES).count() == 1

    write_export_file(inbox, "0.csv")
    reopened_store = TableStore(spark, store.root)
    assert load_exports(reopened_store, str(inbox), files_per_batch=2) == 3
    assert sorted(row.transaction_id for row in store.read(RAW_SALES).collect()) == [
        "a",
        "b",
        "c",
    ]
    assert ("0.csv", 0, 0, 0, 0) in to_multiset(store.read(LOADED_FILES))

    files_before = set(Path(store.root).rglob("*"))
    assert load_exports(reopened_store, str(inbox)) == 0
    assert set(Path(store.root).rglob("*")) == files_before


def test_pipeline_resumes_after_failure_in_each_stage(spark, store, inbox, monkeypatch):
    lines = [
        make_csv_line("a"),
        make_csv_line("b", total_spent=""),
        make_csv_line("c"),
        make_csv_line("c", item="Tea"),
        make_csv_line(""),
        "x",
    ]
    write_export_file(inbox, "first.csv", *lines)

    def run_pipeline():
        return run_csv_to_dashboard(spark, str(inbox), store.root)

    committed_versions = {}
    for stage in ("clean_new_rows", "publish_sales", "export_for_dashboard"):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(end_to_end, stage, stop)
            run_pipeline()
        snapshot = store.snapshot()
        committed_versions = {
            table: snapshot.version(table) for table in snapshot
        } | committed_versions

    expected = [(date(2023, 9, 1), "Coffee", 2, 4, 8)]
    assert rows(run_pipeline()) == expected
    snapshot = store.snapshot()
    assert {
        table: snapshot.version(table) for table in committed_versions
    } == committed_versions
    assert snapshot.records["stage:load"]["rows"][loading.MALFORMED_LINES] == 1

    write_export_file(inbox, "sent again.csv", *lines)
    assert rows(run_pipeline()) == expected
    counts = store.snapshot().records["stage:publish"]["rows"]
    assert counts == {"published": 2, "quarantined": 3, "merged_copies": 5}


def test_cleaning_is_incremental_until_rules_change(spark, store):
    def append_raw_sales(*records):
        with store.update() as transaction:
            transaction.append(RAW_SALES, inline_table(spark, records, RAW_SCHEMA))

    append_raw_sales(raw_sale("a", item=""), raw_sale("b"))
    assert [clean_new_rows(store, RAW_SALES) for _ in range(2)] == [2, 0]
    append_raw_sales(raw_sale("c"))
    assert clean_new_rows(store, RAW_SALES) == 1
    assert to_multiset(store.read(CLEANED_SALES)) == to_multiset(map(sale, "abc"))

    assert clean_new_rows(store, RAW_SALES, CleaningRules()) == 3
    assert to_multiset(store.read(CLEANED_SALES)) == to_multiset(
        [sale("a", item="Unknown"), sale("b"), sale("c")]
    )


def test_loads_arbitrary_csv_as_string_columns(spark, inbox):
    (inbox / "other.csv").write_text('ï»¿Order No,"Net, EUR"\n007,\n', "utf-8")
    df = csv_tables.load_csv_as_text(spark, str(inbox / "other.csv"))
    assert [row.asDict() for row in df.collect()] == [
        {"order_no": "007", "net_eur": ""}
    ]


def test_load_csv_as_text_rejects_or_quarantines_malformed_lines(spark, store, inbox):
    malformed_lines = ["B,Tea,2", make_csv_line("C") + ",ninth"]
    write_export_file(inbox, "sales.csv", make_csv_line("A"), "", *malformed_lines)

    with pytest.raises(DataQualityError, match="wrong number of fields"):
        csv_tables.load_csv_as_text(spark, str(inbox))
    valid_df = csv_tables.load_csv_as_text(
        spark, str(inbox), lambda df: store.replace("bad", df)
    )

    assert rows(valid_df) == [raw_sale("A")]
    assert (
        sorted(row.line_text for row in store.read("bad").collect()) == malformed_lines
    )
    (inbox / "other.csv").write_text("a,b\n")
    with pytest.raises(DataQualityError, match="needs one header"):
        csv_tables.load_csv_as_text(spark, str(inbox))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        None,
        "",
        " padded ",
        'a "b", c',
        "two\nlines",
        "back\\slash",
        "\\",
        "#",
        "🍰",
    ]
    df = inline_table(
        spark, [(value, None) for value in values], "text string, day date"
    )

    csv_tables.write_csv(df, str(tmp_path / "out"))

    assert to_multiset(
        csv_tables.read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == to_multiset(df)
