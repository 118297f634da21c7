import json
from datetime import date, datetime
from pathlib import Path

import pytest

from salesprep.cli import main
from salesprep.errors import DataQualityError
from salesprep.plans.ledger import LEDGER
from salesprep.plans.reporting import REPORT_PACK, read_daily_summary
from salesprep.queries.catalog import all_queries
from salesprep.schema import FEED_SCHEMA, MENU_SCHEMA, RAW_SCHEMA, SALES_SCHEMA
from tests.support import to_multiset, raw_sale, rows, sale, write_parquet


@pytest.fixture
def feed(tmp_path):
    noon = datetime(2023, 9, 8, 12)
    raw_sales = [raw_sale("a", location="n/a"), raw_sale("new")]
    deliveries = [(i, noon, noon, *fields) for i, fields in enumerate(raw_sales)]
    write_parquet(tmp_path / "feed" / "0.parquet", deliveries, FEED_SCHEMA)
    return str(tmp_path / "feed")


@pytest.fixture
def adopted(store, tmp_path):
    write_parquet(tmp_path / "sales.parquet", [sale("a"), sale("b")], SALES_SCHEMA)
    main(["adopt", str(tmp_path / "sales.parquet"), store.root])
    return store


def test_list_prints_every_query_with_description(capsys):
    main(["list"])

    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert {entry[0] for entry in entries if len(entry) == 2} == set(all_queries())


def test_query_writes_result_to_output_path(spark, data_root, tmp_path):
    output = str(tmp_path / "result")
    main(["query", "orders_by_weekday", str(data_root / "sf0.001"), "--output", output])
    assert spark.read.parquet(output).count() == 7


def test_profile_dashboard_and_publish_commands_process_csv(
    spark, store, tmp_path, capsys
):
    export = tmp_path / "exports" / "monday.csv"
    export.parent.mkdir()
    lines = [SALES_SCHEMA.names, raw_sale("a", item="ERROR"), raw_sale("b")]
    export.write_text("\n".join(map(",".join, lines)))

    def run_cli(*args):
        main(args)
        return capsys.readouterr().out.replace(" ", "")

    assert "|item|2|0|0|1|0|0|2|6|" in run_cli("profile", str(export))
    assert "|2023-09-01|Coffee|2|4|8.00|" in run_cli(
        "dashboard", str(export.parent), store.root
    )
    assert '"added":2' in run_cli(
        "publish", str(export.parent), str(tmp_path / "public")
    )
    assert "|2|" in run_cli(
        "sql", str(tmp_path / "public"), "SELECT count(*) FROM public_sales"
    )


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err


def test_status_reports_table_row_counts(spark, store, capsys):
    store.replace("numbers", spark.range(3))
    main(["status", store.root])
    assert json.loads(capsys.readouterr().out)["tables"]["numbers"]["rows"] == 3


def test_ledger_merge_void_restore_and_report_commands(adopted, feed, tmp_path):
    rules = tmp_path / "rules.json"
    voided = tmp_path / "voided.txt"
    rules.write_text('{"markers": ["n/a"]}')
    voided.write_text(" b \n\nnever sold\n")

    main(["merge", feed, adopted.root, "--insert-only"])
    assert to_multiset(adopted.read(LEDGER)) == to_multiset(
        [sale("a"), sale("b"), sale("new")]
    )

    main(["backup", adopted.root])
    main(["merge", feed, adopted.root, "--rules", str(rules)])
    main(["void", str(voided), adopted.root])
    assert to_multiset(adopted.read(LEDGER)) == to_multiset(
        [sale("a", location="Unknown"), sale("new")]
    )
    assert adopted.snapshot().records["delete_sales"]["unmatched_keys"] == 1

    main(["restore", adopted.root])
    main(["report", adopted.root])
    assert ("headline_kpis", "orders", 3) in to_multiset(adopted.read(REPORT_PACK))
    assert rows(read_daily_summary(adopted.snapshot())) == [
        (date(2023, 9, 8), 3, 6, 12, True)
    ]


def test_ledger_close_edit_export_and_sql_commands(
    spark, adopted, feed, tmp_path, capsys
):
    voided, edits, menu = (
        tmp_path / name for name in ("voided.txt", "edits.json", "menu.parquet")
    )
    voided.write_text("b\n")
    edits.write_text(
        json.dumps([{"where": "location = 'n/a'", "set": {"location": "NULL"}}])
    )
    write_parquet(menu, [], MENU_SCHEMA)
    extract = str(tmp_path / "extract")
    output = str(tmp_path / "answer")

    main(["close", feed, str(voided), str(menu), adopted.root])
    main(["edit", str(edits), adopted.root])
    main(["export", adopted.root, extract])
    query = "SELECT id FROM ledger, range(100)"
    main(
        [
            "sql",
            adopted.root,
            query,
            "--save-as",
            "kept",
            "--output",
            output,
            "--format",
            "csv",
        ]
    )

    assert "1. 1 rows where location = 'n/a'" in capsys.readouterr().out
    assert to_multiset(spark.read.parquet(extract)) == to_multiset(
        [sale("a", location="Unknown"), sale("new")]
    )
    assert (
        adopted.read("kept").count()
        == spark.read.csv(output, header=True).count()
        == 200
    )


def test_adopt_rejects_existing_ledger_duplicate_keys_and_wrong_types(
    adopted, tmp_path
):
    duplicates_path = tmp_path / "doubled.parquet"
    untyped_path = tmp_path / "untyped.parquet"
    write_parquet(duplicates_path, [sale("a"), sale("a")], SALES_SCHEMA)
    write_parquet(untyped_path, [raw_sale("a")], RAW_SCHEMA)

    with pytest.raises(ValueError, match="has a ledger already"):
        main(["adopt", str(duplicates_path), adopted.root])
    with pytest.raises(DataQualityError, match="transaction_id_unique"):
        main(["adopt", str(duplicates_path), str(tmp_path / "other")])
    with pytest.raises(DataQualityError, match="another type: .'quantity'"):
        main(["adopt", str(untyped_path), str(tmp_path / "other")])


def test_streaming_jobs_can_share_feed_and_store(adopted, feed):
    for job in ("clean", "upsert", "replays", "revenue", "quality", "alerts"):
        main(["follow", feed, adopted.root, job])

    snapshot = adopted.snapshot()
    assert {
        name: snapshot.row_count(name) for name in snapshot if snapshot.row_count(name)
    } == {
        "ledger": 2,
        "clean_deliveries": 2,
        "latest_sales_versions": 2,
        "messages": 2,
        "daily_revenue": 1,
        "hourly_quality": 1,
        "duplicate_alerts_versions": 1,
    }


def test_sql_reads_only_latest_rows_of_keyed_table(store, feed, capsys):
    main(["follow", feed, store.root, "upsert"])
    later = datetime(2023, 9, 9)
    write_parquet(
        Path(feed) / "1.parquet", [(9, later, later, *raw_sale("a"))], FEED_SCHEMA
    )
    main(["follow", feed, store.root, "upsert"])

    query = "SELECT count(*) || ' at ' || max(clean(location)) FROM latest_sales"
    main(["sql", store.root, query])

    assert "2 at In-store" in capsys.readouterr().out


def test_rejects_missing_rules_file_before_spark_starts(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            ["dashboard", "exports", "store", "--rules", str(tmp_path / "absent.json")]
        )
    assert "No such file" in capsys.readouterr().err
