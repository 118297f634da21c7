"""Check that streaming results are independent of batch boundaries, arrival order and restarts."""

import random
import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from salesprep.queries import streams_sql
from salesprep.schema import FEED_SCHEMA, SALES_SCHEMA
from salesprep.session import session_settings
from salesprep.sources import store as store_module
from salesprep.sources.inline import inline_table
from salesprep.sources.keyed import KeyedTable
from salesprep.sources.manifests import ManifestFolder
from salesprep.sources.store import TableStore
from salesprep.sources.tables import read_table
from salesprep.streaming import ingest, monitors
from salesprep.streaming.runner import read_feed
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    LARGE_SCALE_SETTINGS,
    to_multiset,
    connect_duckdb,
    raw_sale,
    rows_read_by,
    rows_scanned,
    sale,
    stop,
    write_parquet,
)

STREAMS = [
    (ingest.clean_feed, ingest.CLEAN_DELIVERIES, streams_sql.STREAM_CLEAN_FEED),
    (ingest.drop_replays, ingest.MESSAGES, streams_sql.STREAM_DROP_REPLAYS),
    (ingest.upsert_feed, ingest.LATEST_SALES, streams_sql.STREAM_UPSERT_TRANSACTIONS),
    (
        monitors.track_daily_revenue,
        monitors.DAILY_REVENUE,
        streams_sql.STREAM_DAILY_REVENUE,
    ),
    (
        monitors.monitor_quality,
        monitors.HOURLY_QUALITY,
        streams_sql.STREAM_QUALITY_MONITOR,
    ),
    (
        monitors.alert_on_duplicates,
        monitors.DUPLICATE_ALERTS,
        streams_sql.STREAM_DUPLICATE_ALERTS,
    ),
]
REJECT_TABLES = {
    ingest.clean_feed: ingest.CLEANING_REJECTS,
    ingest.upsert_feed: ingest.UPSERT_REJECTS,
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(folder, seed=1)
    return folder


@pytest.fixture
def connection(tables):
    with connect_duckdb(tables) as conn:
        yield conn


@pytest.mark.parametrize(
    ("start", "table", "statement"),
    STREAMS,
    ids=[stream[0].__name__ for stream in STREAMS],
)
def test_out_of_order_stream_with_restarts_matches_batch_result(
    spark, store, tables, connection, tmp_path, monkeypatch, start, table, statement
):
    deliveries = connection.sql(
        "SELECT * FROM till_feed ORDER BY delivery_id"
    ).fetchall()
    random.Random(0).shuffle(deliveries)
    input_dir = tmp_path / "inbox"
    stream_kwargs = {}
    if start is monitors.alert_on_duplicates:
        stream_kwargs["ledger"] = read_table(spark, str(tables), "till_ledger")

    def run_batch(batch_index):
        write_parquet(
            input_dir / f"{batch_index}.parquet",
            deliveries[batch_index::4],
            FEED_SCHEMA,
        )
        feed_df = read_feed(spark, str(input_dir), files_per_batch=1)
        # Use the large-scale code path to merge the last batch with the earlier ones.
        settings = LARGE_SCALE_SETTINGS if batch_index == 3 else {}
        with session_settings(spark, settings | {"spark.sql.shuffle.partitions": "2"}):
            start(
                feed=feed_df, store=TableStore(spark, store.root), **stream_kwargs
            ).awaitTermination()

    def fail_after_commit(folder, version, manifest, original_add=ManifestFolder.add):
        original_add(folder, version, manifest)
        stop()

    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    for batch_index, failing_add in enumerate([fail_after_commit, stop]):
        with monkeypatch.context() as patch:
            patch.setattr(ManifestFolder, "add", failing_add)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                run_batch(batch_index)
    run_batch(2)
    run_batch(3)

    snapshot = store.snapshot()
    expected = connection.sql(statement)
    stored_df = (
        table.read(snapshot) if isinstance(table, KeyedTable) else snapshot.read(table)
    )
    assert to_multiset(stored_df.select(*expected.columns)) == to_multiset(
        expected.fetchall()
    )
    if start in REJECT_TABLES:
        accepted_ids = {
            row[0] for row in connection.sql(streams_sql.STREAM_CLEAN_FEED).fetchall()
        }
        rejected_df = (
            snapshot.read(REJECT_TABLES[start])
            .dropna(subset="reason")
            .select("delivery_id")
        )
        assert to_multiset(rejected_df) == to_multiset(
            row[:1] for row in deliveries if row[0] not in accepted_ids
        )


@pytest.mark.parametrize(
    "start", [monitors.track_daily_revenue, monitors.alert_on_duplicates]
)
def test_small_late_batch_does_not_scan_history_or_ledger(
    spark, store, tmp_path, start
):
    input_dir = tmp_path / "inbox"
    ledger_path = tmp_path / "ledger.parquet"
    noon = datetime(2023, 9, 8, 12)
    write_parquet(ledger_path, [sale(f"booked {i}") for i in range(2000)], SALES_SCHEMA)
    stream_kwargs = {"store": store}
    if start is monitors.alert_on_duplicates:
        stream_kwargs["ledger"] = spark.read.parquet(str(ledger_path))

    def run_and_count_rows_read(name, deliveries):
        write_parquet(input_dir / f"{name}.parquet", deliveries, FEED_SCHEMA)
        query = start(feed=read_feed(spark, str(input_dir)), **stream_kwargs)
        query.awaitTermination()
        return rows_read_by(spark, job_group=str(query.runId))

    history_rows = [(i, noon, noon, *raw_sale(str(i))) for i in range(2000)]
    late_rows = [(9000, noon, noon, *raw_sale("7", total_spent="5"))]
    late_rows.append((9001, noon, noon, *raw_sale("booked 7")))

    assert (
        run_and_count_rows_read("history", history_rows) >= 2000
        and run_and_count_rows_read("late", late_rows) < 10
    )
    if start is monitors.alert_on_duplicates:
        alerts_df = monitors.DUPLICATE_ALERTS.read(store.snapshot())
        assert to_multiset(alerts_df) == to_multiset(
            [("7", 2, False, 7, 9000), ("booked 7", 1, True, 9001, 9001)]
        )
    else:
        assert store.read(monitors.DAILY_REVENUE).first()[1:] == (2001, 2001, 8005)


def test_revenue_stream_updates_fewer_state_rows_than_sales(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    noon = datetime(2023, 9, 8, 12)
    sale_count = 40_000

    def run_and_count_state_updates(name, deliveries):
        write_parquet(input_dir / f"{name}.parquet", deliveries, FEED_SCHEMA)
        query = monitors.track_daily_revenue(read_feed(spark, str(input_dir)), store)
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsUpdated

    def build_correction(sale_id, offset_hours):
        fields = raw_sale(str(sale_id), total_spent="5", transaction_date="9/9/2023")
        return (
            sale_count + sale_id,
            noon + timedelta(hours=offset_hours),
            noon,
            *fields,
        )

    update_count = run_and_count_state_updates(
        "history", [(i, noon, noon, *raw_sale(str(i))) for i in range(sale_count)]
    )
    run_and_count_state_updates(
        "newer_and_older",
        [build_correction(i, 1 if i < 300 else -1) for i in range(500)],
    )

    assert update_count < sale_count / 2
    assert to_multiset(
        store.read(monitors.DAILY_REVENUE).drop("orders_with_total")
    ) == to_multiset(
        [
            (date(2023, 9, 8), sale_count - 300, 4 * (sale_count - 300)),
            (date(2023, 9, 9), 300, 1500),
        ]
    )


def test_stream_restart_fails_when_checkpoint_is_missing(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    copied_store_dir = tmp_path / "moved"
    noon = datetime(2023, 9, 8, 12)
    write_parquet(
        input_dir / "0.parquet", [(0, noon, noon, *raw_sale("a"))], FEED_SCHEMA
    )
    ingest.clean_feed(read_feed(spark, str(input_dir)), store).awaitTermination()

    shutil.copytree(
        store.root, copied_store_dir, ignore=shutil.ignore_patterns("checkpoints")
    )
    query = ingest.clean_feed(
        read_feed(spark, str(input_dir)), TableStore(spark, str(copied_store_dir))
    )

    with pytest.raises(
        StreamingQueryException, match="checkpoint of clean_deliveries disagree"
    ):
        query.awaitTermination()


def test_replay_detection_skips_stored_messages_outside_batch_dates(
    spark, store, tmp_path
):
    timestamps = [datetime(2023, 1, 1) + timedelta(days=offset) for offset in range(60)]
    deliveries = [
        (i, timestamp, timestamp, *raw_sale("a"))
        for i, timestamp in enumerate(timestamps)
    ]
    for start in (0, 20, 40):
        file = tmp_path / "inbox" / f"{start}.parquet"
        write_parquet(file, deliveries[start : start + 20], FEED_SCHEMA)
    feed_df = read_feed(spark, str(tmp_path / "inbox"), files_per_batch=1)
    ingest.drop_replays(feed_df, store).awaitTermination()

    for days in (1, 15):
        batch_df = inline_table(spark, deliveries[-days:], FEED_SCHEMA)
        matched_df = ingest.filter_to_batch_dates(store.read(ingest.MESSAGES), batch_df)
        assert (len(matched_df.collect()), rows_scanned(matched_df) <= 20) == (
            days,
            True,
        )
