from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, lit, when

from salesprep.errors import ConcurrentUpdateError
from salesprep.sources import store as store_module
from salesprep.sources.inline import inline_table
from salesprep.sources.keyed import KeyedTable
from salesprep.sources.scratch import (
    checkpoint,
    checkpoint_with_aggregates,
    get_checkpoint_folder,
)
from salesprep.sources.store import TableStore
from salesprep.sources.tables import copy_table
from tests.support import Stopped, to_multiset, rows, stop, write_parquet


def test_update_commits_atomically_and_persists_after_reopening(spark, store):
    with store.update() as update:
        assert update.replace("first", spark.range(2)) == 2
        update.append("second", spark.range(3))
        update.records["job"] = {"rows": 5}
        assert update.read("first").count() == 2
        assert list(store.snapshot()) == []

    reopened = TableStore(spark, store.root).snapshot()
    reopened.create_views()
    assert reopened.records == {"job": {"rows": 5}}
    assert spark.sql("SELECT * FROM first JOIN second USING (id)").count() == 2


def test_failure_rolls_back_nested_updates(spark, store):
    store.replace("numbers", spark.range(1))

    with pytest.raises(Stopped), store.update():
        store.replace("numbers", spark.range(5))
        stop()

    assert rows(store.read("numbers")) == [(0,)]


def test_replacing_table_from_itself_keeps_earlier_reads_valid(spark, store):
    original_df = store.replace("numbers", spark.range(1))
    updated_df = store.replace("numbers", original_df.withColumn("id", col("id") + 7))
    assert (rows(original_df), rows(updated_df)) == ([(0,)], [(7,)])


def test_later_commit_of_concurrent_writers_is_rejected(spark, store):
    with pytest.raises(ConcurrentUpdateError), store.update() as update:
        update.replace("numbers", spark.range(1))
        TableStore(spark, store.root).replace("numbers", spark.range(2))

    assert store.read("numbers").count() == 2


def test_route_writes_all_target_tables_including_empty_ones(spark, store):
    numbers_df = spark.range(3).withColumn("square", col("id") * col("id"))
    target = when(col("id") == 2, "large").otherwise("small")
    columns_by_table = {"small": ["id"], "large": ["square"], "huge": ["id"]}

    with store.update() as update:
        row_counts = update.route(numbers_df, target, columns_by_table)

    assert row_counts == {"small": 2, "large": 1, "huge": 0}
    assert [to_multiset(store.read(name)) for name in ("small", "large", "huge")] == [
        to_multiset([(0,), (1,)]),
        to_multiset([(4,)]),
        to_multiset([]),
    ]


def test_route_fails_on_row_without_target_table(spark, store):
    with pytest.raises(
        Exception, match="names none of the tables"
    ), store.update() as update:
        update.route(spark.range(2), when(col("id") == 0, "zero"), {"zero": ["id"]})
    assert list(store.snapshot()) == []


def test_unknown_tables_and_unsafe_names_are_rejected(spark, store):
    with pytest.raises(KeyError, match="no table 'absent'"):
        store.read("absent")
    with pytest.raises(ValueError, match="not a table name"):
        store.replace("../outside", spark.range(1))


def test_keyed_table_returns_latest_versions_and_compacts_only_recent_folders(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    table = KeyedTable("latest", keys=("key",), version=("version",))
    batches = [[(key, 1) for key in range(50)], [(0, 3)], [(0, 2), (1, 0)], [(50, 1)]]

    first_folders = []
    for batch in batches:
        with store.update() as update:
            table.merge(update, inline_table(spark, batch, "key int, version int"))
        first_folders.append(update.folders(table.stored_as)[0])

    assert to_multiset(table.read(store.snapshot())) == to_multiset(
        [(0, 3), *((key, 1) for key in range(1, 51))]
    )
    assert len(set(first_folders)) == 1
    assert len(store.snapshot().folders(table.stored_as)) == 2


def test_runs_use_separate_folders_under_checkpoint_dir(spark):
    first_root, second_root = (TableStore.for_run(spark, "job").root for _ in range(2))
    assert first_root != second_root
    assert Path(first_root).is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_uses_shared_dir_instead_of_executor_storage(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))

    checkpointed_df = checkpoint(spark.range(5))

    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert checkpointed_df.count() == 5


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_updating_adopted_table_leaves_source_files_unchanged(spark, store, tmp_path):
    source_file = tmp_path / "existing" / "year=2023" / "numbers.parquet"
    write_parquet(source_file, [(7,)], spark.range(0).schema)
    original_bytes = source_file.read_bytes()
    new_df = spark.range(1).withColumn("year", lit(2024))

    with store.update() as update:
        assert update.adopt("numbers", str(tmp_path / "existing"), new_df.schema) == 1
        update.append("numbers", new_df)
    assert to_multiset(store.read("numbers")) == to_multiset([(7, 2023), (0, 2024)])

    assert rows(store.replace("numbers", store.read("numbers").filter("id < 7"))) == [
        (0, 2024)
    ]
    assert (
        list(source_file.parent.iterdir()) == [source_file]
        and source_file.read_bytes() == original_bytes
    )


def test_adopted_table_ignores_files_added_later(spark, store, tmp_path):
    folder = tmp_path / "existing sales"
    schema = spark.range(0).schema
    write_parquet(folder / "[1] 100%.parquet", [(7,)], schema)
    with store.update() as update:
        update.adopt("numbers", str(folder), schema)

    write_parquet(folder / "later.parquet", [(7,)], schema)

    assert rows(store.read("numbers")) == [(7,)]


def test_copied_table_does_not_reference_source_files(store, data_root):
    copy_table(str(data_root / "sf0.001"), "menu", store, "copy")
    files = store.read("copy").inputFiles()
    assert files and all(store.root in file for file in files)


def test_read_appended_returns_only_rows_after_offset(spark, store):
    with store.update() as update:
        for start, end in ((0, 2), (2, 2), (2, 5)):
            update.append("numbers", spark.range(start, end))

    assert [
        update.read_appended("numbers", offset).count() for offset in (0, 2, 5)
    ] == [5, 3, 0]
    with pytest.raises(ValueError, match="began at 1 rows"):
        update.read_appended("numbers", 1)


def test_superseded_and_uncommitted_folders_are_listed_as_unused(spark, store):
    assert store.snapshot().unused_folders() == []
    store.replace("numbers", spark.range(1))
    superseded_folders = store.snapshot().folders("numbers")
    with pytest.raises(Stopped), store.update() as aborted_update:
        aborted_update.replace("numbers", spark.range(2))
        stop()
    with store.update() as update:
        update.drop("numbers")
        update.route(
            spark.range(3), lit("numbers"), {"numbers": ["id"], "others": ["id"]}
        )

    assert store.snapshot().unused_folders() == sorted(
        superseded_folders + aborted_update.folders("numbers")
    )


def test_folder_adopted_from_same_store_stays_in_use(spark, store):
    published_df = store.replace("published", spark.range(1))
    with store.update() as update:
        update.adopt("ledger", update.folders("published")[0], published_df.schema)

    store.replace("published", spark.range(2))

    assert store.snapshot().unused_folders() == []


def test_task_retry_does_not_double_count_rows(spark, store):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    flaky_df = spark.range(0, 40_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id long"
    )

    stored_df = store.replace("numbers", flaky_df)
    checkpointed_df, aggregates = checkpoint_with_aggregates(flaky_df, rows=count("*"))

    assert stored_df.count() == store.snapshot().row_count("numbers") == 40_000
    assert checkpointed_df.count() == aggregates["rows"] == 40_000
