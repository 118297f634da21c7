"""A Parquet table store with atomic multi-table transactions.

Overwriting a Parquet folder deletes the old table before the new one exists. Every write therefore
goes to a new folder, and a small manifest maps each table to its folders::

    <root>/data/write=sales-<id>/part-*.parquet
    <root>/manifests/0000000007.json

A job that stops before committing its manifest has no visible effect, and an existing DataFrame
keeps reading its original snapshot. Files are never deleted. A store supports one writer at a
time and any number of readers.
"""

import hashlib
import logging
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, raise_error, when
from pyspark.sql.types import StructType

from salesprep.metrics import observe_metrics
from salesprep.sources.files import qualify_path, list_names, literally
from salesprep.sources.inline import inline_table
from salesprep.sources.manifests import ManifestFolder
from salesprep.sources.scratch import new_run_folder

# Maximum number of folders a table may have before its small folders are compacted.
MAX_FOLDERS = 16

_MANAGED_FOLDER_PREFIX = "write="

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _TableMetadata:
    """A table's JSON schema and the row count of each of its folders, oldest first."""

    schema: dict
    folders: dict[str, int]
    partitioned: bool = False


class Snapshot:
    """A point-in-time view of a store's tables and the job metadata committed with them."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict) -> None:
        self._spark = spark
        self._data = f"{root}/data"
        self._tables = {
            name: _TableMetadata(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self.records: dict[str, dict] = dict(manifest.get("records", {}))
        self._adopted: dict[str, list[str]] = dict(manifest.get("adopted", {}))

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def read(self, name: str) -> DataFrame:
        """Read a table. The result is unaffected by later writes."""
        return self._read(self._table(name))

    def read_appended(self, name: str, row_offset: int) -> DataFrame:
        """Read the rows added since the table had ``row_offset`` rows. It must be append-only."""
        table = self._table(name)
        offsets = list(accumulate(table.folders.values(), initial=0))
        if row_offset not in offsets:
            raise ValueError(f"no append to {name} began at {row_offset} rows")
        appended_folders = list(table.folders.items())[offsets.index(row_offset) :]
        return self._read(_TableMetadata(table.schema, dict(appended_folders)))

    def schema(self, name: str) -> StructType:
        """Return a table's schema without opening its files."""
        return StructType.fromJson(self._table(name).schema)

    def row_count(self, name: str) -> int:
        """Return a table's row count, as recorded at write time."""
        return sum(self._table(name).folders.values())

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's Parquet folders, for tools that read files directly."""
        return [self._path(folder) for folder in self._table(name).folders]

    def unused_folders(self) -> list[str]:
        """List unreferenced folders: superseded, left by an aborted job, or still being written."""
        referenced = {
            part
            for name in self
            for path in self.folders(name)
            for part in path.split("/")
        }
        managed_folders = list_names(
            self._spark, self._data, f"{_MANAGED_FOLDER_PREFIX}*"
        )
        return [
            self._path(folder) for folder in managed_folders if folder not in referenced
        ]

    def version(self, name: str) -> str:
        """Return a hash that changes whenever the table's files change."""
        return hashlib.sha256("\n".join(self._table(name).folders).encode()).hexdigest()

    def create_views(self) -> None:
        """Register every table as a Spark SQL temporary view of the same name."""
        for name in self:
            self.read(name).createOrReplaceTempView(name)

    def _table(self, name: str) -> _TableMetadata:
        if name not in self:
            raise KeyError(f"no table {name!r} in {self._data}; it has {sorted(self)}")
        return self._tables[name]

    def _read(self, table: _TableMetadata) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if not table.folders:
            return inline_table(self._spark, [], schema)
        managed_paths = [
            self._path(folder) for folder in table.folders if _is_managed_folder(folder)
        ]
        scans = (
            {self._data if table.partitioned else None: managed_paths}
            if managed_paths
            else {}
        )
        # Scan each adopted folder separately because its partition layout may differ.
        scans |= {
            folder: self._adopted.get(folder, [folder])
            for folder in table.folders
            if not _is_managed_folder(folder)
        }
        return reduce(
            DataFrame.union, (self._scan(schema, *scan) for scan in scans.items())
        )

    def _scan(
        self, schema: StructType, base_path: str | None, paths: list[str]
    ) -> DataFrame:
        reader = self._spark.read.schema(schema)
        if base_path is not None and paths != [base_path]:
            reader = reader.option("basePath", base_path)
        return reader.parquet(*map(literally, paths)).select(*schema.names)

    def _path(self, folder: str) -> str:
        """Resolve a folder's path. Managed folders are relative; adopted ones are absolute."""
        return f"{self._data}/{folder}" if _is_managed_folder(folder) else folder


class Update(Snapshot):
    """Uncommitted changes to a store, visible only to reads within this transaction.

    Write methods return the number of rows written without an extra pass over the data.
    """

    def replace(self, name: str, df: DataFrame) -> int:
        """Overwrite a table, creating it if it does not exist."""
        folder, row_count = self._write(name, df)
        self._tables[name] = _TableMetadata(df.schema.jsonValue(), {folder: row_count})
        return row_count

    def adopt(self, name: str, path: str, schema: StructType) -> int:
        """Create a table as a shallow clone of existing Parquet files, without rewriting them.

        The table references the source files, so they must not change. Jobs never modify them, and
        files added to the source folder later are not included in the table.
        """
        source_df = self._spark.read.schema(schema).parquet(path)
        folder = qualify_path(self._spark, path)
        files = sorted(
            qualify_path(self._spark, unquote(uri)) for uri in source_df.inputFiles()
        )
        if self._adopted.setdefault(folder, files) != files:
            raise ValueError(
                f"{path} has changed since another table of this store adopted it"
            )
        row_count = source_df.count()
        self._tables[name] = _TableMetadata(schema.jsonValue(), {folder: row_count})
        return row_count

    def append(self, name: str, df: DataFrame) -> int:
        """Append rows to a table, creating it if needed. Existing files are not modified."""
        self._require_columns(name, df.schema)
        folder, row_count = self._write(name, df)
        self._add_folders(name, df.schema, {folder: row_count})
        return row_count

    def route(
        self, df: DataFrame, target: Column, tables: Mapping[str, Sequence[str]]
    ) -> dict[str, int]:
        """Append each row to the table named by ``target``, in a single pass over the data.

        ``tables`` maps each possible target table to its columns.
        """
        schemas = {name: df.select(*columns).schema for name, columns in tables.items()}
        for name, schema in schemas.items():
            self._require_columns(name, schema)
        folder = _new_folder_name("-".join(tables))
        required_columns = [
            name
            for name in df.columns
            if any(name in columns for columns in tables.values())
        ]
        # Spark sorts each task's rows by target, which is much cheaper for integers than strings.
        table_ids = {name: table_id for table_id, name in enumerate(tables, 1)}
        partition_column = coalesce(
            *(when(target == name, table_id) for name, table_id in table_ids.items()),
            raise_error("a row names none of the tables"),
        ).alias("output")
        count_exprs = {
            name: count_if(col("output") == table_ids[name]) for name in tables
        }
        routed_df, observation = observe_metrics(
            df.select(*required_columns, partition_column), **count_exprs
        )
        routed_df.write.partitionBy("output").parquet(self._path(folder))
        row_counts = observation.get
        for name, schema in schemas.items():
            self._add_folders(
                name, schema, {f"{folder}/output={table_ids[name]}": row_counts[name]}
            )
        return row_counts

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, values: Sequence[str] | None = None
    ) -> int:
        """Write rows partitioned by ``column``, overwriting the whole table by default.

        If ``values`` is given, only those partitions and the ones in ``df`` are replaced. The
        column must have low cardinality (e.g. months) and values that are safe as folder names.
        """
        is_partial = values is not None and name in self
        if is_partial and not self._table(name).partitioned:
            raise ValueError(
                f"{name} is not partitioned, so it can only be replaced as a whole"
            )
        folder = _new_folder_name(name)
        path = self._path(folder)
        df.write.partitionBy(column).parquet(path)
        partition_counts = (
            self._spark.read.schema(df.schema)
            .parquet(path)
            .groupBy(column)
            .count()
            .collect()
        )
        new_folders = {
            f"{folder}/{column}={value}": count
            for value, count in sorted(partition_counts)
        }

        retained_folders = {}
        if is_partial:
            replaced_suffixes = tuple(
                f"/{column}={value}" for value in {*values, *dict(partition_counts)}
            )
            existing_folders = self._table(name).folders
            retained_folders = {
                partition: count
                for partition, count in existing_folders.items()
                if not partition.endswith(replaced_suffixes)
            }
        self._tables[name] = _TableMetadata(
            df.schema.jsonValue(), retained_folders | new_folders, partitioned=True
        )
        return sum(new_folders.values())

    def compact(
        self, name: str, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact a table's newest folders into one if it has more than ``MAX_FOLDERS``.

        Leading folders with more rows than all later folders combined are skipped, so a few small
        appends do not trigger a rewrite of a large history.
        """
        table = self._table(name)
        if len(table.folders) <= MAX_FOLDERS:
            return
        folders = list(table.folders.items())
        row_counts = list(table.folders.values())
        start = 0
        while start < len(row_counts) - 2 and row_counts[start] > sum(
            row_counts[start + 1 :]
        ):
            start += 1
        recent_df = self._read(_TableMetadata(table.schema, dict(folders[start:])))
        self._tables[name] = _TableMetadata(table.schema, dict(folders[:start]))
        self.append(name, transform(recent_df))

    def keep_columns(self, name: str, columns: Sequence[str]) -> None:
        """Restrict a table's schema to ``columns``. Others stay in the files but are never read."""
        table = self._table(name)
        schema = self.schema(name)
        projected_schema = StructType([schema[column] for column in columns])
        self._tables[name] = _TableMetadata(
            projected_schema.jsonValue(), table.folders, table.partitioned
        )

    def move_rows(self, source: str, target: str) -> None:
        """Append the rows of ``source`` to ``target`` and drop ``source``, without copying data."""
        schema = self.schema(source)
        self._require_columns(target, schema)
        self._add_folders(target, schema, self._tables.pop(source).folders)

    def rename(self, source: str, target: str) -> None:
        """Rename a table, replacing any existing table with the target name."""
        self._table(source)
        self._tables[target] = self._tables.pop(source)

    def drop(self, *names: str) -> None:
        """Drop the tables if they exist, without deleting their files."""
        for name in names:
            self._tables.pop(name, None)

    def manifest(self) -> dict:
        """Build the manifest that this transaction will commit."""
        tables = {name: asdict(table) for name, table in self._tables.items()}
        referenced = {
            folder for table in self._tables.values() for folder in table.folders
        }
        adopted = {
            folder: files
            for folder, files in self._adopted.items()
            if folder in referenced
        }
        return {"tables": tables, "records": self.records, "adopted": adopted}

    def _write(self, name: str, df: DataFrame) -> tuple[str, int]:
        folder = _new_folder_name(name)
        observed_df, observation = observe_metrics(df, rows=F.count("*"))
        observed_df.write.parquet(self._path(folder))
        return folder, observation.get["rows"]

    def _add_folders(
        self, name: str, schema: StructType, folders: Mapping[str, int]
    ) -> None:
        table = self._tables.get(name, _TableMetadata(schema.jsonValue(), {}))
        non_empty_folders = {
            folder: count for folder, count in folders.items() if count
        }
        self._tables[name] = _TableMetadata(
            table.schema, table.folders | non_empty_folders
        )

    def _require_columns(self, name: str, schema: StructType) -> None:
        if name not in self:
            return
        if self._table(name).partitioned:
            raise ValueError(
                f"{name} is partitioned: replace partitions instead of appending"
            )
        stored_schema = self.schema(name)
        if {f.name: f.dataType for f in stored_schema} != {
            f.name: f.dataType for f in schema
        }:
            raise ValueError(
                f"{name} has the columns {stored_schema.simpleString()}, not {schema.simpleString()}"
            )


class TableStore:
    """A collection of tables under one root folder, which does not have to exist yet."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifests = ManifestFolder(spark, f"{self.root}/manifests")
        self._writer = threading.RLock()
        self._open_update: Update | None = None

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> "TableStore":
        """Create an empty store under the session's checkpoint folder."""
        return cls(spark, new_run_folder(spark, job))

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Use a single snapshot for consistent reads across tables."""
        return Snapshot(self.spark, self.root, self._manifests.latest()[1])

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the stored result."""
        with self.update() as txn:
            txn.replace(name, df)
        return txn.read(name)

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Open a transaction that commits when the block exits without an error.

        Nested blocks join the outer transaction, so several jobs can share one atomic commit.
        """
        with self._writer:
            if self._open_update is not None:
                yield self._open_update
                return
            version, manifest = self._manifests.latest()
            txn = self._open_update = Update(self.spark, self.root, manifest)
            try:
                yield txn
            finally:
                self._open_update = None
            if txn.manifest() != manifest:
                self._manifests.add(version + 1, txn.manifest())
                self._log_changes(Snapshot(self.spark, self.root, manifest), txn)

    def _log_changes(self, before: Snapshot, after: Snapshot) -> None:
        for name in after:
            if name not in before or before.version(name) != after.version(name):
                logger.info(
                    "%s: table %s has %d rows", self.root, name, after.row_count(name)
                )
        for name, record in after.records.items():
            if before.records.get(name) != record:
                logger.info("%s: record %s is %s", self.root, name, record)


def _is_managed_folder(folder: str) -> bool:
    return folder.startswith(_MANAGED_FOLDER_PREFIX)


def _new_folder_name(name: str) -> str:
    if not name.replace("-", "_").isidentifier():
        raise ValueError(f"not a table name: {name!r}")
    return f"{_MANAGED_FOLDER_PREFIX}{name}-{uuid.uuid4().hex}"
