"""Incrementally load a folder of CSV exports, ingesting each export exactly once.

``raw_sales`` holds well-formed rows as strings, and ``malformed_lines`` holds rejected lines with a
reason. ``loaded_files`` tracks each export's line counts and ``export_headers`` its header.

An export is never reread, so upload it under a hidden name (starting with a dot or an underscore)
and rename it once it is complete. Exports are loaded in batches, each committed atomically across
all tables. An interruption loses at most the batch in progress and never leaves a file partially
loaded.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import batched, islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from salesprep.errors import DataQualityError, require_equal
from salesprep.metrics import observe_metrics
from salesprep.operators.filters import all_of
from salesprep.operators.headers import header_names
from salesprep.schema import SALE_COLUMNS
from salesprep.sources import csv_exports
from salesprep.sources.inline import inline_table
from salesprep.sources.scratch import materialize_with_totals
from salesprep.sources.store import TableStore, Update

RAW_SALES = "raw_sales"
MALFORMED_LINES = "malformed_lines"
LOADED_FILES = "loaded_files"
EXPORT_HEADERS = "export_headers"

INVALID_HEADER_REASON = "header lacks or repeats a column"

# Aliases that point-of-sale systems use for the standard columns.
HEADER_ALIASES = {"qty": "quantity"}

# Data line categories, named after their count columns in ``loaded_files``.
_LINE_KINDS = ("empty_lines", "malformed_lines", "loaded_rows")

logger = logging.getLogger(__name__)


def load_exports(
    store: TableStore,
    folder: str,
    max_files: int | None = None,
    files_per_batch: int = 10_000,
    line_end: str | None = None,
) -> int:
    """Load new exports, up to ``max_files`` if given, mapping columns by position.

    Returns the number of exports loaded. A nonstandard header is flagged and logged, but the file
    is still loaded. Exports are keyed by file name alone, so the same name in a second folder
    raises :class:`DataQualityError`, even if it arrives in a later run.
    """
    key_columns = ("file_name",)

    def load_lines(txn: Update, lines_df: DataFrame) -> DataFrame:
        _route_lines(
            txn, csv_exports.split_by_position(lines_df), key_columns, SALE_COLUMNS
        )
        headers_df = _read_headers(txn.read("new_headers"), SALE_COLUMNS, aliases={})
        return headers_df.withColumn("refused", lit(False))

    pending = islice(_pending_exports(store, folder, key_columns), max_files)
    return _load_batches(
        store, batched(pending, files_per_batch), key_columns, line_end, load_lines
    )


def load_exports_by_header(
    store: TableStore,
    folder: str,
    columns: Sequence[str] = SALE_COLUMNS,
    aliases: Mapping[str, str] = HEADER_ALIASES,
    files_per_batch: int = 10_000,
    line_end: str | None = None,
) -> int:
    """Load new exports, mapping columns by header name. Return the number of exports loaded.

    Extra columns are ignored. If any of ``columns`` is missing or duplicated in a header, the file
    is rejected and its lines go to ``malformed_lines``. Exports are keyed by file name and
    ``folder``, which is added to every table, so a name can be reused in another folder.
    """
    key_columns = ("folder", "file_name")

    def load_lines(txn: Update, lines_df: DataFrame) -> DataFrame:
        # Parsing needs the headers first, so materialize the lines to avoid reading files twice.
        lines_df, totals = materialize_with_totals(
            lines_df, lines=count_if(~col("is_header"))
        )
        headers_df = _read_headers(lines_df.filter("is_header"), columns, aliases)
        # Small enough to broadcast: only a few values per export in the batch.
        layouts_df = broadcast(
            headers_df.select(*key_columns, "positions", "width", "refused")
        )
        positions = {
            name: col("positions")[index] for index, name in enumerate(columns)
        }
        data_df = lines_df.filter(~col("is_header")).join(layouts_df, list(key_columns))
        parsed_df = csv_exports.split_fields(data_df, positions, col("width"))
        is_rejected = col("refused") & (col("line_text") != "")
        reason = when(is_rejected, INVALID_HEADER_REASON).otherwise(col("reason"))
        row_counts = _route_lines(
            txn, parsed_df.withColumn("reason", reason), key_columns, columns
        )
        require_equal(
            "empty, quarantined and loaded lines",
            totals["lines"],
            sum(row_counts.values()),
        )
        return headers_df

    pending = _pending_exports(store, folder, key_columns)
    return _load_batches(
        store, batched(pending, files_per_batch), key_columns, line_end, load_lines
    )


def _pending_exports(
    store: TableStore, folder: str, key_columns: Sequence[str]
) -> Iterator[Row]:
    """Yield the exports not yet loaded, in key order, each with its ``files``."""
    known_df = csv_exports.list_exports(store.spark, folder)
    snapshot = store.snapshot()
    for table in (LOADED_FILES, EXPORT_HEADERS):
        if table in snapshot:
            known_df = known_df.unionByName(
                snapshot.read(table), allowMissingColumns=True
            )
    exports_df = known_df.groupBy(*key_columns).agg(
        sort_array(collect_set("folder")).alias("folders"),
        bool_or(isnull("path")).alias("is_loaded"),
        collect_list(struct("path", "uri")).alias("files"),
    )
    # Sort file name conflicts first so the run fails before loading anything.
    has_conflict = size("folders") > 1
    pending_df = exports_df.filter(has_conflict | ~col("is_loaded")).orderBy(
        ~has_conflict, *key_columns
    )
    for export in pending_df.toLocalIterator():
        if len(export.folders) > 1:
            raise DataQualityError(
                f"exports in the folders {export.folders} share the name {export.file_name!r}: "
                "rename the new one, or load by header"
            )
        yield export


def _load_batches(
    store: TableStore,
    batches: Iterator[Sequence[Row]],
    key_columns: Sequence[str],
    line_end: str | None,
    load_lines: Callable[[Update, DataFrame], DataFrame],
) -> int:
    """Load each batch in one transaction. ``load_lines`` routes the lines and returns headers."""

    def load_batch(batch: Sequence[Row]) -> int:
        spark = store.spark
        schema = "folder string, file_name string"
        export_files = {
            (export.folders[0], export.file_name): export.files for export in batch
        }
        uris = [
            (*export, file.uri)
            for export, parts in export_files.items()
            for file in parts
        ]
        paths = [file.path for parts in export_files.values() for file in parts]
        uri_lookup_df = broadcast(inline_table(spark, uris, f"{schema}, uri string"))
        lines_df = (
            csv_exports.read_lines(spark, paths, line_end)
            .join(uri_lookup_df, "uri")
            .drop("uri")
        )
        with store.update() as txn:
            headers_df = load_lines(txn, lines_df)
            _record_batch(
                txn, inline_table(spark, export_files, schema), headers_df, key_columns
            )
        return len(batch)

    loaded_count = sum(map(load_batch, batches))
    return (
        loaded_count
        if LOADED_FILES in store.snapshot()
        else loaded_count + load_batch([])
    )


def _route_lines(
    txn: Update, lines_df: DataFrame, key_columns: Sequence[str], columns: Sequence[str]
) -> dict[str, int]:
    """Route parsed lines to staging tables by category, dropping the raw text of valid rows."""
    reason = col("reason")
    target_table = (
        when(col("is_header"), "new_headers")
        .when(reason.isNull(), "new_loaded_rows")
        .when(reason == csv_exports.EMPTY_LINE, "new_empty_lines")
        .otherwise("new_malformed_lines")
    )
    table_columns = {
        "new_headers": ("folder", "file_name", "line_text"),
        "new_empty_lines": key_columns,
        "new_malformed_lines": (*key_columns, "reason", "line_text"),
        "new_loaded_rows": (*key_columns, *columns),
    }
    line_text = when(target_table != "new_loaded_rows", col("line_text"))
    return txn.route(
        lines_df.withColumn("line_text", line_text), target_table, table_columns
    )


def _read_headers(
    lines_df: DataFrame, columns: Sequence[str], aliases: Mapping[str, str]
) -> DataFrame:
    """Return each export's header, whether it is standard or rejected, and its column positions."""
    names = col("names")
    is_valid = all_of(
        size(array_remove(names, name)) == size(names) - 1 for name in columns
    )
    positions = (array_position(names, name) - 1 for name in columns)
    return (
        lines_df.groupBy("folder", "file_name")
        .agg(F.min("line_text").alias("header"))
        .withColumn("names", header_names(col("header"), aliases))
        .withColumn("is_standard", header_names(col("header")) == lit(list(columns)))
        .withColumn("refused", ~is_valid)
        .withColumn("positions", array(*positions).cast("array<int>"))
        .withColumn("width", size(names))
    )


def _record_batch(
    txn: Update,
    exports_df: DataFrame,
    headers_df: DataFrame,
    key_columns: Sequence[str],
) -> None:
    """Record a batch's headers and line counts, then move its staged rows to the target tables."""
    audit_df = exports_df.join(headers_df, exports_df.columns, "left").select(
        *exports_df.columns, "header", "is_standard", "refused"
    )
    # A zero-byte file has no header.
    audit_df = audit_df.fillna({"is_standard": False, "refused": True}).coalesce(1)
    audit_df, metrics = observe_metrics(audit_df, odd=count_if(~col("is_standard")))
    txn.append(EXPORT_HEADERS, audit_df)
    if nonstandard_count := metrics.get["odd"]:
        logger.warning(
            "%d exports have an unusual header; see the table %s",
            nonstandard_count,
            EXPORT_HEADERS,
        )

    # Seed with one row per export so header-only files get zero counts.
    lines_df = exports_df.select(*key_columns, lit("").alias("kind"))
    for kind in _LINE_KINDS:
        lines_df = lines_df.union(
            txn.read(f"new_{kind}").select(*key_columns, lit(kind))
        )
    count_exprs = (count_if(col("kind") == kind).alias(kind) for kind in _LINE_KINDS)
    data_lines = count_if(col("kind") != "").alias("data_lines")
    txn.append(
        LOADED_FILES, lines_df.groupBy(*key_columns).agg(data_lines, *count_exprs)
    )

    txn.move_rows("new_loaded_rows", RAW_SALES)
    txn.move_rows("new_malformed_lines", MALFORMED_LINES)
    txn.drop("new_headers", "new_empty_lines")
    for table in (LOADED_FILES, EXPORT_HEADERS, MALFORMED_LINES):
        txn.compact(table)
