"""Jobs that clean raw sales into typed tables without modifying their input."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from salesprep.errors import DataQualityError, require_equal
from salesprep.functions.labels import fill_missing_label
from salesprep.metrics import observe_metrics
from salesprep.operators import spelling
from salesprep.operators.casting import audit_types, cast_schema
from salesprep.operators.cleaning import clean_sales, normalize_labels, normalize_sales
from salesprep.operators.constraints import rejection_reason
from salesprep.operators.duplicates import split_duplicate_counts
from salesprep.operators.filters import any_null
from salesprep.operators.impute import fill_with_median
from salesprep.operators.repair_review import build_audit_trail, clean_with_trace
from salesprep.rules import CAFE_RULES, DATE_FORMATS, UNKNOWN, CleaningRules
from salesprep.schema import AMOUNT_COLUMNS, LABEL_COLUMNS, SALE_COLUMNS, SALE_TYPES
from salesprep.sources.store import TableStore, Update

CLEANED_SALES = "cleaned_sales"
REPAIR_TRAIL = "repair_trail"
TYPED_SALES = "typed_sales"
UNCONVERTED_ROWS = "unconverted_rows"
LABEL_CORRECTIONS = "label_corrections"
DROPPED_ROWS = "removed_rows"

_PENDING_IMPUTATION = "unfilled"

ANY_DATE_RULES = replace(CAFE_RULES, date_formats=tuple(DATE_FORMATS.values()))


def write_cleaned(
    store: TableStore, raw_df: DataFrame, rules: CleaningRules = CAFE_RULES
) -> DataFrame:
    """Write parsed and repaired rows to ``cleaned_sales``, failing if the row count changes."""
    with store.update() as txn:
        rows_written = txn.replace(CLEANED_SALES, clean_sales(raw_df, rules))
        require_equal("rows after cleaning", raw_df.count(), rows_written)
    return txn.read(CLEANED_SALES)


def clean_new_rows(
    store: TableStore, raw_table: str, rules: CleaningRules = CAFE_RULES
) -> int:
    """Incrementally update ``cleaned_sales`` from an append-only raw table.

    Only rows appended since the last run are read, unless a rule change forces a full refresh.
    Returns the number of rows cleaned.
    """
    lineage = {"table": raw_table, "rules": repr(rules)}
    with store.update() as txn:
        if txn.records.get(CLEANED_SALES) != lineage:
            txn.drop(CLEANED_SALES)
        offset = txn.row_count(CLEANED_SALES) if CLEANED_SALES in txn else 0
        new_df = txn.read_appended(raw_table, offset).select(*SALE_COLUMNS)
        rows_added = txn.append(CLEANED_SALES, clean_sales(new_df, rules))
        require_equal(
            "rows after cleaning", txn.row_count(raw_table), offset + rows_added
        )
        txn.records[CLEANED_SALES] = lineage
    return rows_added


def write_cleaned_with_trail(
    store: TableStore, raw_df: DataFrame, rules: CleaningRules = CAFE_RULES
) -> DataFrame:
    """Write ``cleaned_sales`` and ``repair_trail`` in one cleaning pass. Return the audit trail."""
    with store.update() as txn:
        txn.replace(CLEANED_SALES, clean_with_trace(raw_df, rules))
        txn.replace(REPAIR_TRAIL, build_audit_trail(txn.read(CLEANED_SALES)))
        txn.keep_columns(CLEANED_SALES, raw_df.columns)
    return txn.read(REPAIR_TRAIL)


def write_typed(
    store: TableStore,
    raw_df: DataFrame,
    strict: bool = False,
    rules: CleaningRules = CAFE_RULES,
) -> DataFrame:
    """Cast rows to their target types, without repairs, and write them to ``typed_sales``.

    Rows with a failed cast are also written, in raw form, to ``unconverted_rows``.
    In ``strict`` mode, a failed cast raises :class:`DataQualityError` before anything is written.
    """
    if strict:
        audit = audit_types(
            normalize_sales(raw_df, rules), SALE_TYPES, rules.date_formats
        ).collect()
        cast_failures = {
            row.column_name: row.failed_cells for row in audit if row.failed_cells
        }
        if cast_failures:
            raise DataQualityError(f"cells that will not convert: {cast_failures}")

    normalized_df = normalize_sales(
        raw_df.withColumn("raw", struct(*raw_df.columns)), rules
    )
    typed_df = cast_schema(normalized_df, SALE_TYPES, rules.date_formats)
    cast_failed = col("failed_columns") != ""
    with store.update() as txn:
        txn.replace(
            TYPED_SALES, typed_df.withColumn("raw", when(cast_failed, col("raw")))
        )
        unconverted_df = (
            txn.read(TYPED_SALES).filter(cast_failed).select("raw.*", "failed_columns")
        )
        txn.replace(UNCONVERTED_ROWS, unconverted_df)
        txn.keep_columns(TYPED_SALES, [*raw_df.columns, "failed_columns"])
    return txn.read(TYPED_SALES)


def correct_labels(
    store: TableStore, raw_df: DataFrame, menu: DataFrame, max_edits: int = 1
) -> DataFrame:
    """Correct misspelled labels, writing each correction and its count to ``label_corrections``."""
    normalized_df = normalize_sales(raw_df)
    labels_df = spelling.count_labels(normalized_df, LABEL_COLUMNS)
    labels_df = spelling.correct_spellings(
        labels_df, spelling.build_sales_vocabulary(menu), max_edits
    )
    corrections_df = store.replace(
        LABEL_CORRECTIONS, spelling.get_corrections(labels_df)
    )
    return spelling.apply_corrections(
        normalized_df, corrections_df, LABEL_COLUMNS, stored=True
    )


def deep_clean(
    store: TableStore,
    raw_df: DataFrame,
    menu: DataFrame,
    rules: CleaningRules = ANY_DATE_RULES,
) -> DataFrame:
    """Fix spelling, repair, deduplicate, drop unusable rows and impute amounts with item medians.

    The result is written to ``cleaned_sales``. Dropped rows go to ``removed_rows`` with a reason
    and a ``copies`` count. The ``deep_clean`` metadata record holds each stage's row count.
    """
    normalized_df = normalize_labels(raw_df.select(*SALE_COLUMNS), rules)
    corrected_df = spelling.correct_spelling(
        normalized_df, LABEL_COLUMNS, spelling.build_sales_vocabulary(menu)
    )
    cleaned_df = clean_sales(corrected_df, rules)

    is_unusable = (col("item") == UNKNOWN) & isnull("total_spent")
    reason = coalesce(
        when(col("is_surplus"), "repeated row"),
        rejection_reason(max_lengths={}),
        when(is_unusable, "neither item nor total is known"),
    )
    classified_df, stage_metrics = observe_metrics(
        split_duplicate_counts(cleaned_df).withColumns(
            {"reason": reason, "filled_cells": lit(0)}
        ),
        cleaned_rows=zeroifnull(F.sum("copies")),
        different_rows=count_if(~col("is_surplus")),
        kept_rows=count_if(isnull("reason")),
    )
    # Write complete rows directly. Only the few that need imputation are staged and rewritten.
    target_table = (
        when(isnotnull("reason"), DROPPED_ROWS)
        .when(any_null(AMOUNT_COLUMNS), _PENDING_IMPUTATION)
        .otherwise(CLEANED_SALES)
    )
    table_columns = {
        CLEANED_SALES: (*SALE_COLUMNS, "filled_cells"),
        _PENDING_IMPUTATION: SALE_COLUMNS,
        DROPPED_ROWS: (*SALE_COLUMNS, "reason", "copies"),
    }
    with store.update() as txn:
        txn.drop(*table_columns)
        txn.route(classified_df, target_table, table_columns)
        counts = stage_metrics.get | _impute_pending_rows(txn)
        require_equal(
            "rows after filling", counts["kept_rows"], txn.row_count(CLEANED_SALES)
        )
        txn.records["deep_clean"] = counts
    return txn.read(CLEANED_SALES)


def _impute_pending_rows(txn: Update) -> dict:
    """Impute staged rows with the medians of all valid rows and move them to ``cleaned_sales``."""
    pending_df = txn.read(_PENDING_IMPUTATION)
    valid_df = txn.read(CLEANED_SALES).select(*pending_df.columns).union(pending_df)
    imputed_df, metrics = observe_metrics(
        fill_with_median(
            pending_df,
            AMOUNT_COLUMNS,
            fill_missing_label(col("item")),
            learn_from=valid_df,
        ),
        filled_rows=count_if(col("filled_cells") > 0),
    )
    txn.append(CLEANED_SALES, imputed_df)
    txn.drop(_PENDING_IMPUTATION)
    return metrics.get
