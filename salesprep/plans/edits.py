"""Apply conditional edits to a stored table, like a sequence of SQL UPDATE statements."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, raise_error, when
from pyspark.sql.types import StructField

from salesprep.errors import require_equal
from salesprep.metrics import observe_metrics
from salesprep.operators.columns import update_where
from salesprep.operators.constraints import enforce_constraints
from salesprep.operators.filters import any_of, filter_computed
from salesprep.schema import KEY
from salesprep.sources.store import TableStore


@dataclass(frozen=True)
class Edit:
    """A predicate and column assignments, all given as row-level SQL expressions."""

    where: str
    set: Mapping[str, str]


def edits_from_json(text: str) -> list[Edit]:
    """Parse a JSON list such as ``[{"where": "item = 'Tee'", "set": {"item": "'Tea'"}}]``."""
    try:
        edits = [Edit(**entry) for entry in json.loads(text)]
        expressions = [
            expr for edit in edits for expr in (edit.where, *edit.set.values())
        ]
    except (TypeError, AttributeError) as error:
        raise ValueError('every edit needs a "where" and an object "set"') from error
    if not all(isinstance(expr, str) for expr in expressions):
        raise ValueError("conditions and values must be SQL expressions in strings")
    return edits


def edit_table(
    store: TableStore,
    table: str,
    edits: Sequence[Edit],
    key: str = KEY,
    dry_run: bool = False,
) -> list[int]:
    """Apply edits sequentially and return the number of rows each one changed.

    Each edit sees the result of the previous ones, and the schema is preserved. ``<table>_edits``
    records the key of every changed row, with the edit numbers in ``changed_by``. A failed cast or
    key violation fails the job and leaves both tables unchanged. A dry run only returns the counts.
    """
    with store.update() as txn:
        df = txn.read(table)
        edited_df, flags = _apply_edits(df, edits)
        count_exprs = {flag: count_if(flag) for flag in flags}
        if dry_run:
            return list(edited_df.agg(count("*"), *count_exprs.values()).first()[1:])

        rows_before = txn.row_count(table)
        observed_df, metrics = observe_metrics(
            edited_df, rows=count("*"), **count_exprs
        )
        rows_after = txn.replace(table, observed_df.select(*df.columns))
        require_equal(f"rows of {table}", rows_before, rows_after)
        if any(key in edit.set for edit in edits):
            enforce_constraints(txn.read(table), key, max_lengths={})

        edit_numbers = (
            when(col(flag), str(number)) for number, flag in enumerate(flags, 1)
        )
        changed_df = filter_computed(edited_df, any_of(map(col, flags)))
        changed_by = concat_ws(",", *edit_numbers).alias("changed_by")
        txn.replace(get_audit_table_name(table), changed_df.select(key, changed_by))
        txn.records[get_audit_table_name(table)] = {
            "changed_rows": [metrics.get[flag] for flag in flags]
        }
    return txn.records[get_audit_table_name(table)]["changed_rows"]


def get_audit_table_name(table: str) -> str:
    """Return the name of the audit table listing the rows changed by the latest edits."""
    return f"{table}_edits"


def _apply_edits(df: DataFrame, edits: Sequence[Edit]) -> tuple[DataFrame, list[str]]:
    """Return the edited DataFrame and the names of its change flag columns, one per edit."""
    schema = df.schema
    flags = [f"_changed_{index}" for index in range(len(edits))]
    for edit, flag in zip(edits, flags):
        assignments = {
            name: _cast_or_fail(F.expr(value), schema[name])
            for name, value in edit.set.items()
        }
        has_changes = any_of(
            ~col(name).eqNullSafe(value) for name, value in assignments.items()
        )
        df = df.withColumn(flag, when(F.expr(edit.where), has_changes).otherwise(False))
        df = update_where(df, col(flag), assignments)
    return df, flags


def _cast_or_fail(value: Column, field: StructField) -> Column:
    """Cast a value to the field's type, raising on an invalid cast regardless of ANSI mode."""
    cast_value = value.try_cast(field.dataType)
    error = raise_error(
        f"a new value of {field.name} is no {field.dataType.simpleString()}"
    )
    return when(value.isNull() | cast_value.isNotNull(), cast_value).otherwise(error)
