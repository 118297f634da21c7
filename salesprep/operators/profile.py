"""Data quality profiling for tables before and after cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    length,
    lower,
    trim,
    when,
)

from salesprep.functions.dates import is_known_date
from salesprep.functions.labels import is_known
from salesprep.functions.text import concat_matching_names
from salesprep.metrics import has_observed_metrics, observe_metrics
from salesprep.operators.reshape import aggregate_to_rows, value_counts
from salesprep.sources.inline import inline_table

# Maps each profile metric to the placeholder value it counts.
_MARKER_COUNTS = {"blank_cells": "", "error_cells": "error", "unknown_cells": "unknown"}


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, placeholder, padded and distinct counts and max length per text column.

    The table is scanned once. Each check then runs once per distinct value, not once per cell.
    """
    counts = value_counts(df, columns)
    zero_rows = [(name, 0) for name in columns]
    zero_counts = inline_table(
        df.sparkSession, zero_rows, "column_name string, row_count long"
    )
    value = col("value")

    def count_cells_where(condition: Column) -> Column:
        return F.sum(when(condition, col("row_count")).otherwise(0))

    return (
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_cells_where(value.isNull()).alias("null_cells"),
            *(
                count_cells_where(lower(trim(value)) == marker).alias(name)
                for name, marker in _MARKER_COUNTS.items()
            ),
            count_cells_where(trim(value) != value).alias("padded_cells"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the table's ``row_count`` and the ``null_cells`` for each column, of any type."""
    aggs_by_column = {
        name: {"row_count": count("*"), "null_cells": count_if(isnull(name))}
        for name in columns
    }
    return aggregate_to_rows(df, "column_name", aggs_by_column)


def null_patterns(
    df: DataFrame, columns: Sequence[str], **measures: Column
) -> DataFrame:
    """Group by null pattern and return ``missing_columns``, ``row_count`` and any aggregates."""
    return (
        df.groupBy(*(isnull(name).alias(f"_no_{name}") for name in columns))
        .agg(
            count("*").alias("row_count"),
            *(m.alias(name) for name, m in measures.items()),
        )
        .select(
            concat_matching_names({name: col(f"_no_{name}") for name in columns}).alias(
                "missing_columns"
            ),
            "row_count",
            *measures,
        )
    )


def sales_overview(sales: DataFrame) -> DataFrame:
    """Summarize typed sales in one row: null counts, placeholder rows, date range and totals."""
    day = col("transaction_date")
    known_date = when(is_known_date(day), day)
    is_complete = (
        is_known(col("item")) & is_known(col("payment_method")) & is_known_date(day)
    )
    return sales.agg(
        count("*").alias("row_count"),
        count_if(isnull("quantity")).alias("null_quantities"),
        count_if(isnull("price_per_unit")).alias("null_prices"),
        count_if(isnull("total_spent")).alias("null_totals"),
        count_if(~is_complete).alias("placeholder_rows"),
        F.min(known_date).alias("first_date"),
        F.max(known_date).alias("last_date"),
        F.sum("quantity").alias("units"),
        F.sum("total_spent").alias("revenue"),
    )


def control_totals(
    sales: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Return one row of control totals for reconciling two versions of a typed sales table.

    If an ``observation`` from :func:`with_control_totals` has already collected metrics, return
    those instead of scanning the table again.
    """
    totals = sales.agg(
        *(total.alias(name) for name, total in _control_aggregates().items())
    )
    if observation is None or not has_observed_metrics(observation):
        return totals
    metrics = observation.get
    return inline_table(
        sales.sparkSession, [[*metrics.values()]], totals.select(*metrics).schema
    )


def with_control_totals(
    sales: DataFrame, figures: Sequence[str]
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the named :func:`control_totals` on the next action."""
    aggregates = _control_aggregates()
    return observe_metrics(sales, **{name: aggregates[name] for name in figures})


def _control_aggregates() -> dict[str, Column]:
    return {
        "row_count": count("*"),
        "date_count": count("transaction_date"),
        "units": F.sum("quantity"),
        "revenue": F.sum("total_spent"),
    }
