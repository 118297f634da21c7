"""Dry runs, backtests and audit trails for the repair rules applied to raw sales."""

import operator
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    lower,
    struct,
    trunc,
    when,
    zeroifnull,
)

from salesprep.functions.numbers import ratio, round_to
from salesprep.functions.text import concat_matching_names
from salesprep.operators.cleaning import finalize_sales, parse_sales
from salesprep.operators.filters import any_null, filter_computed
from salesprep.operators.repair import repair_sales, build_repair_steps
from salesprep.operators.reshape import aggregate_to_rows
from salesprep.rules import CAFE_RULES, UNKNOWN, CleaningRules
from salesprep.schema import AMOUNT_COLUMNS, KEY, ORDER_COLUMNS, SALE_TYPES

_RULE_COLUMNS = tuple(f"{name}_rule" for name in ORDER_COLUMNS)


def find_derivable_amounts(parsed: DataFrame) -> DataFrame:
    """Return sales with exactly one null amount, adding its column name and derived value."""
    quantity, price, total = map(col, AMOUNT_COLUMNS)
    null_flags = {name: isnull(name) for name in AMOUNT_COLUMNS}
    null_count = reduce(
        operator.add, (flag.cast("int") for flag in null_flags.values())
    )
    derived = coalesce(quantity * price, ratio(total, coalesce(price, quantity)))
    return filter_computed(parsed, null_count == 1).withColumns(
        {
            "missing_column": concat_matching_names(null_flags),
            "derived_value": derived.cast("decimal(24,6)"),
        }
    )


def count_repairs(raw: DataFrame, rules: CleaningRules = CAFE_RULES) -> DataFrame:
    """Count the rows each rule would change and the cells it would fill, as a dry run."""
    traced = repair_sales(parse_sales(raw, rules), rules, trace=True)
    # Rule combinations have low cardinality, so the data is tiny after this aggregation.
    combination_counts = traced.groupBy(*_RULE_COLUMNS).count()
    applied_rules = array(*_RULE_COLUMNS)
    row_count = col("count")

    def build_rule_metrics(rule_no: int) -> dict:
        filled_count = F.size(F.filter(applied_rules, lambda rule: rule == rule_no))
        return {
            "rows_changed": zeroifnull(F.sum(when(filled_count > 0, row_count))),
            "cells_filled": zeroifnull(F.sum(filled_count * row_count)),
        }

    return aggregate_to_rows(
        combination_counts,
        "rule_no",
        {n: build_rule_metrics(n) for n in build_repair_steps(rules)},
    )


def backtest_repairs(raw: DataFrame, rules: CleaningRules = CAFE_RULES) -> DataFrame:
    """Backtest the rules on complete sales by masking one or two fields and repairing them.

    Return one row per set of ``hidden_columns``, masked ``column_name`` and the ``rule_no`` that
    fills it, which is null for unfilled cells. ``correct_cells`` counts how many of the ``cells``
    are restored to their original value; items are compared case-insensitively.
    """
    # Group identical orders first to avoid repairing every sale under all ten masks.
    orders = parse_sales(raw.groupBy(*ORDER_COLUMNS).count(), rules)
    masks = [
        list(masked_cols)
        for size in (1, 2)
        for masked_cols in combinations(ORDER_COLUMNS, size)
    ]
    is_masked = {name: array_contains("hidden", name) for name in ORDER_COLUMNS}
    masked_orders = (
        filter_computed(orders, ~any_null(ORDER_COLUMNS))
        .withColumn("truth", struct(*ORDER_COLUMNS))
        .withColumn("hidden", explode(lit(masks)))
        .withColumns(
            {name: when(~is_masked[name], col(name)) for name in ORDER_COLUMNS}
        )
    )
    column_results = (
        struct(
            lit(name).alias("column_name"),
            col(f"{name}_rule").alias("rule_no"),
            _stored_values_equal(name, col(name), col("truth")[name]).alias(
                "is_correct"
            ),
        )
        for name in ORDER_COLUMNS
    )
    return (
        repair_sales(masked_orders, rules, trace=True)
        .select("hidden", "count", inline(array(*column_results)))
        .filter(array_contains("hidden", col("column_name")))
        .groupBy(
            array_join("hidden", ",").alias("hidden_columns"), "column_name", "rule_no"
        )
        .agg(
            F.sum("count").alias("cells"),
            F.sum(when(col("is_correct"), col("count")).otherwise(0)).alias(
                "correct_cells"
            ),
        )
    )


def _stored_values_equal(column: str, left: Column, right: Column) -> Column:
    if column in AMOUNT_COLUMNS:
        return round_to(left, SALE_TYPES[column]) == round_to(right, SALE_TYPES[column])
    return lower(left) == lower(right)


def clean_with_trace(raw: DataFrame, rules: CleaningRules = CAFE_RULES) -> DataFrame:
    """Clean sales, recording ``<name>_rule`` and ``<name>_raw`` for each repaired cell."""
    with_raw_values = raw.withColumns(
        {f"{name}_raw": col(name) for name in ORDER_COLUMNS}
    )
    traced = finalize_sales(
        repair_sales(parse_sales(with_raw_values, rules), rules, trace=True)
    )
    return traced.withColumns(
        {
            f"{name}_raw": when(col(f"{name}_rule") > 0, col(f"{name}_raw"))
            for name in ORDER_COLUMNS
        }
    )


def build_audit_trail(traced: DataFrame) -> DataFrame:
    """Return the raw text, new value and rule for each cell :func:`clean_with_trace` repaired."""
    audit_entries = (
        struct(
            lit(name).alias("column_name"),
            col(f"{name}_raw").alias("raw_text"),
            col(name).cast("string").alias("new_text"),
            col(f"{name}_rule").alias("rule_no"),
        )
        for name in ORDER_COLUMNS
    )
    return (
        filter_computed(traced, greatest(*_RULE_COLUMNS) > 0)
        .select(KEY, inline(array(*audit_entries)))
        .filter(col("rule_no") > 0)
    )


def repair_impact_by_month(
    raw: DataFrame, rules: CleaningRules = CAFE_RULES
) -> DataFrame:
    """Compare monthly known-item counts, units and revenue before and after repair."""
    before = parse_sales(raw, rules).withColumns(
        {
            "_item": col("item"),
            "_quantity": round_to(col("quantity"), SALE_TYPES["quantity"]),
            "_total": col("total_spent"),
        }
    )
    return (
        finalize_sales(repair_sales(before, rules))
        .groupBy(trunc("transaction_date", "month").alias("sale_month"))
        .agg(
            count("*").alias("row_count"),
            count("_item").alias("named_before"),
            count_if(col("item") != UNKNOWN).alias("named_after"),
            F.sum("_quantity").alias("units_before"),
            F.sum("quantity").alias("units_after"),
            F.sum("_total").alias("revenue_before"),
            F.sum("total_spent").alias("revenue_after"),
        )
    )
