"""Forecast each item's daily revenue as its recent share of the weekday's typical total revenue.

Weekly seasonality is estimated across all items, since most have too few sales for a per-item
estimate. Both components are medians, so the forecast is robust to holidays and closures.
"""

import logging
from bisect import bisect_right
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    lit,
    median,
    sequence,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from salesprep.metrics import observe_metrics
from salesprep.operators import reports
from salesprep.operators.filters import exclude_placeholders
from salesprep.schema import REVENUE_TYPE
from salesprep.sources.scratch import checkpoint_with_aggregates
from salesprep.sources.store import TableStore

REVENUE_FORECAST = "revenue_forecast"

# Lookback window of each component, in days before the forecast starts.
_SEASONALITY_DAYS = 26 * 7
_SHARE_DAYS = 4 * 7
_BASELINE_DAYS = 8 * 7

_EPOCH = date(1970, 1, 1)

logger = logging.getLogger(__name__)


def last_trading_day(sales: DataFrame) -> date | None:
    """Return the latest sale date, ignoring outliers such as a mistyped year.

    A date is an outlier if its trailing four-week window has fewer than half as many days with
    sales as the most active window. Only distinct dates are collected, which bounds driver memory.
    """
    dated_sales = exclude_placeholders(sales, ["item"], ["transaction_date"])
    date_rows = dated_sales.select(unix_date("transaction_date")).distinct().collect()
    days = sorted(day for (day,) in date_rows)
    active_counts = {
        day: i - bisect_right(days, day - _SHARE_DAYS) for i, day in enumerate(days, 1)
    }
    max_active_count = max(active_counts.values(), default=0)
    valid_days = [day for day in days if 2 * active_counts[day] >= max_active_count]
    if outliers := [day for day in days if day > valid_days[-1]]:
        logger.warning(
            "passed over %d stray dates after the last trading day", len(outliers)
        )
    return _EPOCH + timedelta(days=valid_days[-1]) if days else None


def forecast_revenue(
    sales: DataFrame,
    horizon: int = 28,
    held_out_days: int = 0,
    as_of: date | None = None,
) -> DataFrame:
    """Forecast ``horizon`` days for every known item with sales before the forecast starts.

    The training cutoff is ``as_of`` (by default the latest date) minus ``held_out_days``. The
    forecast starts the next day and is fitted only on data up to the cutoff. A warning is logged
    if the preceding weeks have few days with sales. ``actual_revenue`` is zero for days without
    revenue and null for future dates. ``baseline_revenue`` is the item's median for the same
    weekday over the preceding eight weeks.
    """
    facts = exclude_placeholders(
        reports.build_sales_facts(sales), ["item"], ["transaction_date"]
    )
    daily_revenue, stats = checkpoint_with_aggregates(
        reports.totals(facts, ["item", "transaction_date"], "revenue"),
        days=collect_set(unix_date("transaction_date")),
    )
    as_of_day = (as_of - _EPOCH).days if as_of else max(stats["days"], default=0)
    active_days = sum(
        0 <= as_of_day - held_out_days - day < _SHARE_DAYS for day in stats["days"]
    )
    if 4 * active_days < _SHARE_DAYS:
        logger.warning(
            "only %d of the %d days before the forecast have sales",
            active_days,
            _SHARE_DAYS,
        )

    as_of_date = date_from_unix_date(lit(as_of_day))
    start = date_add(as_of_date, 1 - held_out_days)
    day = col("transaction_date")
    revenue = col("revenue")
    weekday_median = col("usual_revenue")

    def is_in_lookback(days: int) -> Column:
        return (day >= date_sub(start, days)) & (day < start)

    # Seven rows, each the median of at most 26 daily totals.
    seasonality = (
        reports.totals(
            daily_revenue.filter(is_in_lookback(_SEASONALITY_DAYS)), [day], "revenue"
        )
        .groupBy(weekday(day).alias("weekday"))
        .agg(median(revenue).alias("usual_revenue"))
    )
    date_spine = sequence(date_sub(start, _BASELINE_DAYS), date_add(start, horizon - 1))
    series = (
        daily_revenue.filter(day < start)
        .select("item")
        .distinct()
        .withColumn("transaction_date", explode(date_spine))
        .join(daily_revenue, ["item", "transaction_date"], "left")
        .withColumns({"revenue": zeroifnull(revenue), "weekday": weekday(day)})
        .join(broadcast(seasonality), "weekday", "left")
    )
    share = median(
        when(is_in_lookback(_SHARE_DAYS), try_divide(revenue, weekday_median))
    )
    baseline = median(when(day < start, revenue))
    return series.select(
        "item",
        day,
        when(day <= as_of_date, revenue).cast(REVENUE_TYPE).alias("actual_revenue"),
        zeroifnull(share.over(Window.partitionBy("item")) * weekday_median).alias(
            "forecast_revenue"
        ),
        baseline.over(Window.partitionBy("item", "weekday")).alias("baseline_revenue"),
    ).filter(day >= start)


def backtest_forecast(store: TableStore, sales: DataFrame, days: int = 28) -> DataFrame:
    """Hold out and forecast the latest ``days`` days, and store the result as ``revenue_forecast``.

    The record of the same name holds the total absolute error of the model and of the baseline.
    """

    def sum_absolute_error(column: str) -> Column:
        return F.sum(F.abs(col(column) - col("actual_revenue")))

    forecasts, observation = observe_metrics(
        forecast_revenue(sales, horizon=days, held_out_days=days),
        error=sum_absolute_error("forecast_revenue"),
        baseline_error=sum_absolute_error("baseline_revenue"),
    )
    with store.update() as update:
        update.replace(REVENUE_FORECAST, forecasts)
        update.records[REVENUE_FORECAST] = observation.get
    return update.read(REVENUE_FORECAST)
