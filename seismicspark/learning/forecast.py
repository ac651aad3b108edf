"""One-week-ahead forecasts of event counts per region."""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismicspark.functions.text import filter_events_with_region
from seismicspark.functions.times import DAY_MS, epoch_ms
from seismicspark.session import materialize

# Hyperparameter grid: the rolling median's window size, and the weight of last week's deviation from that median.
_LEVEL_WINDOW_WEEKS = (5, 13, 25)
_PERSISTENCE_WEIGHTS = (0.0, 0.1, 0.2, 0.3, 0.5, 0.7)


def _forecast(window_weeks: int, persistence: float) -> Column:
    return (1 - persistence) * F.col(f"median_{window_weeks}") + persistence * F.col(
        "previous_count"
    )


def _build_weekly_series(events: DataFrame, cutoff: date, weeks: int) -> DataFrame:
    """Build weekly counts, lagged counts and rolling medians for each region with events before `cutoff`.

    `week` is relative to `cutoff`. A training week is omitted only if it and its longest lookback window have no
    events, in which case every candidate model would have zero error.
    """
    week = F.floor((F.col("time") - epoch_ms(cutoff)) / (7 * DAY_MS)).cast("int")
    max_lag = max(_LEVEL_WINDOW_WEEKS)
    events_in_range = filter_events_with_region(
        events.filter(F.col("time") < epoch_ms(cutoff) + weeks * 7 * DAY_MS)
    )
    counts = events_in_range.groupBy("region", week.alias("week")).count()
    counts = counts.withColumn(
        "first_week", F.min("week").over(Window.partitionBy("region"))
    ).filter("first_week < 0")
    lagged_counts = counts.withColumn("age", F.expr(f"explode(sequence(0, {max_lag}))"))
    forecast_spine = counts.filter("week = first_week").selectExpr(
        "region", f"explode(sequence(0, {weeks - 1}))", "0", "0"
    )
    lag_aggregates = [f"sum(if(age = {lag}, count, 0))" for lag in range(max_lag + 1)]
    series = (
        lagged_counts.selectExpr("region", "week + age AS week", "age", "count")
        .union(forecast_spine)
        .filter(F.col("week") < weeks)
        .groupBy("region", "week")
        .agg(F.expr(f"array({', '.join(lag_aggregates)}) AS counts"))
    )
    medians = [
        f"sort_array(slice(counts, 2, {window}))[{window // 2}] AS median_{window}"
        for window in _LEVEL_WINDOW_WEEKS
    ]
    return materialize(
        series.selectExpr(
            "region",
            "week",
            "counts[0] AS actual_count",
            "counts[1] AS previous_count",
            *medians,
        )
    )


def forecast_weekly_counts(
    events: DataFrame, cutoff: date, weeks: int = 12
) -> DataFrame:
    """Forecast counts one week ahead for `weeks` weeks starting at `cutoff`, for each region with earlier events.

    Each forecast is the region's rolling median, which is robust to aftershock bursts, plus a fraction of last week's
    deviation from it. A grid search selects the parameters with the lowest total absolute error before `cutoff`.
    """
    series = _build_weekly_series(events, cutoff, weeks)
    week = F.col("week")
    param_grid = list(product(_LEVEL_WINDOW_WEEKS, _PERSISTENCE_WEIGHTS))
    errors = [
        F.sum(F.abs(_forecast(*params) - F.col("actual_count")))
        for params in param_grid
    ]
    _, best_params = min(
        zip(
            [error or 0 for error in series.filter(week < 0).agg(*errors).first()],
            param_grid,
        )
    )
    return series.filter(week >= 0).select(
        "region",
        F.date_add(F.lit(cutoff), 7 * week).alias("week_start"),
        "actual_count",
        "previous_count",
        _forecast(*best_params).alias("forecast_count"),
    )
