"""Seismic activity metrics by region.

Events can be heavily skewed towards one region, so window functions here run only over rows pre-aggregated
by day, month or magnitude bin.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismicspark.functions.columns import all_not_null
from seismicspark.functions.measures import (
    to_decimal_sql,
    is_plausible_magnitude,
    risk_index,
)
from seismicspark.functions.text import filter_events_with_region, isin_ignore_case
from seismicspark.functions.times import (
    in_time_range,
    epoch_ms,
    utc_date,
    utc_month,
    utc_time,
)
from seismicspark.models.dimensions import CALENDAR_START
from seismicspark.models.facts import counted_events
from seismicspark.operators.ordered import (
    exact_percentiles,
    build_ordered_groups,
    previous,
    rank_by_count,
    top,
)
from seismicspark.operators.periods import fill_missing_months


def get_top_regions(events: DataFrame, limit: int = 25) -> DataFrame:
    """Return the top `limit` regions by event count, breaking ties by region name ascending."""
    counts = (
        filter_events_with_region(counted_events(events))
        .groupBy("region")
        .agg(F.count("*").alias("event_count"), F.max("mag").alias("max_magnitude"))
    )
    return top(counts, limit, "region_rank", F.desc("event_count"), "region").select(
        "region_rank", *counts.columns
    )


def compute_monthly_trend(events: DataFrame, run_date: date) -> DataFrame:
    """Compute monthly activity since each region's first event, with rank, trailing 12-month and prior-year counts."""
    monthly = (
        filter_events_with_region(
            counted_events(events).filter(
                in_time_range("time", CALENDAR_START, run_date)
            )
        )
        .groupBy("region", utc_month("time").alias("month_start"))
        .agg(F.count("*").alias("event_count"), F.max("mag").alias("max_magnitude"))
    )
    month_window = Window.partitionBy("region").orderBy("month_start")
    trend = fill_missing_months(
        monthly, ["region"], run_date, zeroed=["event_count"]
    ).withColumns(
        {
            "trailing_12m_count": F.sum("event_count").over(
                month_window.rowsBetween(-11, 0)
            ),
            "prior_year_count": F.lag("event_count", 12).over(month_window),
        }
    )
    ranked = rank_by_count(trend, "month_start", "event_count", "month_rank")
    return ranked.select(*trend.columns, F.col("month_rank").cast("int"))


def detect_activity_spikes(
    events: DataFrame,
    baseline_days: int = 30,
    min_events: int = 5,
    z_threshold: int = 3,
) -> DataFrame:
    """Return days when a region's count is more than `z_threshold` standard deviations above its trailing mean."""
    daily = (
        filter_events_with_region(counted_events(events).filter(all_not_null("time")))
        .groupBy("region", utc_date("time").alias("event_date"))
        .agg(F.count("*").alias("event_count"), F.max("mag").alias("max_magnitude"))
    )
    baseline_window = (
        Window.partitionBy("region")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    count = F.col("event_count").cast("decimal(15,0)")
    total, sum_squares = (
        F.coalesce(F.sum(value).over(baseline_window), F.lit(0))
        for value in (count, count * count)
    )
    # Scale both sides to integers and square them, so the comparison is exact at the threshold.
    scaled = daily.withColumns(
        {
            "total": total,
            "excess": baseline_days * count - total,
            "variance": baseline_days * sum_squares - total * total,
        }
    )
    excess = F.col("excess")
    is_spike = (
        (count >= min_events)
        & (excess > 0)
        & (excess * excess > z_threshold**2 * F.col("variance"))
    )
    return scaled.filter(is_spike).select(
        "region",
        "event_date",
        "event_count",
        (F.col("total").cast("double") / baseline_days).alias("baseline_mean"),
        (F.sqrt("variance") / baseline_days).alias("baseline_stddev"),
        "max_magnitude",
    )


def get_top_risk_events(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` events by risk index per region, breaking ties by latest time, then smallest id.

    Spark applies the limit in each task before the shuffle, so no single task receives all of a region's events.
    """
    scored = filter_events_with_region(
        events.filter(all_not_null("mag", "sig"))
    ).withColumn("risk_index", risk_index())
    rank_window = Window.partitionBy("region").orderBy(
        F.desc("risk_index"), F.desc_nulls_last("time"), "id"
    )
    top_events = scored.withColumn(
        "event_rank", F.row_number().over(rank_window)
    ).filter(F.col("event_rank") <= top_n)
    return top_events.select(
        "region",
        "event_rank",
        "id",
        F.col("mag").alias("magnitude"),
        "risk_index",
        utc_time("time").alias("event_time"),
    )


def compute_magnitude_distribution(
    events: DataFrame, min_events: int = 25
) -> DataFrame:
    """Count earthquakes per region and 0.1-magnitude bin, with each region's completeness bin and b-value.

    The catalog is assumed complete at and above the modal bin (maximum curvature). The b-value is Aki's (1965)
    maximum-likelihood slope over that range, corrected for binning, and requires at least `min_events` events in it.
    """
    earthquakes = filter_events_with_region(
        events.filter(isin_ignore_case("type", "earthquake") & is_plausible_magnitude())
    )
    magnitude_bin = F.expr(f"int(round({to_decimal_sql('mag')} * 10)) AS bin")
    bins = earthquakes.groupBy("region", magnitude_bin).agg(
        F.count("*").alias("event_count")
    )

    region_window = Window.partitionBy("region")
    count = F.col("event_count")
    completeness_bin = F.col("completeness_bin")
    bins = bins.withColumns(
        {
            "count_at_least": F.sum(count).over(region_window.orderBy(F.desc("bin"))),
            "completeness_bin": F.min_by("bin", F.struct(-count, "bin")).over(
                region_window
            ),
        }
    )
    count_if_complete = F.when(F.col("bin") >= completeness_bin, count)
    complete_count = F.sum(count_if_complete).over(region_window)
    mean_excess = (
        F.sum(count_if_complete * (F.col("bin") - completeness_bin)).over(region_window)
        / complete_count
    )
    b_value = math.log10(math.e) / ((mean_excess + 0.5) / 10)
    return bins.withColumn("b_value", F.when(complete_count >= min_events, b_value))


def compute_recurrence_intervals(
    events: DataFrame, as_of: date, thresholds: Sequence[int] = (1, 3, 5)
) -> DataFrame:
    """Compute inter-event time statistics and time since the last event per region and magnitude threshold."""
    keys = ["region", "min_magnitude"]
    time = F.col("time")
    tie_count = F.col("events") - 1
    timestamp_counts = (
        filter_events_with_region(
            events.filter((time <= epoch_ms(as_of)) & (F.col("mag") >= min(thresholds)))
        )
        .withColumn("min_magnitude", F.explode(F.lit(list(thresholds))))
        .filter(F.col("mag") >= F.col("min_magnitude"))
        .groupBy(*keys, "time")
        .agg(F.count("*").alias("events"))
    )
    timestamp_counts = build_ordered_groups(timestamp_counts, keys, ["time"])

    # Each timestamp contributes one gap to the previous timestamp, plus a zero gap per additional event sharing it.
    gaps = F.array(
        F.struct(
            (time - F.col("time_before")).alias("gap"),
            F.lit(1).cast("long").alias("gaps"),
        ),
        F.struct(
            F.when(tie_count > 0, 0).cast("long").alias("gap"), tie_count.alias("gaps")
        ),
    )
    histogram = (
        timestamp_counts.scan(time_before=previous(time))
        .rows.select(*keys, F.inline(gaps))
        .groupBy(*keys, "gap")
        .agg(F.sum("gaps").alias("gaps"))
    )
    percentiles = exact_percentiles(
        histogram, keys, "gap", "gaps", {"median_gap_ms": 50, "max_gap_ms": 100}
    )
    totals = timestamp_counts.rows.groupBy(*keys).agg(
        F.sum("events").alias("event_count"),
        F.try_divide(F.max(time) - F.min(time), F.sum("events") - 1).alias(
            "mean_gap_ms"
        ),
        (epoch_ms(as_of) - F.max(time)).alias("quiet_ms"),
    )
    return totals.join(percentiles, keys, "left").select(
        *keys, "event_count", "mean_gap_ms", "median_gap_ms", "max_gap_ms", "quiet_ms"
    )
