"""Time series and calendar rollups of activity and risk."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismicspark.functions.columns import all_not_null
from seismicspark.functions.coordinates import LOCATION_COLUMNS, with_position
from seismicspark.functions.measures import risk_from_units, risk_units
from seismicspark.functions.times import in_time_range, utc_date
from seismicspark.models.dimensions import CALENDAR_START, generate_calendar_days
from seismicspark.models.facts import counted_events

_ROLLUP_LEVELS = ["day", "month", "quarter", "year", "all"]


def _aggregate_by_location_day(events: DataFrame, start: date, end: date) -> DataFrame:
    """Aggregate events by coordinate triple and day, limiting skew to at most one row per location per day."""
    return (
        with_position(counted_events(events).filter(in_time_range("time", start, end)))
        .groupBy(*LOCATION_COLUMNS, utc_date("time").alias("date_day"))
        .agg(
            F.count("*").alias("events"),
            F.sum(risk_units()).alias("risk"),
            F.max("mag").alias("mag"),
        )
    )


def compute_location_trend(events: DataFrame, run_date: date) -> DataFrame:
    """Compute daily and trailing seven-day risk per location, for each day with an event in its trailing window."""
    location_days = _aggregate_by_location_day(
        events, CALENDAR_START - timedelta(days=6), run_date
    ).filter(all_not_null(*LOCATION_COLUMNS))
    # Each day contributes to its own window and the next six. Repartition first to avoid shuffling the exploded rows.
    exploded = (
        location_days.repartition(*LOCATION_COLUMNS)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .withColumn("date_day", F.date_add("date_day", F.col("age")))
        .filter(
            (F.col("date_day") >= F.lit(CALENDAR_START))
            & (F.col("date_day") < F.lit(run_date))
        )
    )
    is_event_day = F.col("age") == 0
    return exploded.groupBy(*LOCATION_COLUMNS, "date_day").agg(
        F.sum(F.when(is_event_day, F.col("events")).otherwise(0)).alias("event_count"),
        risk_from_units(F.sum(F.when(is_event_day, F.col("risk")))).alias("risk_sum"),
        F.sum("events").alias("event_count_7d"),
        risk_from_units(F.sum("risk")).alias("risk_sum_7d"),
    )


def _period_start(level: str, day: Column) -> Column:
    if level == "all":
        return F.when(day.isNotNull(), F.lit(CALENDAR_START))
    return day if level == "day" else F.trunc(day, level)


def roll_up_calendar(events: DataFrame, run_date: date) -> DataFrame:
    """Roll up totals by day, month, quarter, year and overall, including periods with no events.

    Distinct location counts are not additive across days. However, each location first appears in a period on
    exactly one day, and first occurrences are additive, so all five levels derive from one daily aggregate.
    """
    day = F.col("date_day")
    location_days = _aggregate_by_location_day(
        events, CALENDAR_START, run_date
    ).withColumn(
        "day_before",
        F.lag(day).over(Window.partitionBy(*LOCATION_COLUMNS).orderBy(day)),
    )
    is_first_in_period = {
        level: all_not_null(*LOCATION_COLUMNS)
        & ~_period_start(level, day).eqNullSafe(
            _period_start(level, F.col("day_before"))
        )
        for level in _ROLLUP_LEVELS
    }
    daily = location_days.groupBy("date_day").agg(
        F.sum("events").alias("events"),
        F.sum("risk").alias("risk"),
        F.max("mag").alias("mag"),
        *[
            F.count_if(is_first).alias(f"new_to_{level}")
            for level, is_first in is_first_in_period.items()
        ],
    )

    periods = [
        F.struct(
            F.lit(level).alias("level"),
            _period_start(level, day).alias("period_start"),
            F.col(f"new_to_{level}").alias("new_locations"),
        )
        for level in _ROLLUP_LEVELS
    ]
    return (
        generate_calendar_days(events.sparkSession, run_date)
        .join(daily, "date_day", "left")
        .select("events", "risk", "mag", F.inline(F.array(*periods)))
        .groupBy("level", "period_start")
        .agg(
            F.count("*").alias("day_count"),
            F.count("events").alias("active_days"),
            F.coalesce(F.sum("events"), F.lit(0)).alias("event_count"),
            F.coalesce(F.sum("new_locations"), F.lit(0)).alias("location_count"),
            F.max("mag").alias("max_magnitude"),
            risk_from_units(F.sum("risk")).alias("risk_sum"),
        )
    )
