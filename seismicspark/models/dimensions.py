"""The location, source and date dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismicspark.functions.coordinates import LOCATION_COLUMNS
from seismicspark.functions.keys import SOURCE_COLUMNS, location_key, source_key

CALENDAR_START = date(2000, 1, 1)

# Hardcoded in English so the output does not depend on locale or time zone.
_DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
_MONTH_NAMES = "January February March April May June July August September October November December".split()


def location_dimension(staged: DataFrame) -> DataFrame:
    """Return distinct coordinate triples with their surrogate keys, including incomplete and invalid triples."""
    return (
        staged.select(*LOCATION_COLUMNS)
        .distinct()
        .select(location_key().alias("location_id"), *LOCATION_COLUMNS)
    )


def source_dimension(staged: DataFrame) -> DataFrame:
    """Return distinct (network, event code) pairs with their surrogate keys, including pairs with nulls."""
    return (
        staged.select(*SOURCE_COLUMNS)
        .distinct()
        .select(source_key().alias("source_id"), *SOURCE_COLUMNS)
    )


def generate_calendar_days(
    spark: SparkSession, end: date, start: date = CALENDAR_START
) -> DataFrame:
    """Generate one `date_day` row per day from `start` (inclusive) to `end` (exclusive)."""
    offsets = spark.range(max((end - start).days, 0), numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )


def _lookup_name(names: Sequence[str], index: Column) -> Column:
    return F.element_at(F.lit(list(names)), index)


def date_dimension(
    spark: SparkSession, end: date, start: date = CALENDAR_START
) -> DataFrame:
    """Add calendar attributes to `generate_calendar_days`. Non-ISO weeks start on Sunday, ISO weeks on Monday."""
    day = F.col("date_day")
    week_start = F.date_sub(day, F.dayofweek(day) - 1)
    iso_week_start = F.date_sub(day, F.weekday(day))
    quarter_start = F.trunc(day, "quarter")
    year_start = F.trunc(day, "year")
    day_name = _lookup_name(_DAY_NAMES, F.weekday(day) + 1)
    month_name = _lookup_name(_MONTH_NAMES, F.month(day))
    return generate_calendar_days(spark, end, start).withColumns(
        {
            "prior_date_day": F.date_sub(day, 1),
            "next_date_day": F.date_add(day, 1),
            "prior_year_date_day": F.add_months(day, -12),
            "prior_year_same_weekday": F.date_sub(day, 364),
            "day_of_week": F.dayofweek(day),
            "day_of_week_iso": F.weekday(day) + 1,
            "day_name": day_name,
            "day_name_short": F.substring(day_name, 1, 3),
            "day_of_month": F.dayofmonth(day),
            "day_of_year": F.dayofyear(day),
            "week_start_date": week_start,
            "week_end_date": F.date_add(week_start, 6),
            "iso_week_start_date": iso_week_start,
            "iso_week_end_date": F.date_add(iso_week_start, 6),
            "iso_week_of_year": F.weekofyear(day),
            "iso_year": F.year(F.date_add(iso_week_start, 3)),
            "month_of_year": F.month(day),
            "month_name": month_name,
            "month_name_short": F.substring(month_name, 1, 3),
            "month_start_date": F.trunc(day, "month"),
            "month_end_date": F.last_day(day),
            "quarter_of_year": F.quarter(day),
            "quarter_start_date": quarter_start,
            "quarter_end_date": F.last_day(F.add_months(quarter_start, 2)),
            "year_number": F.year(day),
            "year_start_date": year_start,
            "year_end_date": F.last_day(F.add_months(year_start, 11)),
        }
    )
