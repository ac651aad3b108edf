"""Event filters shared by the catalog statistics."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismicspark.functions.columns import all_not_null
from seismicspark.functions.coordinates import LOCATION_COLUMNS, filter_located_events
from seismicspark.functions.measures import is_plausible_magnitude
from seismicspark.functions.sphere import point_columns
from seismicspark.functions.text import isin_ignore_case
from seismicspark.functions.times import DAY_MS, epoch_ms, utc_month

# Fraction of the events that may predate continuous recording.
_HISTORIC_SHARE = 0.01


def timed_points(events: DataFrame) -> DataFrame:
    """Select `id`, `mag`, `time`, location and point columns for events with a magnitude, time and epicentre."""
    return filter_located_events(events.filter(all_not_null("mag", "time"))).select(
        "id", "mag", "time", *LOCATION_COLUMNS, *point_columns()
    )


@dataclass(frozen=True)
class Period:
    start_ms: int
    end_ms: int
    days: float
    """Equivalent duration of continuous recording, used as the denominator for rates."""

    @property
    def years(self) -> float:
        return self.days / 365.25


def observed_earthquakes(events: DataFrame, as_of: date) -> tuple[DataFrame, Period]:
    """Return the `timed_points` of all natural earthquakes before `as_of`, and their observation period.

    Catalogs begin with decades of sparse historical events, which must not dilute the rates. The recording rate is
    therefore measured from the month in which the cumulative count reaches 1% of all earthquakes. Earlier events
    extend the duration by the time they would have taken at that rate.
    """
    end_ms = epoch_ms(as_of)
    earthquakes = events.filter(
        isin_ignore_case("type", "earthquake")
        & is_plausible_magnitude()
        & (F.col("time") < end_ms)
    )
    monthly_stats = earthquakes.groupBy(F.unix_date(utc_month("time"))).agg(
        F.count("*"), F.min("time")
    )
    # Safe to collect: there is at most one row per calendar month.
    if not (months := sorted(monthly_stats.collect())):
        return timed_points(earthquakes), Period(end_ms, end_ms, days=1.0)
    month_start_days, counts, min_times = np.array(months).T
    start_idx = np.searchsorted(np.cumsum(counts), _HISTORIC_SHARE * counts.sum())
    days = (
        (end_ms / DAY_MS - month_start_days[start_idx])
        * counts.sum()
        / counts[start_idx:].sum()
    )
    return timed_points(earthquakes), Period(int(min_times[0]), end_ms, float(days))
