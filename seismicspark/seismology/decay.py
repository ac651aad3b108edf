"""Aftershock decay rate estimation for strong earthquakes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismicspark.functions.measures import is_plausible_magnitude
from seismicspark.functions.sphere import (
    POINT_COLUMNS,
    add_probe_prefix,
    max_chord_to_box,
    chord_km,
    min_max_aggregates,
)
from seismicspark.functions.times import DAY_MS
from seismicspark.operators.neighbours import build_radius_search
from seismicspark.operators.proximity import Grid, SearchSpec, proximity_join
from seismicspark.operators.skew import lookup_join
from seismicspark.seismology.selections import timed_points
from seismicspark.session import materialize_measured

# Omori's law: the rate t days after a shock is proportional to (t + offset) ** -exponent.
_OMORI_OFFSET_DAYS = 0.05
_EXPONENT_RANGE = (0.1, 3.0)
_BISECTIONS = 48

# Bin width for log delays. A second-order Taylor expansion about the bin midpoint is accurate to within 5e-8.
_LOG_STEP = 0.01


def _delay_days(time_column: str) -> str:
    return f"(double({time_column} - probe_time) / {DAY_MS} + {_OMORI_OFFSET_DAYS}D)"


def _log_step_midpoint(time_column: str) -> str:
    return f"((floor(ln({_delay_days(time_column)}) / {_LOG_STEP}D) + 0.5D) * {_LOG_STEP}D)"


def _mean_log_delay() -> str:
    """Build SQL that approximates the mean log delay of aftershocks within one bin.

    Only the mean and variance of their times are needed, so a bounding box summary gives the same total as its points.
    """
    midpoint = _log_step_midpoint("mean_time")
    relative_offset = f"({_delay_days('mean_time')} / exp({midpoint}) - 1)"
    return f"{midpoint} + {relative_offset} - (pow({relative_offset}, 2) + time_variance / pow({DAY_MS} * exp({midpoint}), 2)) / 2"


def _fit_omori_exponent(mean_log_delay: Column, days: float) -> Column:
    """Return the maximum-likelihood exponent, at which the expected mean of ln(t + offset) equals the observed mean.

    Normalized to [0, 1], the log delay follows a truncated exponential distribution whose mean decreases as the
    exponent increases, so bisection converges to the exponent or the nearest bound.
    """
    log_span = math.log1p(days / _OMORI_OFFSET_DAYS)
    observed = (mean_log_delay - math.log(_OMORI_OFFSET_DAYS)) / log_span
    lower, upper = _EXPONENT_RANGE

    def bisect_step(exponent: Column, iteration: Column) -> Column:
        slope = (1 - exponent) * log_span
        expected = F.when(F.abs(slope) < 1e-4, 0.5 + slope / 12).otherwise(
            -1 / F.expm1(-slope) - 1 / slope
        )
        return exponent + F.signum(expected - observed) * (upper - lower) / F.pow(
            2, iteration + 1
        )

    return F.round(
        F.aggregate(
            F.sequence(F.lit(1), F.lit(_BISECTIONS)),
            F.lit((lower + upper) / 2),
            bisect_step,
        ),
        8,
    )


def _build_aftershock_search(
    radius_km: float, start_time: str, end_time: str
) -> SearchSpec:
    """Build a search for the count, mean time and time variance of smaller nearby events in a time range.

    A fully matching bounding box whose delays all fall in one bin is resolved from its summary alone.
    """
    radius_search = build_radius_search(
        radius_km, ["followers", "mean_time", "time_variance"]
    )
    all_match = (
        f"max_mag < probe_mag AND min_time >= {start_time} AND max_time <= {end_time}"
    )
    is_within_radius = max_chord_to_box() <= chord_km(radius_km)
    moments = [
        "count(*) AS followers",
        "avg(time) AS mean_time",
        "var_pop(time) AS time_variance",
    ]
    return SearchSpec(
        radius_search.values,
        matches=F.expr(f"mag < probe_mag AND time BETWEEN {start_time} AND {end_time}")
        & radius_search.matches,
        may_match=F.expr(
            f"min_mag < probe_mag AND max_time >= {start_time} AND min_time <= {end_time}"
        )
        & radius_search.may_match,
        summary=[*map(F.expr, moments), *min_max_aggregates(["time", "mag"])],
        settled=F.expr(
            f"{all_match} AND {_log_step_midpoint('min_time')} = {_log_step_midpoint('max_time')}"
        )
        & is_within_radius,
        kept_apart=["size_class"],
        space_split=2,
        time_split=64,
    )


def fit_aftershock_decay(
    events: DataFrame,
    min_magnitude: float = 5,
    radius_km: float = 50,
    days: int = 30,
    min_aftershocks: int = 5,
) -> DataFrame:
    """Fit the Omori exponent for each strong event from the smaller nearby events that follow it.

    The fit needs only the aftershock count and the sum of log delays, so individual aftershocks are never collected.
    """
    shock_columns = ["mag", "time", *POINT_COLUMNS]
    is_strong = F.col("mag") >= min_magnitude
    points = timed_points(events.filter(is_plausible_magnitude())).select(
        "id", *shock_columns
    )
    points, strong_count = materialize_measured(points, F.count_if(is_strong))
    # Put strong events in separate bounding boxes, since one would stop its whole box being resolved from a summary.
    candidates = points.selectExpr(
        "* EXCEPT (id)",
        "1L AS followers",
        "double(time) AS mean_time",
        "0D AS time_variance",
        f"if(mag < {min_magnitude}, -100, floor(mag * 10)) AS size_class",
    )
    # Deduplicate the probes: rows with the same magnitude, time and position have the same aftershocks.
    probes = add_probe_prefix(
        points.filter(is_strong).select(*shock_columns).distinct()
    )

    grid = Grid([4 * radius_km], [days * DAY_MS])
    time_range = ("probe_time + 1", f"probe_time + {days * DAY_MS}")
    fits = (
        proximity_join(
            grid,
            grid.cover(probes, radius_km, time_range),
            grid.place(candidates),
            _build_aftershock_search(radius_km, *time_range),
        )
        .groupBy(*probes.columns)
        .agg(
            F.sum("followers"),
            F.expr(f"sum(followers * ({_mean_log_delay()})) / sum(followers)"),
        )
        .toDF(*shock_columns, "follower_count", "mean_log_delay")
        .filter(F.col("follower_count") >= min_aftershocks)
        .withColumn(
            "decay_exponent", _fit_omori_exponent(F.col("mean_log_delay"), days)
        )
    )
    fitted_events = lookup_join(
        points.filter(is_strong), fits, strong_count, shock_columns
    )
    return fitted_events.selectExpr(
        "id", "mag AS magnitude", "follower_count", "decay_exponent"
    )
