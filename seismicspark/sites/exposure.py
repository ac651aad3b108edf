"""Seismic exposure per site: aggregates of events within a radius, and the nearest strong events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismicspark.functions.columns import all_not_null
from seismicspark.functions.coordinates import (
    EPICENTRE_COLUMNS,
    filter_located_events,
    has_valid_epicentre,
)
from seismicspark.functions.measures import (
    is_plausible_magnitude,
    risk_from_units,
    risk_index,
    risk_units,
)
from seismicspark.functions.sphere import point_columns
from seismicspark.functions.text import isin_ignore_case
from seismicspark.functions.times import in_time_range, utc_month, utc_time
from seismicspark.models.dimensions import CALENDAR_START
from seismicspark.models.facts import counted_events
from seismicspark.operators.neighbours import nearest, aggregate_within_radius
from seismicspark.operators.ordered import group_sum, build_ordered_groups, running_sum
from seismicspark.operators.periods import fill_missing_months
from seismicspark.operators.skew import lookup_join
from seismicspark.session import materialize, materialize_with_count
from seismicspark.sites.positions import join_to_sites, build_site_probes

RADIUS_KM = 100


def _aggregate_nearby_events(
    sites: DataFrame,
    events: DataFrame,
    radius_km: float,
    measure_names: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the given measures for each site position with at least one event within `radius_km`."""
    measures = {
        "event_count": (F.sum, F.lit(1)),
        "magnitude_sum": (F.sum, F.col("mag")),
        "max_magnitude": (F.max, F.col("mag")),
        "risk_units": (F.sum, risk_units()),
        "max_risk_index": (F.max, risk_index()),
    }
    epicentres = materialize(
        filter_located_events(events)
        .groupBy(*EPICENTRE_COLUMNS, *group_cols)
        .agg(
            *[
                agg_func(value).alias(name)
                for name, (agg_func, value) in measures.items()
                if name in measure_names
            ]
        )
        .select(*point_columns(), *group_cols, *measure_names)
    )
    return aggregate_within_radius(
        build_site_probes(sites),
        epicentres,
        radius_km,
        {name: measures[name][0] for name in measure_names},
        group_cols,
    )


def intensity(
    sites: DataFrame, events: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Return the count, mean and maximum magnitude, and maximum risk index of the events near each site.

    Sites with no nearby events or no valid position have a count of 0.
    """
    measure_names = ["event_count", "magnitude_sum", "max_magnitude", "max_risk_index"]
    return join_to_sites(
        sites,
        _aggregate_nearby_events(
            sites, counted_events(events), radius_km, measure_names
        ),
        "left",
    ).select(
        "site_id",
        F.coalesce("event_count", F.lit(0)).alias("event_count"),
        (F.col("magnitude_sum") / F.col("event_count")).alias("avg_magnitude"),
        "max_magnitude",
        "max_risk_index",
    )


def compute_monthly_risk(
    sites: DataFrame, events: DataFrame, run_date: date, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Return the monthly and trailing 12-month risk per site, starting from the month of its first nearby event."""
    dated_events = counted_events(events).filter(
        in_time_range("time", CALENDAR_START, run_date)
    )
    dated_events = dated_events.withColumn("month_start", utc_month("time"))
    monthly_totals = _aggregate_nearby_events(
        sites,
        dated_events,
        radius_km,
        ["event_count", "max_magnitude", "risk_units"],
        ["month_start"],
    )
    trailing_year = (
        Window.partitionBy(*EPICENTRE_COLUMNS)
        .orderBy("month_start")
        .rowsBetween(-11, 0)
    )
    trend = fill_missing_months(
        monthly_totals,
        EPICENTRE_COLUMNS,
        run_date,
        zeroed=["event_count", "risk_units"],
    ).withColumns(
        {
            "risk_sum": risk_from_units(F.col("risk_units")),
            "risk_sum_12m": risk_from_units(F.sum("risk_units").over(trailing_year)),
        }
    )
    return join_to_sites(sites, trend).select(
        "site_id",
        "month_start",
        "event_count",
        "max_magnitude",
        "risk_sum",
        "risk_sum_12m",
    )


def _exposure_distribution(sites: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the site count (`sites`), cumulative count (`at_most`) and group total (`all`) per group and exposure."""
    histogram = sites.groupBy(*group_cols, "exposure").agg(F.count("*").alias("sites"))
    groups = build_ordered_groups(histogram, group_cols, ["exposure"])
    return groups.scan(
        at_most=running_sum(F.col("sites")), all=group_sum(F.col("sites"))
    ).rows


def rank_sites_by_exposure(
    sites: DataFrame, events: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Rank valid sites by exposure, the total risk of nearby earthquakes.

    `project_rank` is 1 for the safest sites of a project. `portfolio_share` is the fraction of all sites with
    equal or lower exposure.
    """
    earthquakes = events.filter(
        isin_ignore_case("type", "earthquake")
        & is_plausible_magnitude()
        & all_not_null("sig")
    )
    totals = _aggregate_nearby_events(sites, earthquakes, radius_km, ["risk_units"])
    exposures, site_count = materialize_with_count(
        join_to_sites(sites.filter(has_valid_epicentre()), totals, "left").select(
            "site_id",
            "project_id",
            risk_from_units(F.col("risk_units")).alias("exposure"),
        )
    )
    ranks = _exposure_distribution(
        exposures.filter(all_not_null("project_id")), ["project_id"]
    ).select(
        "project_id",
        "exposure",
        (F.col("at_most") - F.col("sites") + 1).cast("int").alias("project_rank"),
    )
    shares = _exposure_distribution(exposures, []).select(
        "exposure", (F.col("at_most") / F.col("all")).alias("portfolio_share")
    )
    ranked = lookup_join(
        exposures, ranks, site_count, ["project_id", "exposure"], "left"
    )
    return lookup_join(ranked, shares, site_count, ["exposure"]).select(
        *exposures.columns, "project_rank", "portfolio_share"
    )


def nearest_strong_events(
    sites: DataFrame, events: DataFrame, count: int = 5, min_magnitude: float = 4.5
) -> DataFrame:
    """Return the `count` strong events nearest to each valid site, with no distance limit."""
    strong_events = filter_located_events(
        events.filter(F.col("mag") >= min_magnitude)
    ).select("id", "mag", "time", *point_columns())
    return join_to_sites(
        sites, nearest(build_site_probes(sites), strong_events, count, tie="id")
    ).select(
        "site_id",
        "nearness",
        "id",
        "distance_m",
        F.col("mag").alias("magnitude"),
        utc_time("time").alias("event_time"),
    )
