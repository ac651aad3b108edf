"""Queries over the building sites in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seismicspark.sites import exposure, hazard, impact
from seismicspark.sources.datasets import (
    DEFAULT_RUN_DATE,
    building_sites,
    raw_earthquakes,
    site_designs,
    stored_earthquakes,
)


def site_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number and strength of earthquakes within 100 km of each site."""
    return exposure.intensity(
        building_sites(spark, data_dir), raw_earthquakes(spark, data_dir)
    )


def site_risk_trend(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the monthly and trailing 12-month risk for each site."""
    return exposure.compute_monthly_risk(
        building_sites(spark, data_dir), raw_earthquakes(spark, data_dir), run_date
    )


def project_site_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate sites from least to most exposed, within each project and across all sites."""
    return exposure.rank_sites_by_exposure(
        building_sites(spark, data_dir), stored_earthquakes(spark, data_dir)
    )


def site_nearest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five strong earthquakes nearest to each site."""
    return exposure.nearest_strong_events(
        building_sites(spark, data_dir), stored_earthquakes(spark, data_dir)
    )


def event_site_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sites and projects within each strong earthquake's impact radius."""
    return impact.impact_on_sites(
        stored_earthquakes(spark, data_dir), building_sites(spark, data_dir)
    )


def site_hazard_curves(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each site's soil-adjusted probability of exceeding intensities V to IX within its design life."""
    model = hazard.fit_sources(stored_earthquakes(spark, data_dir), as_of)
    return hazard.hazard_curves(
        building_sites(spark, data_dir), model, site_designs(spark, data_dir)
    )
