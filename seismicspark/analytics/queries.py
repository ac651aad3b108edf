"""Dashboard queries over a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seismicspark.analytics import maps, networks, regions, sketches, trends
from seismicspark.session import create_scratch_folder
from seismicspark.sources import datasets
from seismicspark.sources.datasets import DEFAULT_RUN_DATE
from seismicspark.sources.tables import StoredTable


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 regions by event count."""
    return regions.get_top_regions(datasets.raw_earthquakes(spark, data_dir))


def region_monthly_trend(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return monthly activity per region, with its rank, trailing 12-month count and prior-year count."""
    return regions.compute_monthly_trend(
        datasets.raw_earthquakes(spark, data_dir), run_date
    )


def region_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a region's event count spiked above its preceding 30-day baseline."""
    return regions.detect_activity_spikes(datasets.raw_earthquakes(spark, data_dir))


def strongest_events_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five events by risk index in each region."""
    return regions.get_top_risk_events(datasets.stored_earthquakes(spark, data_dir))


def magnitude_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's magnitude-frequency distribution, with its completeness magnitude and b-value."""
    return regions.compute_magnitude_distribution(
        datasets.stored_earthquakes(spark, data_dir)
    )


def recurrence_intervals(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each region's recurrence intervals and time since the last event at magnitude thresholds 1, 3 and 5."""
    return regions.compute_recurrence_intervals(
        datasets.stored_earthquakes(spark, data_dir), as_of
    )


def location_risk_trend(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return daily risk per location with a trailing seven-day sum."""
    return trends.compute_location_trend(
        datasets.raw_earthquakes(spark, data_dir), run_date
    )


def calendar_rollup(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Roll up event counts, distinct locations and risk by day, month, quarter and year, with a grand total."""
    return trends.roll_up_calendar(datasets.raw_earthquakes(spark, data_dir), run_date)


def grid_risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a global grid of activity and risk at three zoom levels."""
    return maps.build_risk_map(datasets.raw_earthquakes(spark, data_dir))


def smoothed_seismicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kernel-smoothed earthquake density, where each event also contributes to nearby cells."""
    return maps.compute_kernel_density(datasets.stored_earthquakes(spark, data_dir))


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zones of adjacent high-activity grid cells, with the number of building sites in each."""
    return maps.find_hotspot_zones(
        datasets.stored_earthquakes(spark, data_dir),
        datasets.building_sites(spark, data_dir),
    )


def network_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each network's events by contributing network and product."""
    return networks.compute_contributions(datasets.stored_earthquakes(spark, data_dir))


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct location counts by network and month from stored sketches."""
    sketch_table = StoredTable(
        spark,
        create_scratch_folder(spark, "sketches"),
        sketches.LOCATION_SKETCH_SCHEMA,
        ["net", "month_start"],
    )
    sketch_table.overwrite(
        sketches.build_location_sketches(datasets.raw_earthquakes(spark, data_dir))
    )
    return sketches.estimate_distinct_locations(sketch_table.read())


def approx_region_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of magnitude, depth and significance for each region."""
    return sketches.estimate_region_quantiles(datasets.raw_earthquakes(spark, data_dir))


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently recurring exact locations, such as quarries and geothermal fields."""
    return sketches.find_frequent_locations(datasets.raw_earthquakes(spark, data_dir))
