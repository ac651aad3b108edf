"""Queries that build the star schema models from a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismicspark.functions.coordinates import LOCATION_COLUMNS
from seismicspark.functions.keys import SOURCE_COLUMNS
from seismicspark.models import dimensions, facts, star
from seismicspark.models.staging import stage_events
from seismicspark.session import materialize
from seismicspark.sources import datasets
from seismicspark.sources.datasets import DEFAULT_RUN_DATE


def stg_earthquakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table with parsed timestamps and numeric coordinates."""
    return stage_events(datasets.raw_earthquakes(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct coordinate triples with stable surrogate keys."""
    return dimensions.location_dimension(stg_earthquakes(spark, data_dir))


def dim_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct (network, event code) pairs with stable surrogate keys."""
    return dimensions.source_dimension(datasets.raw_earthquakes(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension from 2000 up to, but excluding, the date of the latest feed poll."""
    responses = datasets.feed_responses(spark, data_dir)
    run_date = responses.agg(F.max("fetched_at").cast("date")).first()[0]
    return dimensions.date_dimension(spark, run_date or dimensions.CALENDAR_START)


def fact_earthquakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's measures, risk index and dimension keys."""
    return facts.event_facts(stg_earthquakes(spark, data_dir))


def fct_earthquake_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics per day and location, with locations ranked within each day."""
    return facts.sort_daily_stats(facts.daily_stats(stg_earthquakes(spark, data_dir)))


def event_details(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Join the fact table to its three dimensions to produce a denormalized table for dashboards."""
    builders = star.get_mart_builders(
        materialize(stg_earthquakes(spark, data_dir)), run_date
    )
    joined = facts.join_dimensions(
        builders["fact_earthquakes"](),
        builders["dim_location"](),
        builders["dim_source"](),
        builders["dim_date"](),
    )
    measures = ["magnitude", "significance", "tsunami_caused", "risk_index"]
    date_columns = [
        "day_name",
        "iso_week_start_date",
        "month_start_date",
        "year_number",
    ]
    return joined.select(
        "id",
        "title",
        "event_time",
        *measures,
        *LOCATION_COLUMNS,
        *SOURCE_COLUMNS,
        *date_columns,
    )
