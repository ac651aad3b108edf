"""Readers for the input tables in a data directory, each a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seismicspark import schemas
from seismicspark.paths import path_exists

# By default, queries over a data directory report as of the start of this day in UTC.
DEFAULT_RUN_DATE = date(2024, 2, 1)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def _read(spark: SparkSession, data_dir: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, table))


def feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed responses, one row per poll."""
    return _read(spark, data_dir, "feed_responses", schemas.RESPONSES)


def feed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded features, one row per delivery of a feature."""
    return _read(spark, data_dir, "feed_features", schemas.DELIVERIES)


def stored_earthquakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the operational raw table, one row per event id."""
    return _read(spark, data_dir, "stored_earthquakes", schemas.RAW_EVENTS)


def raw_earthquakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse copy of the raw table, which does not enforce the primary key."""
    return _read(spark, data_dir, "raw_earthquakes", schemas.RAW_EVENTS)


def building_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the candidate building sites, one row per site."""
    return _read(spark, data_dir, "building_sites", schemas.SITES)


def site_designs(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the soil conditions and design life, at most one row per site. Return None if the table does not exist."""
    if not path_exists(spark, table_path(data_dir, "site_designs")):
        return None
    return _read(spark, data_dir, "site_designs", schemas.SITE_DESIGNS)
