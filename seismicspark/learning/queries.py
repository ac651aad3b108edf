"""Queries that train and apply models on the datasets in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seismicspark.learning import event_models, forecast, magnitudes, zones
from seismicspark.sources.datasets import feed_features, stored_earthquakes


def classify_event_type(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 8, 1)
) -> DataFrame:
    """Predict the probability that each event on or after `cutoff` is a blast rather than a natural event."""
    return event_models.predict_blast_probabilities(
        stored_earthquakes(spark, data_dir), cutoff
    )


def predict_shaking_intensity(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 8, 1)
) -> DataFrame:
    """Predict each event's instrumental intensity, including events with no measurement."""
    return event_models.estimate_shaking_intensity(
        stored_earthquakes(spark, data_dir), cutoff
    )


def magnitude_scale_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit conversions between magnitude types using earthquakes with multiple reports."""
    return magnitudes.fit_scale_conversions(stored_earthquakes(spark, data_dir))


def seismic_zone_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster events into 20 seismic zones by epicentre, independently of place names."""
    return zones.cluster_epicentres(stored_earthquakes(spark, data_dir))


def forecast_region_counts(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 11, 6)
) -> DataFrame:
    """Return one-week-ahead forecasts and actual event counts per region for the 12 weeks starting at `cutoff`."""
    return forecast.forecast_weekly_counts(stored_earthquakes(spark, data_dir), cutoff)
