"""Catalog statistics over the events stored in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seismicspark.seismology import aftershocks, clusters, decay, identity, triggering
from seismicspark.sources.datasets import DEFAULT_RUN_DATE, stored_earthquakes


def duplicate_event_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find earthquakes that different networks reported under different ids."""
    return identity.find_duplicate_reports(stored_earthquakes(spark, data_dir))


def event_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events that refer to the same earthquake, based on their associated ids."""
    return identity.resolve_event_identities(stored_earthquakes(spark, data_dir))


def event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sequences by linking events at most 20 km and 24 hours apart."""
    return clusters.find_sequences(stored_earthquakes(spark, data_dir))


def epicentre_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find density-based epicentre clusters of arbitrary shape, treating scattered events as noise."""
    return clusters.find_density_clusters(stored_earthquakes(spark, data_dir))


def decluster_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag independent events and assign each dependent event to its mainshock."""
    return aftershocks.decluster(stored_earthquakes(spark, data_dir))


def aftershock_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each earthquake to its likely trigger and trace it back to the root of the cascade."""
    return aftershocks.build_trigger_trees(stored_earthquakes(spark, data_dir))


def aftershock_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the aftershock decay rate for each strong earthquake."""
    return decay.fit_aftershock_decay(stored_earthquakes(spark, data_dir))


def triggering_model_fit(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Fit a space-time model and return each earthquake's background rate and probability of having been triggered."""
    return triggering.fit_and_score(stored_earthquakes(spark, data_dir), as_of)
