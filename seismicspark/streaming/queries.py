"""Queries that replay a data directory's deliveries through the streaming jobs, stopping after each slice."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seismicspark.functions.coordinates import with_position
from seismicspark.models.facts import sort_daily_stats
from seismicspark.plans import star_schema
from seismicspark.session import create_scratch_folder
from seismicspark.sources.datasets import (
    DEFAULT_RUN_DATE,
    building_sites,
    feed_features,
    table_path,
)
from seismicspark.streaming.activity import RegionWindows, SwarmSessions
from seismicspark.streaming.alerts import MagnitudeNotices, OverdueReviews, SiteAlerts
from seismicspark.streaming.loading import MartRefresher, RawTableLoader
from seismicspark.streaming.monitor import QualityMonitor


def stream_region_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity per region over 24-hour windows sliding every six hours, applying event revisions."""
    return RegionWindows(spark, create_scratch_folder(spark, "stream")).replay(
        feed_features(spark, data_dir)
    )


def stream_swarm_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect swarms: sessions of three or more events in one grid cell, using a six-hour session gap."""
    return SwarmSessions(spark, create_scratch_folder(spark, "stream")).replay(
        feed_features(spark, data_dir)
    )


def stream_site_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per building site for each event of magnitude 4 or more within 100 km."""
    job = SiteAlerts(
        spark, create_scratch_folder(spark, "stream"), building_sites(spark, data_dir)
    )
    return job.replay(feed_features(spark, data_dir))


def stream_magnitude_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a notification when an event's magnitude differs by 0.3 or more from the last announced value."""
    return MagnitudeNotices(spark, create_scratch_folder(spark, "stream")).replay(
        feed_features(spark, data_dir)
    )


def stream_overdue_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events still unreviewed 24 hours after their automatic solution arrived."""
    return OverdueReviews(spark, create_scratch_folder(spark, "stream")).replay(
        feed_features(spark, data_dir)
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality check failures by arrival date and network."""
    return QualityMonitor(spark, create_scratch_folder(spark, "stream")).replay(
        feed_features(spark, data_dir)
    )
