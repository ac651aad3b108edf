"""Data quality queries over a data directory and the models built from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismicspark import schemas
from seismicspark.models import dimensions, facts, star
from seismicspark.models.facts import aggregate_daily
from seismicspark.models.staging import stage_events
from seismicspark.quality import checks, feed_health, quarantine, rules
from seismicspark.quality.profile import profile_columns
from seismicspark.quality.reconciliation import lag_by_network, reconcile
from seismicspark.session import materialize, create_scratch_folder
from seismicspark.sources import datasets
from seismicspark.sources.datasets import DEFAULT_RUN_DATE
from seismicspark.sources.feed import FeedRequest
from seismicspark.sources.tables import StoredTable, conform_to_schema


def _build_tables_to_check(
    spark: SparkSession, data_dir: str, run_date: date
) -> checks.Tables:
    raw = datasets.raw_earthquakes(spark, data_dir)
    # Materialize staging once for all checks, dropping the descriptive columns that none of them reads.
    staged = materialize(
        stage_events(raw).drop(
            "title", "place", "magtype", "type", "status", "updated_time"
        )
    )
    staged = conform_to_schema(staged, schemas.STAGED_EVENTS)
    # Skip ranking the daily statistics, since no check reads the rank.
    unranked = {"fct_earthquake_daily_stats": aggregate_daily(staged)}
    return {"raw_earthquakes": raw, **star.build_marts(staged, run_date), **unranked}


def quality_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the failure count for each of the 29 declared checks."""
    return checks.report(
        _build_tables_to_check(spark, data_dir, run_date), as_of=run_date
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail each not-null check."""
    return checks.find_missing_values(
        _build_tables_to_check(spark, data_dir, DEFAULT_RUN_DATE)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate event ids, distinguishing exact duplicates from conflicting versions."""
    return checks.find_duplicate_ids(datasets.raw_earthquakes(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse replica's facts whose foreign keys are missing from dimensions built from the source."""
    source = stage_events(datasets.stored_earthquakes(spark, data_dir))
    tables = {
        "fact_earthquakes": facts.event_facts(
            stage_events(datasets.raw_earthquakes(spark, data_dir))
        ),
        "dim_location": dimensions.location_dimension(source),
        "dim_source": dimensions.source_dimension(source),
    }
    return checks.find_orphaned_facts(tables)


def check_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations with an out-of-range latitude, longitude or depth."""
    staged = stage_events(datasets.raw_earthquakes(spark, data_dir))
    return dimensions.location_dimension(staged).filter(rules.bad_position())


def check_fact_ranges(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return facts with an invalid magnitude, significance or tsunami flag, or a future event time."""
    return checks.find_invalid_fact_values(
        facts.event_facts(stage_events(datasets.raw_earthquakes(spark, data_dir))),
        as_of,
    )


def quarantine_events(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Split the raw table into clean and quarantine tables, and return the rows of both with their `verdict`."""
    clean_table = StoredTable(
        spark, create_scratch_folder(spark, "clean"), quarantine.CLEAN_EVENTS_SCHEMA
    )
    quarantine_table = StoredTable(
        spark,
        create_scratch_folder(spark, "quarantine"),
        quarantine.QUARANTINED_EVENTS_SCHEMA,
    )
    quarantine.quarantine_invalid_rows(
        datasets.raw_earthquakes(spark, data_dir), clean_table, quarantine_table, as_of
    )
    combined = (
        clean_table.read()
        .withColumn("verdict", F.lit("clean"))
        .unionByName(quarantine_table.read())
    )
    return combined.select("id", "updated", "mag", "copies", "verdict")


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count, skew and range of each column in the raw table."""
    return profile_columns(datasets.raw_earthquakes(spark, data_dir))


def replica_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that differ between the warehouse replica and its source table."""
    return reconcile(
        datasets.stored_earthquakes(spark, data_dir),
        datasets.raw_earthquakes(spark, data_dir),
    )


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each poll is loadable, the reason if not, and how long its feed has been failing."""
    return feed_health.response_history(datasets.feed_responses(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the properties and value types observed in the feed."""
    return feed_health.profile_properties(datasets.feed_responses(spark, data_dir))


def feed_truncation(
    spark: SparkSession, data_dir: str, request: FeedRequest = FeedRequest()
) -> DataFrame:
    """Count the events truncated by the ingestion limit in each valid poll, and how many are never loaded."""
    responses = datasets.feed_responses(spark, data_dir)
    return feed_health.truncation(
        responses, datasets.stored_earthquakes(spark, data_dir), request
    )


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag between the warehouse replica and its source for each network."""
    return lag_by_network(
        datasets.stored_earthquakes(spark, data_dir),
        datasets.raw_earthquakes(spark, data_dir),
    )
