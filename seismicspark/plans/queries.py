"""Entry points that run the load jobs on a data folder, using temporary tables scoped to the application."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismicspark import schemas
from seismicspark.functions.columns import descending_sort_key, all_not_null
from seismicspark.functions.coordinates import with_position
from seismicspark.functions.keys import SOURCE_COLUMNS
from seismicspark.models import facts
from seismicspark.models.staging import stage_events
from seismicspark.operators.upsert import first_per_key, last_per_key, upsert
from seismicspark.plans import backfill, incremental, ingest, load_audit, star_schema
from seismicspark.plans.daily_run import run_daily
from seismicspark.session import materialize, create_scratch_folder
from seismicspark.sources import datasets
from seismicspark.sources.datasets import DEFAULT_RUN_DATE
from seismicspark.sources.feed import FeedRequest
from seismicspark.sources.tables import StoredTable, conform_to_schema

_CURRENT_SOLUTIONS_SCHEMA = "net string, code string, id string, mag double, time bigint, updated bigint, status string"


def snapshot_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a truncate-and-load ingest and return the features of each feed's latest valid response."""
    table = StoredTable(
        spark,
        create_scratch_folder(spark, "snapshots"),
        schemas.FEED_SNAPSHOTS,
        ["request_url"],
    )
    ingest.reload_snapshots(datasets.feed_responses(spark, data_dir), table)
    return table.read()


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted, inserted and overwritten row counts for each response."""
    responses = datasets.feed_responses(spark, data_dir)
    return load_audit.audit_loads(
        responses, datasets.stored_earthquakes(spark, data_dir)
    )


def backfill_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stored events into time slices that each fit in a single feed response."""
    return backfill.plan_time_slices(datasets.stored_earthquakes(spark, data_dir))
