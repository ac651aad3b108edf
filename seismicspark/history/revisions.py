"""Event version history and point-in-time catalog snapshots. Input is `deliveries.delivered_events`."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismicspark.functions.text import isin_ignore_case, extract_region
from seismicspark.functions.times import utc_time
from seismicspark.operators.ordered import (
    next_value,
    build_ordered_groups,
    previous,
    running_sum,
)
from seismicspark.operators.upsert import last_per_key
from seismicspark.sources.deliveries import ARRIVAL

# A change in any of these columns creates a new version.
_TRACKED_COLUMNS = ["mag", "place", "time", "status"]


def build_event_versions(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 event history, collapsing consecutive unchanged deliveries into one row with a validity interval."""
    state = F.struct(*_TRACKED_COLUMNS)
    versioned_deliveries = (
        build_ordered_groups(
            deliveries.select("id", *ARRIVAL, *_TRACKED_COLUMNS).distinct(),
            ["id"],
            ARRIVAL,
        )
        .scan(
            state_before=previous(state),
            next_received_at=next_value(F.col("received_at")),
        )
        .scan(
            version=running_sum((~state.eqNullSafe(F.col("state_before"))).cast("int"))
        )
    )
    is_current = F.bool_or(F.col("next_received_at").isNull())
    versions = versioned_deliveries.rows.groupBy(
        "id", "version", *_TRACKED_COLUMNS
    ).agg(
        F.min("received_at").alias("valid_from"),
        F.when(~is_current, F.max("next_received_at")).alias("valid_to"),
        F.count("*").alias("deliveries"),
    )
    return versions.select(
        "id",
        F.col("version").cast("int"),
        "valid_from",
        "valid_to",
        "mag",
        "place",
        utc_time("time").alias("event_time"),
        "status",
        "deliveries",
    )


def build_region_snapshots(deliveries: DataFrame, run_hour: int = 6) -> DataFrame:
    """Compute point-in-time metrics per region for each daily run, using only deliveries received by that run.

    An event's state is valid from the first run that includes it until the run in which it is superseded. States are
    aggregated by region and validity interval before exploding into run dates, which avoids a row per event per day.
    """
    received_at = F.col("received_at")
    last_run = deliveries.agg(F.date_add(F.max(received_at).cast("date"), 1)).first()[0]
    from_run = F.date_add(
        (received_at - F.lit(timedelta(hours=run_hour, microseconds=1))).cast("date"), 1
    )
    states = deliveries.select(
        "id",
        *ARRIVAL,
        "mag",
        from_run.alias("from_run"),
        extract_region().alias("region"),
        isin_ignore_case("status", "reviewed").alias("is_reviewed"),
    )
    # Deduplicate to the latest delivery per event and daily run.
    states = last_per_key(states, ["id", "from_run"], ARRIVAL)
    next_run = F.lead("from_run").over(Window.partitionBy("id").orderBy("from_run"))
    interval_stats = (
        states.withColumn(
            "to_run", F.coalesce(F.date_sub(next_run, 1), F.lit(last_run).cast("date"))
        )
        .filter(F.col("mag").isNotNull() & F.col("region").isNotNull())
        .groupBy("region", "from_run", "to_run")
        .agg(
            F.count("*").alias("events"),
            F.count_if("is_reviewed").alias("reviewed"),
            F.max("mag").alias("mag"),
        )
    )
    return (
        interval_stats.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.datediff("to_run", "from_run")))
        )
        .groupBy(F.date_add("from_run", F.col("offset")).alias("run_date"), "region")
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("reviewed").alias("reviewed_count"),
            F.max("mag").alias("max_magnitude"),
        )
    )
