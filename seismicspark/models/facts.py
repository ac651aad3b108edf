"""The event fact table and daily statistics.

The location and source dimensions grow with the fact table, and a single location can account for many of its rows,
so joining them would be the most expensive and skewed step of a build. Their surrogate keys are derived only from
the natural keys, so these models compute them directly and avoid the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismicspark import schemas
from seismicspark.functions.columns import all_not_null
from seismicspark.functions.coordinates import LOCATION_COLUMNS
from seismicspark.functions.keys import SOURCE_COLUMNS, location_key, source_key
from seismicspark.functions.measures import to_decimal_sql, risk_index
from seismicspark.operators.ordered import rank_by_count
from seismicspark.operators.skew import salted_join
from seismicspark.sources.tables import conform_to_schema

DAILY_KEY = ["event_date", *LOCATION_COLUMNS]


def counted_events(events: DataFrame) -> DataFrame:
    """Filter raw or staged rows to those included in the marts: any event type with a non-null id and magnitude."""
    return events.filter(all_not_null("id", "mag"))


def event_facts(staged: DataFrame) -> DataFrame:
    """Build one fact row per event in `counted_events`. A foreign key is null if any of its natural key columns is."""
    derived_columns = {
        "risk_index": risk_index(),
        "location_id": F.when(all_not_null(*LOCATION_COLUMNS), location_key()),
        "source_id": F.when(all_not_null(*SOURCE_COLUMNS), source_key()),
    }
    measure_renames = {
        "mag": "magnitude",
        "sig": "significance",
        "tsunami": "tsunami_caused",
    }
    return conform_to_schema(
        counted_events(staged)
        .withColumns(derived_columns)
        .withColumnsRenamed(measure_renames),
        schemas.EVENT_FACTS,
    )


def aggregate_daily(staged: DataFrame) -> DataFrame:
    """Compute the `daily_stats` aggregates without the rank column."""
    events = counted_events(staged).filter(all_not_null("event_time"))
    location_columns = [
        F.when(all_not_null(*LOCATION_COLUMNS), F.col(name)).alias(name)
        for name in LOCATION_COLUMNS
    ]
    aggregated = events.groupBy(
        F.expr("date(event_time) AS event_date"), *location_columns
    ).agg(
        F.expr("count(*) AS event_count"),
        F.expr(f"sum({to_decimal_sql('mag')}) AS exact_sum"),
        F.expr("sum(mag) AS float_sum"),
        F.expr("max(mag) AS max_magnitude"),
        F.expr("min(mag) AS min_magnitude"),
        F.expr("sum(sig) AS total_significance"),
        F.expr("sum(tsunami) AS tsunami_events"),
    )
    # A magnitude that overflows the decimal type must not fail the build; the data quality checks report it instead.
    fits_decimal = "greatest(max_magnitude, -min_magnitude) < 1e9"
    return aggregated.selectExpr(
        "* EXCEPT (exact_sum, float_sum)",
        f"if({fits_decimal}, round(exact_sum / event_count, 3), round(float_sum / event_count, 3)) AS avg_magnitude",
        f"if({fits_decimal}, round(exact_sum, 2), round(float_sum, 2)) AS activity_score",
    )


def daily_stats(staged: DataFrame) -> DataFrame:
    """Compute statistics per UTC day and coordinate triple, ranking the triples by event count within each day.

    Events with incomplete coordinates form one all-null group per day.
    """
    ranked = rank_by_count(
        aggregate_daily(staged), "event_date", "event_count", "daily_location_rank"
    )
    return conform_to_schema(ranked, schemas.DAILY_STATS)


def sort_daily_stats(stats: DataFrame) -> DataFrame:
    """Sort the daily statistics for display. Applied on read because stored tables do not preserve row order."""
    return stats.orderBy(F.desc("event_date"), F.desc("activity_score"))


def join_dimensions(
    facts: DataFrame, locations: DataFrame, sources: DataFrame, dates: DataFrame
) -> DataFrame:
    """Left join the fact table to the location, source and date dimensions. Unmatched attributes are null."""
    joined = salted_join(facts, locations, ["location_id"], "left", counted=facts)
    joined = salted_join(joined, sources, ["source_id"], "left", counted=facts)
    # The date dimension is safe to broadcast: it has one row per day regardless of event volume.
    return joined.withColumn("date_day", F.col("event_time").cast("date")).join(
        F.broadcast(dates), "date_day", "left"
    )
