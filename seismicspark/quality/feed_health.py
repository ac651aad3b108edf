"""Feed health metrics: availability, schema drift and truncation."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismicspark import schemas
from seismicspark.functions.times import utc_time
from seismicspark.operators.ordered import (
    build_ordered_groups,
    running_max,
    running_sum,
)
from seismicspark.operators.skew import salted_join
from seismicspark.session import materialize
from seismicspark.sources import feed, geojson
from seismicspark.sources.feed import POLL_ORDER, FeedRequest

# Maps the first character of a serialized JSON value to its type. Any other character indicates a number.
_JSON_TYPES = {
    "n": "null",
    "t": "boolean",
    "f": "boolean",
    '"': "string",
    "[": "array",
    "{": "object",
}


def response_history(responses: DataFrame) -> DataFrame:
    """Return each poll's `verdict`, with its feed's consecutive failure count and last success time."""
    validated = feed.validate(responses, schemas.MINIMAL_FEATURE).select(
        *POLL_ORDER,
        "request_url",
        "verdict",
        F.array_size("features").alias("feature_count"),
    )
    is_ok = F.col("verdict") == "ok"
    failures = F.col("failures")
    history = (
        build_ordered_groups(validated, ["request_url"], POLL_ORDER)
        .scan(
            failures=running_sum((~is_ok).cast("long")),
            last_ok_at=running_max(F.when(is_ok, F.col("fetched_at"))),
        )
        .scan(failures_at_last_ok=running_max(F.when(is_ok, failures).otherwise(0)))
    )
    consecutive_failures = (failures - F.col("failures_at_last_ok")).alias(
        "failures_in_row"
    )
    return history.rows.select(
        "response_id",
        "request_url",
        "verdict",
        "feature_count",
        consecutive_failures,
        "last_ok_at",
    )


def profile_properties(responses: DataFrame) -> DataFrame:
    """Return counts and first/last seen times for each property name and JSON type in the feed.

    Ingestion drops properties that are not `known`, so use this to detect new or renamed ones.
    """
    documents = feed.parse_responses(
        feed.deduplicate_responses(responses), "properties map<string, variant>"
    )
    properties = documents.select(
        *POLL_ORDER, F.explode("features.properties").alias("properties")
    ).select(*POLL_ORDER, F.explode("properties").alias("property", "value"))
    type_map = F.create_map(
        *[F.lit(text) for entry in _JSON_TYPES.items() for text in entry]
    )
    json_type = F.coalesce(
        F.try_element_at(type_map, F.substring(F.to_json("value"), 1, 1)),
        F.lit("number"),
    )
    per_response = properties.groupBy(
        *POLL_ORDER, "property", json_type.alias("json_type")
    ).count()
    return per_response.groupBy("property", "json_type").agg(
        F.col("property").isin(*schemas.FEED_PROPERTIES).alias("known"),
        F.sum("count").alias("feature_count"),
        F.count("*").alias("response_count"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def truncation(
    responses: DataFrame, stored_events: DataFrame, request: FeedRequest = FeedRequest()
) -> DataFrame:
    """Measure the data loss caused by the request limit for each valid response with `requested` events.

    `cut_off` counts the truncated events. `lost` counts those that are neither loaded by another response nor
    present in `stored_events`. Backfill from `first_lost_time` to `last_lost_time` to recover them.
    """
    valid_responses = feed.validate(responses, schemas.MINIMAL_FEATURE).filter(
        "verdict = 'ok'"
    )
    ranked_features = replace(request, limit=None).select(
        F.col("features"), ties_by_id=True
    )
    requested = geojson.unnest_features(
        valid_responses, "response_id", features=ranked_features
    )
    is_loaded = (
        F.lit(True) if request.limit is None else F.col("position") < request.limit
    )
    requested = materialize(
        requested.select(
            "response_id", "id", "properties.time", is_loaded.alias("is_loaded")
        )
    )

    loaded_ids = (
        requested.filter("is_loaded")
        .select("id")
        .union(stored_events.select("id"))
        .distinct()
    )
    losses = (
        salted_join(requested.filter("NOT is_loaded"), loaded_ids, ["id"], "left_anti")
        .groupBy("response_id")
        .agg(
            F.count("*").alias("lost"),
            utc_time(F.min("time")).alias("first_lost_time"),
            utc_time(F.max("time")).alias("last_lost_time"),
        )
    )
    totals = requested.groupBy("response_id").agg(
        F.expr("count(*) AS requested"), F.expr("count_if(NOT is_loaded) AS cut_off")
    )
    return totals.join(losses, "response_id", "left").fillna({"lost": 0})
