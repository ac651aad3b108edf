"""Queries that read the earthquake feed from a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismicspark.functions.coordinates import position_columns, with_position
from seismicspark.functions.times import utc_time
from seismicspark.operators.ordered import top
from seismicspark.session import create_scratch_folder
from seismicspark.sources import datasets, feed, geojson
from seismicspark.sources.feed import FeedRequest
from seismicspark.sources.files import write_files

log = logging.getLogger(__name__)


def feed_extract(
    spark: SparkSession,
    data_dir: str,
    request: FeedRequest = FeedRequest(),
    fail_on_error: bool = False,
) -> DataFrame:
    """Fetch the recorded feed responses by URL and return the features that `request` selects from each."""
    urls = feed.record_responses(
        datasets.feed_responses(spark, data_dir), create_scratch_folder(spark, "polls")
    )
    return feed.extract(urls, request, fail_on_error).features.select(
        "response_id",
        "recency",
        "id",
        *[f"properties.{name}" for name in ("mag", "time", "updated", "place")],
        *position_columns(),
    )


def geojson_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the response bodies to GeoJSON files and read them back as one row per feature."""
    archive_dir = create_scratch_folder(spark, "archive")
    responses = datasets.feed_responses(spark, data_dir).filter(
        F.col("body").isNotNull()
    )
    # Append a newline so that an empty body still produces a file that gets listed and reported.
    file_name = F.concat("response_id", F.lit(".geojson"))
    content = F.concat("body", F.lit("\n"))
    write_files(
        responses.select(file_name.alias("name"), content.alias("text")), archive_dir
    )

    documents = geojson.read_documents(spark, archive_dir)
    error_stats = documents.agg(
        F.count("problem").alias("files"), F.min_by("path", "problem").alias("example")
    ).first()
    if error_stats["files"]:
        log.warning("%d files hold no feature collection, such as %s", *error_stats)
    response_id = (
        F.regexp_extract("path", r"(-?\d+)\.geojson$", 1)
        .cast("long")
        .alias("response_id")
    )
    return geojson.unnest_features(documents, response_id).select(
        "response_id",
        "position",
        "id",
        *geojson.property_columns(),
        *position_columns(),
    )


def flatten_features(
    spark: SparkSession, data_dir: str, fail_on_invalid: bool = False
) -> DataFrame:
    """Flatten valid deliveries into raw table rows, adding the position parsed from the coordinate string."""
    features = datasets.feed_features(spark, data_dir)
    for reason, count in (
        geojson.invalid_features(features).groupBy("problem").count().collect()
    ):
        log.warning("%d features cannot be loaded: %s", count, reason)
    return with_position(
        geojson.flatten(features, "delivery_id", fail_on_invalid=fail_on_invalid)
    )


def latest_events(
    spark: SparkSession, data_dir: str, min_magnitude: float = 1.0, limit: int = 1000
) -> DataFrame:
    """Run the feed query against the stored table, returning the latest events at or above `min_magnitude`."""
    events = datasets.stored_earthquakes(spark, data_dir).filter(
        F.col("mag") >= min_magnitude
    )
    latest = top(events, limit, "recency", F.desc_nulls_last("time"), "id")
    return latest.select(
        "recency",
        "id",
        utc_time("time").alias("event_time"),
        "mag",
        "place",
        "coordinates",
    )
