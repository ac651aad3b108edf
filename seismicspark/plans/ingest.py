"""Ingestion of feed responses into a raw table, by upsert or as full snapshots."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismicspark import schemas
from seismicspark.functions.coordinates import position_columns
from seismicspark.operators.skew import lookup_join
from seismicspark.operators.upsert import last_per_key
from seismicspark.session import materialize, materialize_with_count, run_concurrently
from seismicspark.sources import feed, geojson
from seismicspark.sources.database import DatabaseTable
from seismicspark.sources.feed import POLL_ORDER, FeedRequest
from seismicspark.sources.tables import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    verdicts: DataFrame
    """One row per response: `response_id`, `request_url`, `verdict` and the number of features `extracted`."""
    rejections: dict[str, int]
    """The number of rejected responses, by reason."""
    rows_extracted: int
    rows_affected: int


def parse_requested_features(
    responses: DataFrame, request: FeedRequest, feature_schema: str = schemas.FEATURE
) -> DataFrame:
    """Add each response's `verdict` and, if valid, the `features` to load. Materialized to avoid reparsing."""
    validated = feed.validate(responses, feature_schema)
    requested_features = F.when(
        F.col("verdict") == "ok", request.select(F.col("features"), ties_by_id=True)
    )
    return materialize(validated.withColumn("features", requested_features))


class PollLog:
    """Tracks which polls returned each event, so that a late-arriving response cannot overwrite a newer one."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "id string, fetched_at timestamp_ntz, response_id bigint, fetched_on date"
        )
        self._table = StoredTable(spark, path, schema, sorted_by="fetched_on")

    def add(self, features: DataFrame) -> None:
        self._table.merge(features.withColumn("fetched_on", F.expr("date(fetched_at)")))

    def unless_outranked(
        self, features: DataFrame, min_fetched_at: datetime
    ) -> DataFrame:
        """Drop features superseded by a later poll. All `features` must be fetched at or after `min_fetched_at`."""
        if not self._table.exists():
            return features
        poll_order_sql = f"struct({', '.join(POLL_ORDER)})"
        recent_polls = self._table.read().filter(
            F.col("fetched_on") >= min_fetched_at.date()
        )
        latest_polls = recent_polls.groupBy(F.col("id").alias("rival")).agg(
            F.expr(f"max({poll_order_sql}) AS rival_poll")
        )
        return features.join(
            latest_polls,
            F.expr(f"id = rival AND rival_poll > {poll_order_sql}"),
            "left_anti",
        )


def ingest(
    responses: DataFrame,
    table: StoredTable | DatabaseTable,
    request: FeedRequest = FeedRequest(),
    poll_log: PollLog | None = None,
) -> IngestReport:
    """Upsert the requested features of all valid responses into `table` in a single write.

    This is equivalent to loading the responses sequentially in fetch order: each event takes all its values
    from the last response that contains it, even if an earlier response had a newer version. With a
    `poll_log`, this also holds across calls, regardless of how the responses are split between them.
    """
    parsed = parse_requested_features(responses, request)
    extracted = F.coalesce(F.array_size("features.id"), F.lit(0)).alias("extracted")
    verdicts = parsed.select("response_id", "request_url", "verdict", extracted)
    totals = (
        parsed.select("verdict", "fetched_at", extracted)
        .groupBy("verdict")
        .agg(
            F.count("*").alias("responses"),
            F.sum("extracted").alias("rows"),
            F.min("fetched_at").alias("earliest"),
        )
        .collect()
    )
    rejections = {
        total.verdict: total.responses for total in totals if total.verdict != "ok"
    }
    rows_extracted = sum(total.rows for total in totals)
    rows_affected = 0

    if rows_extracted:
        features = geojson.unnest_features(parsed, *POLL_ORDER)
        latest = last_per_key(features, ["id"], POLL_ORDER)
        poll_log_writes = []
        if poll_log:
            latest = poll_log.unless_outranked(
                latest, min(total.earliest for total in totals)
            )
            poll_log_writes = [partial(poll_log.add, features)]
        upsert_rows = table.upsert if isinstance(table, DatabaseTable) else table.merge
        rows_affected, *_ = run_concurrently(
            table.spark, partial(upsert_rows, geojson.flatten(latest)), *poll_log_writes
        )
    table.create_if_absent()
    if rejections:
        log.warning("Rejected responses: %s", rejections)
    log.info("Extracted %d rows, which affected %d rows", rows_extracted, rows_affected)
    return IngestReport(verdicts, rejections, rows_extracted, rows_affected)


def reload_snapshots(responses: DataFrame, table: StoredTable) -> int:
    """Replace each feed's rows with the features of its latest valid response and return the number of rows loaded.

    `table` must have the `schemas.FEED_SNAPSHOTS` schema and be keyed by `request_url`. A feed with no valid
    response keeps its existing rows. Only the selected responses are fully parsed.
    """
    valid_responses = feed.validate(responses, schemas.MINIMAL_FEATURE).filter(
        F.col("verdict") == "ok"
    )
    latest_responses, feed_count = materialize_with_count(
        last_per_key(
            valid_responses.select("request_url", *POLL_ORDER),
            ["request_url"],
            POLL_ORDER,
        )
    )
    bodies = lookup_join(
        responses,
        latest_responses.select("response_id"),
        feed_count,
        ["response_id"],
        "left_semi",
    )
    features = geojson.unnest_features(
        geojson.with_features(bodies.distinct()), "request_url", "response_id"
    )
    snapshot_rows = features.select(
        "request_url",
        "response_id",
        "id",
        *geojson.property_columns(),
        *position_columns(),
    )
    return table.merge(snapshot_rows, cleared=latest_responses)
