"""Poll the event feed from the executors and validate the responses before loading."""

from __future__ import annotations

import http.client
import logging
import re
import urllib.error
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismicspark import schemas
from seismicspark.functions.columns import descending_sort_key, case_when
from seismicspark.functions.times import utc_now
from seismicspark.operators.skew import lookup_join
from seismicspark.session import (
    core_count,
    estimated_bytes,
    materialize_with_count,
    materialize_measured,
)
from seismicspark.sources import geojson
from seismicspark.sources.files import read_file, write_files

log = logging.getLogger(__name__)

# Responses are applied in this order. Rows that tie on these columns are duplicates.
POLL_ORDER = ["fetched_at", "response_id"]

SHUFFLED_WHOLE_BYTES = 256 << 20

_REQUESTS_PER_TASK = 4
_RESPONSES_PER_BATCH = 64
_RECORDED_STATUS = re.compile(rb"HTTP/1\.1 (\d*)\r\n\r\n")


class FeedError(RuntimeError):
    """Raised when a fetch fails and `fail_on_error` is set."""


@dataclass(frozen=True)
class FeedRequest:
    """A feed query for the latest `limit` events (all if None) at or above `min_magnitude`."""

    min_magnitude: float = 1.0
    limit: int | None = 1000
    timeout_seconds: float = 30

    def url(self, endpoint: str) -> str:
        """Build the request URL for an FDSN event service."""
        limit = "" if self.limit is None else f"&limit={self.limit}"
        return f"{endpoint}?format=geojson&orderby=time&minmagnitude={self.min_magnitude}{limit}"

    def select(self, features: Column, ties_by_id: bool = False) -> Column:
        """Filter, sort (newest first) and limit one document's `features`, even if the server ignored the query.

        Events with the same time keep their document order, or are ordered by id if `ties_by_id` is set.
        """

        def with_sort_key(feature: Column, position: Column) -> Column:
            tiebreaker = feature["id"] if ties_by_id else position
            return F.struct(
                descending_sort_key(feature["properties"]["time"]),
                tiebreaker.alias("tie"),
                feature.alias("feature"),
            )

        filtered = F.filter(
            features, lambda feature: feature["properties"]["mag"] >= self.min_magnitude
        )
        newest_first = F.sort_array(F.transform(filtered, with_sort_key))["feature"]
        return (
            newest_first if self.limit is None else F.slice(newest_first, 1, self.limit)
        )


def parse_responses(
    responses: DataFrame, feature_schema: str = schemas.FEATURE
) -> DataFrame:
    """Parse responses with `geojson.with_features`; 'timeout' and 'http_error' take precedence over other problems."""
    status = F.col("http_status")
    masked_responses = responses.withColumn("body", F.when(status < 400, F.col("body")))
    transport_error = case_when(
        {"timeout": status.isNull(), "http_error": status >= 400}
    )
    parsed = geojson.with_features(masked_responses, feature_schema)
    return parsed.withColumn("problem", F.coalesce(transport_error, "problem"))


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Drop duplicate responses. For a large table, only bodies with a duplicate `response_id` are shuffled.

    A small table is shuffled in full, which also distributes its few files across all cores for parsing.
    """
    if estimated_bytes(responses) <= SHUFFLED_WHOLE_BYTES:
        return responses.distinct()
    duplicate_ids, id_count = materialize_with_count(
        responses.groupBy("response_id").count().where("count > 1").drop("count")
    )
    unique_rows, duplicate_rows = [
        lookup_join(responses, duplicate_ids, id_count, ["response_id"], how)
        for how in ("left_anti", "left_semi")
    ]
    return unique_rows.union(duplicate_rows.distinct())


def validate(responses: DataFrame, feature_schema: str = schemas.FEATURE) -> DataFrame:
    """Parse responses and add a `verdict` column: 'ok', or the first reason to reject the entire response.

    Responses are deduplicated first, so `responses` may be read more than once.
    """
    features = F.col("features")
    ids = F.col("features.id")
    content_verdict = case_when(
        {
            "missing_id": F.exists(ids, F.isnull),
            "missing_properties": F.exists(features["properties"], F.isnull),
            "repeated_id": F.array_size(F.array_distinct(ids)) < F.array_size(ids),
        },
        otherwise="ok",
    )
    parsed = parse_responses(deduplicate_responses(responses), feature_schema)
    return parsed.withColumn("verdict", F.coalesce("problem", content_verdict)).drop(
        "problem"
    )


def _fetch_url(url: str, timeout_seconds: float) -> tuple[int | None, bytes]:
    """Return the status and body from an HTTP(S) URL, a plain file, or a file written by `record_responses`."""
    if url.startswith(("http://", "https://")):
        try:
            with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
                return response.status, response.read()
        except urllib.error.HTTPError as error:
            return error.code, error.read()
    content = read_file(url)
    status_match = _RECORDED_STATUS.match(content)
    if not status_match:
        return 200, content
    if not status_match[1]:
        raise TimeoutError("the recorded poll got no answer")
    return int(status_match[1]), content[status_match.end() :]


def fetch(
    urls: DataFrame, timeout_seconds: float, tasks: int | None = None
) -> DataFrame:
    """Fetch each row's `request_url` and return `schemas.RESPONSES` rows with an additional `error` message.

    The status is null if no response is received, and the body is null if it is not valid UTF-8. Each task makes a
    few concurrent requests, so `tasks` (one per core by default) controls the load on the feed. Materialize the
    result before reusing it, or the requests are sent again.
    """

    def fetch_one(url: str) -> tuple:
        started_at = utc_now()
        try:
            status, content = _fetch_url(url, timeout_seconds)
        except (OSError, ValueError, http.client.HTTPException) as error:
            return started_at, None, None, f"{type(error).__name__}: {error}"
        try:
            return started_at, status, content.decode(), None
        except UnicodeDecodeError as error:
            return started_at, status, None, f"The body is damaged: {error}"

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
            for batch in batches:
                for start in range(0, len(batch), _RESPONSES_PER_BATCH):
                    chunk = batch.iloc[start : start + _RESPONSES_PER_BATCH]
                    responses = list(pool.map(fetch_one, chunk["request_url"]))
                    yield chunk.join(
                        pd.DataFrame(
                            responses,
                            chunk.index,
                            ["fetched_at", "http_status", "body", "error"],
                        )
                    )

    # Repartition explicitly: the URL list is small, so Spark would otherwise process it in a single task.
    partitioned_urls = urls.selectExpr(
        "bigint(response_id) AS response_id", "request_url"
    ).repartition(tasks or core_count(urls.sparkSession), "response_id")
    return partitioned_urls.mapInPandas(
        fetch_partition, f"{schemas.RESPONSES}, error string"
    )


@dataclass(frozen=True)
class ExtractionResult:
    features: DataFrame
    """`response_id`, `recency` from 1, and the feature's `id`, `properties` and `geometry`."""
    failures: DataFrame
    """`response_id`, `request_url`, `http_status`, `problem` and `error` of each failed fetch."""


def extract(
    urls: DataFrame, request: FeedRequest = FeedRequest(), fail_on_error: bool = False
) -> ExtractionResult:
    """Fetch each (`response_id`, `request_url`) row once and extract the requested features from its response."""
    responses = parse_responses(fetch(urls, request.timeout_seconds))
    responses, failure_count = materialize_measured(
        responses.withColumn("features", request.select(F.col("features"))),
        F.count("problem"),
    )
    failures = responses.where(F.col("problem").isNotNull()).drop(
        "features", "fetched_at"
    )
    if failure_count:
        message = f"{failure_count} fetches failed, such as {failures.first().asDict()}"
        if fail_on_error:
            raise FeedError(message)
        log.warning(message)
    features = geojson.unnest_features(responses, "response_id")
    return ExtractionResult(
        features.withColumn("recency", F.col("position") + 1).drop("position"), failures
    )


def record_responses(responses: DataFrame, folder: str) -> DataFrame:
    """Save responses as files that `fetch` can replay in offline runs, and return their URLs."""
    filename = F.concat("response_id", F.lit(".http"))
    message = F.concat_ws(
        "", F.lit("HTTP/1.1 "), "http_status", F.lit("\r\n\r\n"), "body"
    )
    write_files(responses.select(filename.alias("name"), message.alias("text")), folder)
    return responses.select(
        "response_id", F.concat(F.lit(f"{folder}/"), filename).alias("request_url")
    ).distinct()
