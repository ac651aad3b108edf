"""Historical backfill. The feed caps each response, so history is requested in time slices that fit the limit."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismicspark.functions.times import epoch_ms, utc_time
from seismicspark.operators.skew import lookup_join
from seismicspark.operators.upsert import last_per_key
from seismicspark.session import (
    materialize,
    materialize_with_count,
    materialize_measured,
)
from seismicspark.sources import feed, geojson
from seismicspark.sources.feed import POLL_ORDER, FeedError, FeedRequest
from seismicspark.sources.tables import StoredTable

# The root slice spans 2^49 milliseconds centred on the Unix epoch. A slice's level is log2 of its width.
_ROOT_LEVEL = 49
_START_MS = -(2**48)

# Each range of levels takes one pass over the events: down to three days, then 16 seconds, then one millisecond.
_PASS_LEVEL_RANGES = [(_ROOT_LEVEL, 28), (27, 14), (13, 0)]

# The remainder of a capped response is requested in slices that widen by this factor going back in time.
_SLICE_GROWTH_FACTOR = 1.5


def _select_leaf_slices(
    buckets: DataFrame, max_level: int, min_level: int, limit: int
) -> DataFrame:
    """Roll up event counts from `min_level` and return the slices within `limit` whose parent exceeds it."""
    level = F.col("level")
    count = F.col("event_count")
    slices = (
        buckets.withColumn(
            "level", F.explode(F.sequence(F.lit(min_level), F.lit(max_level)))
        )
        .groupBy(
            "level",
            F.call_function("shiftright", F.col("bucket"), level - min_level).alias(
                "index"
            ),
        )
        .agg(F.sum("event_count").alias("event_count"))
        .withColumn(
            "parent_count",
            F.sum(count).over(Window.partitionBy("level", F.shiftright("index", 1))),
        )
    )
    is_candidate = (F.col("parent_count") > limit) | (level == _ROOT_LEVEL)
    width = F.call_function("shiftleft", F.lit(1).cast("long"), level)
    return slices.filter(is_candidate & ((count <= limit) | (level == 0))).select(
        (_START_MS + F.col("index") * width).alias("start_ms"),
        (_START_MS + (F.col("index") + 1) * width).alias("end_ms"),
        (_ROOT_LEVEL - level).alias("splits"),
        "event_count",
    )


def plan_time_slices(
    events: DataFrame, min_magnitude: float = 1.0, limit: int = 1000
) -> DataFrame:
    """Bisect the time range until each slice has at most `limit` events or is one millisecond wide.

    Empty slices are omitted. Each pass counts only the events in slices that exceeded the limit in the previous pass.
    """
    in_scope = (F.col("mag") >= min_magnitude) & F.col("time").between(
        _START_MS, -_START_MS - 1
    )
    offsets = events.filter(in_scope).select(
        (F.col("time") - _START_MS).alias("offset")
    )
    remaining, slices = offsets, []
    for max_level, min_level in _PASS_LEVEL_RANGES:
        bucket = F.shiftright("offset", min_level).alias("bucket")
        exceeds_limit = F.col("event_count") > limit
        buckets = remaining.groupBy(bucket).agg(F.count("*").alias("event_count"))
        buckets, oversized_count = materialize_measured(
            buckets, F.count_if(exceeds_limit)
        )
        slices.append(_select_leaf_slices(buckets, max_level, min_level, limit))
        if not oversized_count or not min_level:
            break
        oversized = buckets.filter(exceeds_limit).select("bucket")
        remaining = lookup_join(
            offsets.select("offset", bucket),
            oversized,
            oversized_count,
            ["bucket"],
            "left_semi",
        )
    return reduce(DataFrame.unionByName, slices)


def build_slice_requests(
    slices: DataFrame, endpoint: str, request: FeedRequest = FeedRequest()
) -> DataFrame:
    """Build one (`response_id`, `request_url`) row per slice, as input for `feed.fetch`."""

    def format_timestamp(time_ms: Column) -> Column:
        clamped_ms = F.least(
            F.greatest(time_ms, F.lit(epoch_ms(datetime.min))),
            F.lit(epoch_ms(datetime.max)),
        )
        return F.replace(utc_time(clamped_ms).cast("string"), F.lit(" "), F.lit("T"))

    # The API treats both bounds as inclusive.
    time_params = [
        F.lit("&starttime="),
        format_timestamp(F.col("start_ms")),
        F.lit("&endtime="),
        format_timestamp(F.col("end_ms") - 1),
    ]
    url = F.concat(F.lit(request.url(endpoint)), *time_params)
    return slices.select(
        F.col("start_ms").alias("response_id"), url.alias("request_url")
    )


@dataclass(frozen=True)
class BackfillReport:
    rows_affected: int
    requests: int
    crowded: DataFrame
    """The `start_ms` of each 1 ms slice that hit the response limit. Any further events in it cannot be fetched."""


def run_backfill(
    table: StoredTable,
    fetch_slices: Callable[[DataFrame], DataFrame],
    request: FeedRequest = FeedRequest(),
    start: datetime = datetime.min,
    end: datetime = datetime.max,
) -> BackfillReport:
    """Upsert all feed events from `start` through `end`, regardless of what `table` already has for that period.

    `fetch_slices` maps slices (`start_ms`, `end_ms`) to responses whose `response_id` is the `start_ms`. Each round
    fetches in parallel whatever the previous round's capped responses omitted. A failed request raises `FeedError`.
    The table is written only once, at the end, so an interrupted backfill is safe to rerun.
    """
    slices = table.spark.range(1).selectExpr(
        f"{epoch_ms(start)}L AS start_ms", f"{epoch_ms(end) + 1}L AS end_ms"
    )
    response_batches = []
    request_count = 0
    pending_count = 1
    is_capped = (
        F.lit(False)
        if request.limit is None
        else F.array_size("features") >= request.limit
    )
    while pending_count:
        responses = feed.validate(materialize(fetch_slices(slices))).join(
            slices, F.col("response_id") == F.col("start_ms")
        )
        responses, failure = materialize_measured(
            responses.withColumn(
                "features", request.select(F.col("features"), ties_by_id=True)
            ),
            F.expr(
                "min(if(verdict <> 'ok', concat_ws(' from ', verdict, request_url), NULL))"
            ),
        )
        if failure:
            raise FeedError(f"Nothing was backfilled, as a request failed: {failure}")
        response_batches.append(responses)
        request_count += pending_count
        slices, pending_count = materialize_with_count(
            _plan_remaining_slices(
                responses.filter(is_capped & F.expr("end_ms - start_ms > 1"))
            )
        )

    responses = reduce(DataFrame.union, response_batches)
    latest = last_per_key(
        geojson.unnest_features(responses, *POLL_ORDER), ["id"], POLL_ORDER
    )
    capped_slices = responses.filter(
        is_capped & F.expr("end_ms - start_ms = 1")
    ).select("start_ms")
    return BackfillReport(
        table.merge(geojson.flatten(latest)), request_count, capped_slices
    )


def _plan_remaining_slices(capped_responses: DataFrame) -> DataFrame:
    """Plan follow-up slices for the millisecond of each response's oldest event and the part of its slice before that.

    The first of the earlier slices is as wide as the older half of the response, so it is likely to fit the limit.
    """
    event_times = "features.properties.time"
    gaps = capped_responses.selectExpr(
        "start_ms",
        f"least(greatest(array_min({event_times}), start_ms), end_ms - 1) AS oldest",
        f"greatest(get({event_times}, int(size(features) / 2)) - array_min({event_times}), 1) AS stride",
    )
    max_step_sql = f"int(log({_SLICE_GROWTH_FACTOR}, 1 + (oldest - start_ms) / stride * {_SLICE_GROWTH_FACTOR - 1})) + 1"

    def boundary_sql(step: str) -> str:
        return f"greatest(oldest - bigint(stride * (pow({_SLICE_GROWTH_FACTOR}, {step}) - 1) / {_SLICE_GROWTH_FACTOR - 1}), start_ms)"

    earlier_slices = gaps.withColumn(
        "step", F.expr(f"explode(sequence(0, {max_step_sql}))")
    )
    earlier_slices = earlier_slices.selectExpr(
        boundary_sql("step + 1"), boundary_sql("step")
    )
    return (
        gaps.selectExpr("oldest AS start_ms", "oldest + 1 AS end_ms")
        .union(earlier_slices)
        .filter("start_ms < end_ms")
    )
