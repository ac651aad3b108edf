from __future__ import annotations

from datetime import date

import pytest

from seismicspark import schemas
from seismicspark.plans import backfill, ingest
from seismicspark.sources.tables import StoredTable
from tests.support import make_event, feature, frame, response, collect_sorted_rows

RUN_DATE = date(2024, 2, 1)


def polls(spark, *responses):
    return frame(spark, responses, schemas.RESPONSES)


def test_reload_replaces_only_feeds_with_valid_response(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), schemas.FEED_SNAPSHOTS, ["request_url"])
    feeds = ["emptied", "failing", "renewed", "silent"]
    ingest.reload_snapshots(
        polls(
            spark,
            *[response(n, [feature("a")], url=url) for n, url in enumerate(feeds)],
        ),
        table,
    )
    new_responses = [response(5, [], url="emptied"), response(6, "{", url="failing")]
    ingest.reload_snapshots(
        polls(spark, *new_responses, response(7, [feature("b")], url="renewed")), table
    )
    assert collect_sorted_rows(table.read(), "request_url", "id") == [
        ("failing", "a"),
        ("renewed", "b"),
        ("silent", "a"),
    ]


def _bisect_time_range(
    times: list[int], start: int, end: int, limit: int, depth: int = 0
) -> list[tuple]:
    times_in_range = [time for time in times if start <= time < end]
    if len(times_in_range) <= limit or end - start == 1:
        return [(start, end, depth, len(times_in_range))] if times_in_range else []
    midpoint = (start + end) // 2
    return _bisect_time_range(
        times_in_range, start, midpoint, limit, depth + 1
    ) + _bisect_time_range(times_in_range, midpoint, end, limit, depth + 1)


@pytest.mark.parametrize("limit", [1, 3, 1000])
def test_backfill_slices_match_recursive_bisection(spark, limit):
    times = [
        sign * 2**power + offset
        for sign in (-1, 1)
        for power in range(0, 47, 2)
        for offset in (0, 1)
    ] + [77] * 5
    events_df = frame(
        spark,
        [make_event("e", time=time) for time in times]
        + [make_event("weak", mag=0.9), make_event("x", time=None)],
    )
    assert collect_sorted_rows(
        backfill.plan_time_slices(events_df, limit=limit)
    ) == _bisect_time_range(times, -(2**48), 2**48, limit)


def test_backfill_requests_do_not_overlap(spark):
    slices_df = spark.sql("SELECT 0L AS start_ms, 1024L AS end_ms")
    url = (
        backfill.build_slice_requests(slices_df, "https://feed.example/query")
        .first()
        .request_url
    )
    assert url.endswith(
        "&limit=1000&starttime=1970-01-01T00:00:00&endtime=1970-01-01T00:00:01.023"
    )


def _make_capped_feed(spark, times: list[int], limit: int):
    """Build a fake feed that returns the latest `limit` events per time slice, like the real service."""
    newest_first = sorted(enumerate(times), key=lambda entry: -entry[1])

    def build_response(start_ms: int, end_ms: int) -> dict:
        features = [
            feature(f"e{index}", time=time)
            for index, time in newest_first
            if start_ms <= time < end_ms
        ]
        return {**response(0, features[:limit]), "response_id": start_ms}

    return lambda slices_df: polls(
        spark, *[build_response(*bounds) for bounds in slices_df.collect()]
    )
