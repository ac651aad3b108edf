from __future__ import annotations

import io
import json
import urllib.error
import urllib.request

import pytest
from pyspark.errors import SparkRuntimeException

from seismicspark import schemas
from seismicspark.sources import feed, geojson
from seismicspark.sources.feed import FeedError, FeedRequest
from tests.support import make_delivery, feature, frame, response, collect_sorted_rows

VALID_BODY = json.dumps({"features": [feature("a")]})

# Response bodies, most of them deliberately malformed, and the expected validation verdict for each.
RESPONSE_BODY_CASES = [
    (VALID_BODY + ",{}]}", "not_json"),
    (VALID_BODY, "ok"),
    (
        json.dumps({"type": "FeatureCollection", "features": [feature("é")]}, indent=2)
        + "\n",
        "ok",
    ),
    ('{"features": []}', "ok"),
    (
        '{"features": [{"id": "a", "properties": {}}, {"id": "A", "properties": {}, "geometry": null}]}',
        "ok",
    ),
    (None, "not_json"),
    ("", "not_json"),
    ("null", "not_json"),
    ("<html></html>", "not_json"),
    (VALID_BODY[:-1], "not_json"),
    (VALID_BODY[:-2], "not_json"),
    (VALID_BODY + " x", "not_json"),
    (VALID_BODY + "]}", "not_json"),
    (VALID_BODY + VALID_BODY, "not_json"),
    (f"{VALID_BODY},{VALID_BODY}", "not_json"),
    (f"[{VALID_BODY}]", "not_json"),
    (VALID_BODY.replace('"', "'"), "not_json"),
    (VALID_BODY.replace("2.0", "NaN"), "not_json"),
    (VALID_BODY.replace("2.0", "tru"), "not_json"),
    ("{}", "no_features"),
    ('{"features": null}', "no_features"),
    ('{"features": "none"}', "no_features"),
    ('{"features": {"id": "a", "properties": {}}}', "no_features"),
    ('{"Features": []}', "no_features"),
    ('{"features": [{"properties": null}]}', "missing_id"),
    ('{"features": [{"id": "a"}, {"id": "a"}]}', "missing_properties"),
    (json.dumps({"features": [feature("a"), feature("a", mag=0.1)]}), "repeated_id"),
]


def test_validate_assigns_first_matching_verdict(spark):
    responses = [
        response(response_id, body)
        for response_id, (body, _) in enumerate(RESPONSE_BODY_CASES)
    ]
    responses += [
        response(100, VALID_BODY, status=None),
        response(101, VALID_BODY, status=400),
        response(102, VALID_BODY, status=399),
    ]
    verdicts = collect_sorted_rows(
        feed.validate(frame(spark, responses, schemas.RESPONSES)),
        "response_id",
        "verdict",
    )
    assert [verdict for _, verdict in verdicts] == [
        verdict for _, verdict in RESPONSE_BODY_CASES
    ] + ["timeout", "http_error", "ok"]


def test_flatten_maps_each_property_to_its_column(spark):
    properties = {
        name: f"text {index}" if data_type == "string" else index
        for index, (name, data_type) in enumerate(schemas.FEED_PROPERTIES.items())
    }
    features = [
        {
            "id": "a",
            "properties": {"magtype": "miscased", "unknown": [1], **properties},
            "geometry": {},
        }
    ]
    documents_df = geojson.with_features(
        frame(spark, [response(1, features)], schemas.RESPONSES)
    )
    assert collect_sorted_rows(
        geojson.flatten(geojson.unnest_features(documents_df))
    ) == [("a", *properties.values(), "[]")]


def test_request_selects_latest_features_meeting_min_magnitude(spark):
    features = [
        feature("undated", time=None),
        feature("z", time=5),
        feature("weak", mag=0.99, time=9),
        feature("unsized", mag=None, time=9),
        feature("a", mag=1.0, time=5),
        feature("old", time=-3),
    ]
    documents_df = geojson.with_features(
        frame(spark, [response(1, features)], schemas.RESPONSES)
    )
    features_col = documents_df["features"]
    selected_df = documents_df.select(
        FeedRequest(limit=None).select(features_col)["id"],
        FeedRequest(limit=3).select(features_col, ties_by_id=True)["id"],
    )
    assert tuple(selected_df.first()) == (
        ["z", "a", "old", "undated"],
        ["a", "z", "old"],
    )


def test_invalid_features_are_reported_or_raise(spark):
    deliveries = [
        make_delivery(1, "a"),
        make_delivery(2, None),
        {**make_delivery(3, "c"), "properties": None},
    ]
    features_df = frame(spark, deliveries, schemas.DELIVERIES)
    assert collect_sorted_rows(geojson.flatten(features_df), "id") == [("a",)]
    assert collect_sorted_rows(geojson.invalid_features(features_df)) == [
        (None, "missing_id"),
        ("c", "missing_properties"),
    ]
    with pytest.raises(SparkRuntimeException, match="missing_id"):
        geojson.flatten(features_df, fail_on_invalid=True).collect()


def test_failed_fetches_are_reported_or_raise(spark, tmp_path):
    (tmp_path / "plain.json").write_text(VALID_BODY)
    responses = [
        response(1, VALID_BODY),
        response(2, VALID_BODY, status=503),
        response(3, None, status=None),
        response(4, "{"),
    ]
    urls_df = feed.record_responses(
        frame(spark, responses, schemas.RESPONSES), tmp_path.as_uri()
    )
    extra_urls = [
        (5, (tmp_path / "plain.json").as_uri()),
        (6, (tmp_path / "absent.json").as_uri()),
    ]
    urls_df = urls_df.union(spark.createDataFrame(extra_urls))

    extraction = feed.extract(urls_df)
    assert collect_sorted_rows(extraction.features, "response_id", "recency", "id") == [
        (1, 1, "a"),
        (5, 1, "a"),
    ]
    failures = collect_sorted_rows(extraction.failures, "response_id", "problem")
    assert failures == [
        (2, "http_error"),
        (3, "timeout"),
        (4, "not_json"),
        (6, "timeout"),
    ]
    with pytest.raises(FeedError, match="4 fetches failed"):
        feed.extract(urls_df, fail_on_error=True)


def test_invalid_utf8_body_is_reported_as_failed_fetch(spark, tmp_path):
    # The corruption is synthetic: inject a byte that is invalid in UTF-8.
    (tmp_path / "damaged.json").write_bytes(
        VALID_BODY.encode().replace(b'"a"', b'"\xff"')
    )
    urls_df = spark.createDataFrame(
        [(1, (tmp_path / "damaged.json").as_uri())], ["response_id", "request_url"]
    )
    assert "damaged" in feed.extract(urls_df).failures.first().error


def test_fetch_url_forwards_timeout_and_returns_http_error_status(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "slow down", {}, io.BytesIO(f"{url} {timeout}".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    url = FeedRequest(min_magnitude=2.5, limit=10).url("https://feed.example/query")
    expected_body = b"https://feed.example/query?format=geojson&orderby=time&minmagnitude=2.5&limit=10 7"
    assert feed._fetch_url(url, 7) == (429, expected_body)


def test_malformed_archive_files_are_reported_by_path(spark, tmp_path):
    (tmp_path / "2024").mkdir()
    (tmp_path / "2024" / "good.geojson").write_text(
        json.dumps(json.loads(VALID_BODY), indent=1)
    )
    (tmp_path / "cut.geojson").write_text(VALID_BODY[:-1])
    documents_df = geojson.read_documents(spark, str(tmp_path))
    assert {
        row.path.rpartition("/")[2]: row.problem for row in documents_df.collect()
    } == {
        "good.geojson": None,
        "cut.geojson": "not_json",
    }
    assert collect_sorted_rows(
        geojson.unnest_features(documents_df), "position", "id"
    ) == [(0, "a")]


def test_read_parallelism_scales_with_archive_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(geojson, "BYTES_PER_TASK", 250_000)
    for file_index in range(40):
        (tmp_path / f"{file_index}.geojson").write_text(VALID_BODY + " " * 100_000)
    documents_df = geojson.read_documents(spark, str(tmp_path))
    counts_per_task_df = documents_df.groupBy("_metadata.file_path").count()
    assert collect_sorted_rows(counts_per_task_df, "count") == [(2,)] * 20
