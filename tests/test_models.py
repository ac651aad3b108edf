"""Tests for the data models and quality checks, using eight events with hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from seismicspark.functions.times import DAY_MS, epoch_ms, utc_now
from seismicspark.models import dimensions, facts, star
from seismicspark.models.staging import stage_events
from seismicspark.quality import checks
from tests.support import NEW_YEAR_EPOCH_MS, make_event, frame, collect_sorted_rows

RUN_DATE = date(2024, 2, 1)
DESERT = (-117.25, 35.5, 10)
COAST = (140.0, 36.0, 30.5)
EVENTS = [
    make_event("a", DESERT, mag=2.0, sig=62, tsunami=0, net="n", code="1"),
    make_event(
        "b",
        DESERT,
        mag=3.5,
        sig=188,
        tsunami=0,
        net="n",
        code="2",
        time=NEW_YEAR_EPOCH_MS + DAY_MS - 1,
    ),
    make_event("c", COAST, mag=7.1, sig=776, tsunami=1, net="m", code="3"),
    make_event("d", (), mag=1.2, sig=22, tsunami=0, net="n", code="4"),
    make_event("e", (10.0, 20.0), mag=1.5, code="5"),
    make_event(
        "f", (-70.5, -33.0, -1.2), mag=None, sig=0, tsunami=0, net="n", code="6"
    ),
    make_event(
        "g",
        DESERT,
        mag=4.0,
        sig=246,
        tsunami=0,
        net="n",
        code="7",
        time=NEW_YEAR_EPOCH_MS + DAY_MS,
    ),
    make_event("h", COAST, mag=10.5, sig=1200, tsunami=2, net="m", code="8", time=None),
]


@pytest.fixture(scope="module")
def tables(spark):
    raw_df = frame(spark, EVENTS)
    return {
        "raw_earthquakes": raw_df,
        **star.build_marts(stage_events(raw_df), RUN_DATE),
    }


def test_daily_stats_rank_by_count_and_sort_by_score(tables):
    stats_df = facts.sort_daily_stats(tables["fct_earthquake_daily_stats"])
    assert list(map(tuple, stats_df.collect())) == [
        (date(2024, 1, 2), 35.5, -117.25, 10.0, 1, 4.0, 4.0, 4.0, 246, 0, 1, 4.0),
        (date(2024, 1, 1), 36.0, 140.0, 30.5, 1, 7.1, 7.1, 7.1, 776, 1, 3, 7.1),
        (date(2024, 1, 1), 35.5, -117.25, 10.0, 2, 2.75, 3.5, 2.0, 250, 0, 1, 5.5),
        (date(2024, 1, 1), None, None, None, 2, 1.35, 1.5, 1.2, 22, 0, 1, 2.7),
    ]


def test_daily_stats_round_half_away_from_zero_and_handle_extreme_magnitudes(spark):
    mags_by_day = [[1.005], [-1.005], [1.001, 1.002], [1e200, 1.0]]
    events = [
        make_event("x", mag=mag, time=day * DAY_MS)
        for day, mags in enumerate(mags_by_day)
        for mag in mags
    ]
    stats_df = facts.daily_stats(stage_events(frame(spark, events)))
    expected = [(-1.005, -1.01), (1.002, 2.0), (1.005, 1.01), (5e199, 1e200)]
    assert collect_sorted_rows(stats_df, "avg_magnitude", "activity_score") == expected


def test_quality_report_counts_failures_for_all_checks(tables):
    report = checks.report(tables, RUN_DATE).collect()
    assert len(report) == 29
    assert {
        (row.check_name, row.column_name): row.failures
        for row in report
        if not row.passed
    } == {
        ("not_null", "significance"): 1,
        ("not_null", "risk_index"): 1,
        ("not_null", "source_id"): 1,
        ("not_null", "location_id"): 2,
        ("not_null", "event_time"): 1,
        ("not_null", "latitude"): 1,
        ("not_null", "longitude"): 1,
        ("range", "coordinates"): 1,
        ("range", "magnitude"): 1,
        ("range", "significance"): 1,
        ("range", "tsunami_caused"): 1,
    }


def test_key_checks_detect_duplicate_and_orphaned_keys(tables):
    invalid_tables = {
        **tables,
        "dim_location": tables["dim_location"].filter("NOT latitude <=> 35.5"),
        "dim_source": tables["dim_source"].union(tables["dim_source"]),
    }
    failed_checks_df = checks.report(invalid_tables, RUN_DATE).filter(
        "NOT passed AND check_name IN ('unique', 'relationships')"
    )
    assert collect_sorted_rows(failed_checks_df, "column_name", "failures") == [
        ("location_id", 3),
        ("source_id", 8),
    ]


def test_flags_events_after_as_of_time_defaulting_to_now(spark):
    times = {
        "at": epoch_ms(RUN_DATE),
        "after": epoch_ms(RUN_DATE) + 1,
        "tomorrow": epoch_ms(utc_now()) + DAY_MS,
    }
    facts_df = facts.event_facts(
        stage_events(
            frame(
                spark,
                [make_event(event_id, time=time) for event_id, time in times.items()],
            )
        )
    )
    assert collect_sorted_rows(
        checks.find_invalid_fact_values(facts_df, RUN_DATE), "id"
    ) == [("after",), ("tomorrow",)]
    assert collect_sorted_rows(checks.find_invalid_fact_values(facts_df), "id") == [
        ("tomorrow",)
    ]


def test_date_dimension_excludes_run_date_and_can_be_empty(spark):
    assert [
        dimensions.date_dimension(spark, end).count()
        for end in (date(1999, 1, 1), date(2000, 1, 3))
    ] == [0, 2]
