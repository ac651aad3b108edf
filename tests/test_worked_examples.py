"""Small test cases with hand-calculated results, using values at and just beyond each rule's boundary."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from seismicspark import catalog
from seismicspark.functions.times import DAY_MS, epoch_ms
from seismicspark.sources.feed import FeedRequest
from tests.support import (
    NEW_YEAR,
    make_event,
    feature,
    response,
    collect_sorted_rows,
    write_data_dir,
)

AS_OF_MS = epoch_ms(date(2024, 2, 1))


def east(km: float) -> tuple[float, float]:
    """Return the (longitude, latitude) on the equator `km` kilometres east of the antimeridian."""
    return (math.degrees(km / 6371.0088) % 360 - 180, 0.0)


def make_site(site_id: int, km: float, project_id: int | None = None) -> dict:
    return {
        "site_id": site_id,
        "project_id": project_id,
        "longitude": east(km)[0],
        "latitude": 0.0,
    }


def timestamp_at_hour(hour: int):
    return NEW_YEAR + timedelta(hours=hour)


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a query runner that writes `events` to both raw tables and returns sorted rows without the `ignore` columns."""

    def run_query(
        query_name: str, events=(), *query_args, ignore=(), **tables
    ) -> list[tuple]:
        data_dir = write_data_dir(
            tmp_path, stored_earthquakes=events, raw_earthquakes=events, **tables
        )
        return collect_sorted_rows(
            catalog.queries()[query_name](spark, data_dir, *query_args).drop(*ignore)
        )

    return run_query


def test_truncated_events_are_lost_unless_stored_or_fetched_by_another_poll(answer):
    hours = {
        "newest": 6,
        "second": 5,
        "stored": 4,
        "brought later": 3,
        "lost": 2,
        "lost too": 1,
    }
    features = [
        feature(event_id, time=epoch_ms(timestamp_at_hour(hour)))
        for event_id, hour in hours.items()
    ] + [feature("weak", mag=0.9)]
    polls = [
        response(1, features),
        response(2, [feature("brought later")]),
        response(3, [feature("lost")], status=500),
    ]
    rows = answer(
        "feed_truncation",
        [make_event("stored")],
        FeedRequest(limit=2),
        feed_responses=polls,
    )
    assert rows == [
        (1, 6, 4, 2, timestamp_at_hour(1), timestamp_at_hour(2)),
        (2, 1, 0, 0, None, None),
    ]


def test_top_regions_limits_to_25_and_breaks_ties_by_name(answer):
    events = [make_event("e", place=f"R{i:02d}") for i in range(26)] + [
        make_event("e", place="a, b,  R25 ", mag=4.0)
    ]
    rows = answer(
        "top_regions",
        [
            *events,
            make_event(None, place="R24"),
            make_event("e", place="nothing after,"),
        ],
    )
    assert rows == [
        (1, "R25", 2, 4.0),
        *[(i + 2, f"R{i:02d}", 1, 2.0) for i in range(24)],
    ]


def test_month_moves_from_trailing_window_to_prior_year_after_12_months(answer):
    place_times = [
        ("A", epoch_ms(date(2023, 1, 1))),
        ("B", AS_OF_MS - 1),
        ("B", AS_OF_MS),
    ]
    rows = answer(
        "region_monthly_trend",
        [make_event("e", place=place, time=time) for place, time in place_times],
    )
    assert len(rows) == 14 and rows[-3:] == [
        ("A", date(2023, 12, 1), 0, None, 1, None, 1),
        ("A", date(2024, 1, 1), 0, None, 0, 1, 2),
        ("B", date(2024, 1, 1), 1, 2.0, 1, None, 1),
    ]


def test_daily_count_equal_to_threshold_is_not_a_spike(answer):
    # Four events on each of 15 of the 30 days give a mean of 2 and a standard deviation of 2, so the spike threshold is 8.
    baseline = [*range(15)] * 4
    days_by_place = {
        "on": baseline + [30] * 8,
        "over": baseline + [30] * 9,
        "few": [30] * 4,
        "enough": [-1] * 4 + [30] * 5,
    }
    events = [
        make_event("e", place=place, time=day * DAY_MS)
        for place in days_by_place
        for day in days_by_place[place]
    ]
    rows = answer(
        "region_activity_spikes", events, ignore=["event_date", "max_magnitude"]
    )
    assert rows == [("enough", 5, 0.0, 0.0), ("over", 9, 2.0, 2.0)]


def test_events_with_equal_risk_rank_newest_first(answer):
    times = {"undated": None, "old": 1, "new b": 2, "new a": 2}
    events = [
        make_event(event_id, place="X", sig=100, time=time)
        for event_id, time in times.items()
    ]
    events += [
        make_event("top", place="X", mag=2.05, sig=101),
        make_event("sixth", place="X", sig=99),
        make_event("none", place="X"),
    ]
    rows = answer(
        "strongest_events_per_region",
        events,
        ignore=["region", "magnitude", "event_time"],
    )
    assert rows == [
        (1, "top", 0.2071),
        (2, "new a", 0.2),
        (3, "new b", 0.2),
        (4, "old", 0.2),
        (5, "undated", 0.2),
    ]


def test_b_value_requires_25_events_at_or_above_modal_bin(answer):
    mags_by_place = {
        "enough": [1.0] + [1.95] * 15 + [2.54] * 10,
        "few": [2.0] * 12 + [2.5] * 12,
    }
    events = [
        make_event("e", place=place, mag=mag, type="Earthquake")
        for place in mags_by_place
        for mag in mags_by_place[place]
    ]
    b_value = pytest.approx(math.log10(math.e) / 0.25)
    assert answer(
        "magnitude_frequency",
        [*events, make_event("blast", place="few", type="explosion")],
    ) == [
        ("enough", 10, 1, 26, 20, b_value),
        ("enough", 20, 15, 25, 20, b_value),
        ("enough", 25, 10, 10, 20, b_value),
        ("few", 20, 12, 24, 20, None),
        ("few", 25, 12, 12, 20, None),
    ]


def test_recurrence_intervals_per_magnitude_threshold(answer):
    event_specs = [
        (-100, 3.0),
        (-90, 1.0),
        (-90, 2.9),
        (-50, 0.9),
        (-60, 1.0),
        (0, 1.0),
        (1, 5.0),
    ]
    rows = answer(
        "recurrence_intervals",
        [
            make_event("e", place="X", time=AS_OF_MS + offset_ms, mag=mag)
            for offset_ms, mag in event_specs
        ],
    )
    assert rows == [("X", 1, 5, 25.0, 10, 60, 0), ("X", 3, 1, None, None, None, 100)]


DISTANCE_BOUNDARY_EVENTS = [
    make_event(
        "west",
        east(-99.999),
        mag=2.0,
        sig=100,
        type="earthquake",
        time=epoch_ms(date(2023, 1, 31)),
    ),
    make_event(
        "east", east(99.999), mag=5.0, sig=300, type="earthquake", time=AS_OF_MS - 1
    ),
    make_event("beyond", east(100.001), mag=9.0, sig=900, type="earthquake"),
]


def test_site_intensity_includes_events_within_100_km_across_antimeridian(answer):
    rows = answer(
        "site_intensity",
        DISTANCE_BOUNDARY_EVENTS,
        building_sites=[make_site(1, 0), {"site_id": 2}],
    )
    assert rows == [(1, 2, 3.5, 5.0, 1.5), (2, 0, None, None, None)]


def test_site_risk_trend_uses_trailing_12_month_window(answer):
    rows = answer(
        "site_risk_trend",
        DISTANCE_BOUNDARY_EVENTS,
        building_sites=[make_site(1, 0), make_site(2, 5_000)],
    )
    assert len(rows) == 13
    assert rows[-2:] == [
        (1, date(2023, 12, 1), 0, None, 0.0, 0.2),
        (1, date(2024, 1, 1), 1, 5.0, 1.5, 1.5),
    ]


def test_sites_with_equal_exposure_share_a_rank(answer):
    sites = [
        make_site(1, 0, 7),
        make_site(2, 5_000, 7),
        make_site(3, 6_000, 7),
        make_site(4, -150),
    ]
    rows = answer(
        "project_site_ranking", DISTANCE_BOUNDARY_EVENTS, building_sites=sites
    )
    assert rows == [
        (1, 7, 1.7, 3, 1.0),
        (2, 7, 0.0, 1, 0.5),
        (3, 7, 0.0, 1, 0.5),
        (4, None, 0.2, None, 0.75),
    ]


def test_nearest_strong_events_have_no_distance_limit(answer):
    distances = {
        "b": 9.9996,
        "a": -10.0004,
        "c": 20,
        "d": 30,
        "far": 19_000,
        "sixth": 19_001,
    }
    events = [
        make_event(event_id, east(km), mag=4.5) for event_id, km in distances.items()
    ] + [make_event("weak", east(0), mag=4.49)]
    rows = answer(
        "site_nearest_events",
        events,
        building_sites=[make_site(1, 0)],
        ignore=["site_id", "event_time"],
    )
    expected = [
        (1, "a", 10_000),
        (2, "b", 10_000),
        (3, "c", 20_000),
        (4, "d", 30_000),
        (5, "far", 19_000_000),
    ]
    assert rows == [(*row, 4.5) for row in expected]


def test_impact_radius_increases_at_magnitudes_6_and_7(answer):
    events = [make_event(f"m{mag}", east(0), mag=mag) for mag in (4.49, 5.99, 6.0, 7.0)]
    sites = [
        make_site(2, 100.001, 1),
        make_site(1, -100.001, 1),
        make_site(3, 300.001, 2),
        make_site(4, 999.999),
        make_site(5, 1_000.001),
    ]
    rows = answer("event_site_impact", events, building_sites=sites, ignore=["id"])
    assert rows == [
        (5.99, 100, 0, 0, None, None),
        (6.0, 300, 2, 1, 1, 100_001),
        (7.0, 1_000, 4, 2, 1, 100_001),
    ]


def test_duplicate_reports_are_at_most_16_seconds_apart(answer):
    reports = [
        ("a", 0, 0, "x"),
        ("b", 99.999, 16_000, "y"),
        ("late", 0, 16_001, "y"),
        ("far", -100.001, 0, "y"),
    ]
    events = [
        make_event(event_id, east(km), time=time, net=net)
        for event_id, km, time, net in reports
    ]
    assert answer("duplicate_event_reports", events) == [
        ("a", "b", 16_000, 99_999, 0.0)
    ]


def test_shared_alias_id_links_events_without_its_own_record(answer):
    events = [
        make_event("a", ids=",ghost,"),
        make_event("b", ids=" ghost ,c", updated=1),
        make_event("c", updated=1),
        make_event("C"),
    ]
    expected = [
        ("C", "C", 1, "C"),
        ("a", "a", 3, "b"),
        ("b", "a", 3, "b"),
        ("c", "a", 3, "b"),
    ]
    assert answer("event_identity_groups", events) == expected


def test_sequence_transitively_links_events_within_20_km_and_one_day(answer):
    event_specs = [
        ("a", -19.999, 0, 2),
        ("b", 0, DAY_MS, 4),
        ("c", 19.999, 2 * DAY_MS, 4),
    ]
    event_specs += [("late", 19.999, 3 * DAY_MS + 1, 9), ("far", -40, 0, 9)]
    events = [
        make_event(event_id, east(km), time=time, mag=mag)
        for event_id, km, time, mag in event_specs
    ]
    assert answer("event_sequences", events, ignore=["first_time", "last_time"]) == [
        ("a", "b", 3, 4.0, 1)
    ]


def test_core_event_requires_10_neighbours_including_itself(answer):
    offsets_km = {
        **{f"b{i}": -4.999 for i in range(8)},
        "b8": 4.999,
        "core": 0,
        "noise": 5.001,
    }
    rows = answer(
        "epicentre_density_clusters",
        [make_event(event_id, east(km)) for event_id, km in offsets_km.items()],
    )
    border_rows = [(f"b{i}", "border", "core") for i in range(9)]
    assert rows == [*border_rows, ("core", "core", "core"), ("noise", "noise", None)]


def test_declustering_window_for_magnitude_5_is_40_km_and_143_days(answer):
    event_specs = [
        ("a", 0, 0, 5),
        ("b", 39.99, 143.7, 1),
        ("equal", 0, 0, 5),
        ("far", -40, 1, 1),
        ("late", 0, 143.8, 1),
    ]
    events = [
        make_event(event_id, east(km), time=int(day * DAY_MS), mag=mag)
        for event_id, km, day, mag in event_specs
    ]
    rows = answer("decluster_catalog", events, ignore=["magnitude", "independent"])
    assert rows == [
        ("a", None, 1),
        ("b", "a", 0),
        ("equal", None, 0),
        ("far", None, 0),
        ("late", None, 0),
    ]


def test_aftershock_parent_is_latest_prior_event_of_equal_or_greater_magnitude(answer):
    month_ms = 30 * DAY_MS
    event_specs = [
        ("a", 0, 0, 5),
        ("b", 49.999, month_ms, 5),
        ("c", 0, month_ms + 1, 2.5),
        ("d", 0, 2 * month_ms + 1, 3),
    ]
    events = [
        make_event(event_id, east(km), time=time, mag=mag)
        for event_id, km, time, mag in [*event_specs, ("weak", 0, 1, 2.49)]
    ]
    expected = [
        ("a", None, "a", 0, 2),
        ("b", "a", "a", 1, 1),
        ("c", "b", "a", 2, 0),
        ("d", None, "d", 0, 0),
    ]
    assert answer("aftershock_trees", events) == expected
