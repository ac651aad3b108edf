"""Test the physical plan properties that queries need to scale to large tables."""

from __future__ import annotations

import re

import pytest

from seismicspark import catalog
from tests.support import get_executed_plan


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(name: str) -> str:
        catalog.queries()[name](spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_fact_table_avoids_shuffle_and_parses_coordinates_once(plan_of):
    plan = plan_of("fact_earthquakes")
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("RLIKE") == 1
    assert "PushedFilters: [IsNotNull(id), IsNotNull(mag)]" in plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_regions", {"id", "mag", "place"}),
        ("dim_location", {"coordinates"}),
        ("dim_source", {"net", "code"}),
        ("grid_risk_map", {"id", "mag", "sig", "coordinates"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
    assert set(re.findall(r"(\w+):", schema)) == columns


def test_daily_stats_scan_events_once(spark, small_data):
    stats_df = catalog.queries()["fct_earthquake_daily_stats"](spark, small_data)
    stats_df.collect()
    final_plan = get_executed_plan(stats_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan


def test_time_filters_are_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(time.*LessThan\(time",
        plan_of("calendar_rollup"),
    )


def test_top_n_limits_are_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("latest_events")
    assert "row_number(), 5, Partial" in plan_of("strongest_events_per_region")


@pytest.mark.parametrize("name", ["site_intensity", "duplicate_event_reports"])
def test_distance_joins_are_equi_joins(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan_of(name))
