"""Test the approximate queries against exact results."""

from __future__ import annotations

import numpy as np
import pytest

from seismicspark.analytics import maps, queries
from tests.support import query_to_pandas, make_event, frame, haversine_km


@pytest.fixture(params=["awkward_data", "large_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_location_counts_are_within_five_percent(spark, data_dir):
    exact = query_to_pandas(
        """SELECT net, date_trunc('month', event_date)::DATE AS month_start, count(*) AS row_count,
                  count(DISTINCT location_key) AS exact
           FROM raw_events WHERE is_complete AND net IS NOT NULL AND time IS NOT NULL
           GROUP BY CUBE (net, month_start)""",
        data_dir,
    )
    estimates = queries.approx_distinct_locations(spark, data_dir).toPandas()
    joined = estimates.merge(exact, on=["net", "month_start", "row_count"])
    assert len(joined) == len(exact) == len(estimates)
    assert set(joined.level) == {"net_month", "net", "month", "all"}
    assert (
        abs(joined.locations - joined.exact) <= np.maximum(3, 0.05 * joined.exact)
    ).all()


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    grouped_values = query_to_pandas(
        """UNPIVOT (SELECT region, mag AS magnitude, sig::DOUBLE AS significance, depth FROM counted_events)
           ON magnitude, significance, depth INTO NAME measure VALUE value""",
        data_dir,
    ).groupby(["region", "measure"])["value"]
    estimates = queries.approx_region_quantiles(spark, data_dir).collect()
    assert len(estimates) == grouped_values.ngroups
    for row in estimates:
        sorted_values = np.sort(grouped_values.get_group((row.region, row.measure)))
        assert row.value_count == len(sorted_values) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.flatnonzero(sorted_values == estimate) + 1
            assert (
                abs(ranks - quantile * len(sorted_values)).min()
                <= 0.005 * len(sorted_values) + 1
            )


def test_frequent_locations_include_all_heavy_hitters_within_error_bound(
    spark, data_dir
):
    join_keys = ["latitude", "longitude", "depth"]
    complete_events = query_to_pandas(
        "SELECT latitude, longitude, depth FROM raw_events WHERE is_complete", data_dir
    )
    exact = complete_events.value_counts().reset_index(name="n")
    total_rows = len(complete_events)
    estimates = queries.approx_frequent_locations(spark, data_dir).toPandas()
    estimates = estimates.merge(exact, "left", join_keys, validate="1:1")
    assert (estimates.total_rows == total_rows).all() and (
        estimates.n >= 0.0005 * total_rows
    ).all()
    assert (
        (estimates.n >= 0.001 * total_rows).sum()
        == (exact.n >= 0.001 * total_rows).sum()
        > 1
    )
    assert (abs(estimates.estimated_count - estimates.n) <= 0.0005 * total_rows).all()


def _assert_density(cells, latitudes, longitudes, counts):
    for cell in cells:
        distances = haversine_km(
            (cell.cell_y + 0.5) / 2, (cell.cell_x + 0.5) / 2, latitudes, longitudes
        )
        assert cell.density == pytest.approx(
            (counts * np.exp(-(distances**2) / 5000)).sum(), rel=0.02
        )
    assert sum(cell.event_count for cell in cells) == counts.sum()


def test_smoothed_density_is_within_two_percent(spark, medium_data):
    location_counts = query_to_pandas(
        "SELECT latitude, longitude, count(*) FROM stored_events WHERE is_on_globe GROUP BY ALL",
        medium_data,
    )
    _assert_density(
        queries.smoothed_seismicity(spark, medium_data).collect(),
        *location_counts.to_numpy().T,
    )


def test_smoothed_density_includes_large_swarm_at_long_range_and_across_pole(spark):
    isolated_positions = [
        (longitude, 90 - step / 2)
        for step in range(9)
        for longitude in (-180.0, 0.0, 95.0, 180.0)
    ]
    swarm_df = spark.range(200_000).selectExpr("'[179.9, 89.0]' AS coordinates")
    events_df = (
        frame(spark, [make_event("e", position) for position in isolated_positions])
        .select("coordinates")
        .union(swarm_df)
    )
    longitudes, latitudes = np.array([*isolated_positions, (179.9, 89.0)]).T
    counts = np.array([1] * len(isolated_positions) + [200_000])
    _assert_density(
        maps.compute_kernel_density(events_df).collect(), latitudes, longitudes, counts
    )
