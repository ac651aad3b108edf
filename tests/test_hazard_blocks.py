"""Test that blockwise hazard aggregation matches a single sum over all site-source pairs."""

from __future__ import annotations

import numpy as np
import pytest

from seismicspark import schemas
from seismicspark.functions.measures import is_plausible_magnitude
from seismicspark.functions.sphere import EARTH_RADIUS_KM, point_columns
from seismicspark.seismology import aftershocks
from seismicspark.seismology.selections import timed_points
from seismicspark.sites import hazard
from seismicspark.sites.distance_bins import LOG_BIN_WIDTH, DistanceBins
from seismicspark.sources import datasets
from tests.support import get_executed_plan, frame, haversine_km, collect_sorted_rows


def test_distance_bin_lookup_matches_formula():
    rng = np.random.default_rng(1)
    versines = np.concatenate(
        [[-1e-16, 0, 2], rng.uniform(0, 2, 500_000), 10 ** rng.uniform(-12, 0, 500_000)]
    )
    depths = rng.choice([0, 0.3, 10, 700], len(versines))
    distances_km = np.hypot(
        EARTH_RADIUS_KM * np.arccos((1 - versines).clip(-1, 1)), depths
    )
    assert (
        DistanceBins().of(versines, depths**2)
        == np.floor(np.log1p(distances_km) / LOG_BIN_WIDTH)
    ).all()


def test_small_blocks_count_each_pair_once_without_materializing_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(hazard, "SITES_PER_BLOCK", 7)
    monkeypatch.setattr(hazard, "SOURCES_PER_BLOCK", 25)
    latitudes, longitudes = np.random.default_rng(1).uniform(-4, 4, (2, 100))
    locations = [
        {"site_id": n, "latitude": latitudes[n], "longitude": longitudes[n]}
        for n in range(100)
    ]
    sources_df = frame(spark, locations[40:], schemas.SITES).select(
        "site_id", *point_columns()
    )
    sources_df = sources_df.selectExpr(
        "x",
        "y",
        "z",
        "10D AS depth",
        "site_id % 2 * 55 AS tenths",
        "0.5D AS annual_rate",
    )
    model = hazard.SourceModel(sources_df, 1.0, 8.0)
    curves_df = hazard.hazard_curves(
        frame(spark, locations[:40], schemas.SITES), model, intensities=[5]
    )

    distances_km = np.hypot(
        haversine_km(
            latitudes[:40, None], longitudes[:40, None], latitudes[40:], longitudes[40:]
        ),
        10,
    )
    distances_km = np.expm1(
        (np.floor(np.log1p(distances_km) / LOG_BIN_WIDTH) + 0.5) * LOG_BIN_WIDTH
    )
    probabilities = np.array(
        [
            hazard.source_exceedance_probability(
                model, n % 2 * 55, 5, distances_km[:, n]
            )
            for n in range(60)
        ]
    )
    expected = 0.5 * (probabilities * (probabilities >= 1e-5)).sum(axis=0)
    assert [
        rate for _, rate in collect_sorted_rows(curves_df, "site_id", "annual_rate")
    ] == pytest.approx(expected, rel=1e-10)
    assert "bin#" not in get_executed_plan(curves_df)


def test_mainshock_prefilter_matches_full_declustering(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(aftershocks, "LIKELY_MAINSHOCKS", 5)
    events_df = datasets.stored_earthquakes(spark, awkward_data)
    independent_df = aftershocks.find_independent_events(
        timed_points(events_df.filter(is_plausible_magnitude()))
    )
    assert collect_sorted_rows(independent_df, "id") == collect_sorted_rows(
        aftershocks.decluster(events_df).filter("independent"), "id"
    )
