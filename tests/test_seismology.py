"""Validate fitted seismological models against brute-force results and synthetic catalogs with known ground truth."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest

from seismicspark import schemas
from seismicspark.functions.sphere import EARTH_RADIUS_KM
from seismicspark.functions.times import DAY_MS, epoch_ms
from seismicspark.seismology import queries, triggering
from seismicspark.seismology.selections import observed_earthquakes
from seismicspark.sites import hazard
from seismicspark.sites.designs import soil_intensity_increment, with_designs
from seismicspark.sites.queries import site_hazard_curves
from seismicspark.sources import datasets
from tests.support import (
    query_to_pandas,
    make_event,
    frame,
    haversine_km,
    collect_sorted_rows,
    tiny_size_limits,
    write_data_dir,
)

START, AS_OF = date(2020, 1, 1), date(2024, 1, 1)
DAYS = (AS_OF - START).days


def _make_earthquake(
    index: int, day: float, longitude: float, latitude: float, mag: float
) -> dict:
    time = epoch_ms(START) + int(day * DAY_MS)
    return make_event(
        f"e{index:05d}",
        (float(longitude), float(latitude), 10.0),
        mag=mag,
        time=time,
        type="earthquake",
    )


def _assert_decay_fits(spark, data_dir: str) -> list[tuple]:
    events = query_to_pandas(
        "SELECT * FROM stored_events WHERE is_on_globe AND mag BETWEEN -2 AND 10",
        data_dir,
    )
    exponents = np.linspace(0.1, 3, 29_000)
    log_normaliser = np.log(
        (30.05 ** (1 - exponents) - 0.05 ** (1 - exponents)) / (1 - exponents)
    )
    expected = {}
    for mainshock in events[events.mag >= 5].itertuples():
        elapsed_days = (events.time - mainshock.time) / DAY_MS
        is_nearby = (
            haversine_km(
                mainshock.latitude,
                mainshock.longitude,
                events.latitude,
                events.longitude,
            )
            <= 50
        )
        delays = elapsed_days[
            is_nearby
            & (events.mag < mainshock.mag)
            & (elapsed_days > 0)
            & (elapsed_days <= 30)
        ]
        if len(delays) >= 5:
            best_exponent = exponents[
                np.argmin(exponents * np.log(delays + 0.05).mean() + log_normaliser)
            ]
            expected[mainshock.id] = (
                len(delays),
                pytest.approx(best_exponent, abs=1e-4),
            )
    fits = collect_sorted_rows(queries.aftershock_decay_fit(spark, data_dir))
    assert (
        expected
        and {
            event_id: (aftershock_count, exponent)
            for event_id, _, aftershock_count, exponent in fits
        }
        == expected
    )
    return fits


def test_decay_exponents_maximise_the_likelihood(spark, medium_data):
    _assert_decay_fits(spark, medium_data)


def test_aggregating_dense_cells_preserves_decay_exponents(spark, awkward_data):
    with tiny_size_limits(spark):
        aggregated_fits = _assert_decay_fits(spark, awkward_data)
    assert aggregated_fits == collect_sorted_rows(
        queries.aftershock_decay_fit(spark, awkward_data)
    )


def test_parent_counts_match_brute_force(spark, awkward_data):
    earthquakes_df, period = observed_earthquakes(
        datasets.stored_earthquakes(spark, awkward_data), date(2024, 2, 1)
    )
    events = triggering.count_parents(earthquakes_df, period).toPandas()
    latitudes, longitudes, times, size_classes = (
        events[["latitude", "longitude", "time", "size_class"]].to_numpy().T
    )
    for i, parent_counts in enumerate(events.earlier):
        neighbourhoods = []
        for degrees in triggering.CELL_DEGREES:
            grid_rows = np.minimum(latitudes, 90 - degrees) // degrees
            grid_cols = longitudes // degrees
            neighbourhoods.append(
                (abs(grid_rows - grid_rows[i]) <= 1)
                & ((grid_cols - grid_cols[i] + 1) % (360 / degrees) <= 2)
            )
        expected = [
            np.bincount(
                size_classes[
                    in_neighbourhood & (times < times[i] - days * DAY_MS)
                ].astype(int),
                minlength=6,
            )
            for in_neighbourhood in [*neighbourhoods, True]
            for days in triggering.delay_bin_edges(period)[:-1]
        ]
        assert list(parent_counts) == np.concatenate(expected).tolist()


def test_triggering_model_recovers_synthetic_aftershocks_regardless_of_grid_alignment(
    spark, tmp_path_factory
):
    rng = np.random.default_rng(1)
    background = [
        (rng.uniform(0, DAYS), *rng.uniform(10, 16, 2), 5.5 if n < 60 else 2.0)
        for n in range(1500)
    ]
    aftershocks = [
        (
            day + rng.exponential(1),
            longitude + rng.normal(0, 0.01),
            latitude + rng.normal(0, 0.01),
            2.0,
        )
        for day, longitude, latitude, _ in background[:60]
        for _ in range(10)
    ]
    # A large earthquake in 1906, and two events 200 m and ten minutes apart on opposite sides of a tile boundary.
    edge_cases = [
        (-41_500, 13, 13, 7.9),
        (700, 11.999, 11.5, 5.5),
        (700.007, 12.001, 11.5, 2.0),
    ]

    def score_catalog(offset_degrees: float):
        events = enumerate(background + aftershocks + edge_cases)
        rows = [
            _make_earthquake(
                n, day, longitude + offset_degrees, latitude + offset_degrees, mag
            )
            for n, (day, longitude, latitude, mag) in events
        ]
        data_dir = write_data_dir(
            tmp_path_factory.mktemp("catalog"), stored_earthquakes=rows
        )
        return (
            queries.triggering_model_fit(spark, data_dir, AS_OF)
            .toPandas()
            .sort_values("id", ignore_index=True)
        )

    scored = score_catalog(0)
    assert len(scored) == 2103 and scored.triggered_probability.iloc[-1] > 0.95
    assert (
        scored.triggered_probability - score_catalog(0.03).triggered_probability
    ).abs().mean() < 0.02

    was_triggered = scored.id.between("e01500", "e02099")
    assert scored.triggered_probability[was_triggered].mean() > 0.9
    assert scored.triggered_probability[~was_triggered].mean() < 0.1
    mainshock_productivity, small_event_productivity = (
        scored.expected_offspring[scored.magnitude == mag].mean() for mag in (5.5, 2.0)
    )
    assert 6 < mainshock_productivity < 11 and small_event_productivity < 0.2
    area_km2 = 3 * triggering.cell_area_km2(np.array([11.0, 13.0, 15.0]), 2).sum()
    assert scored.background_rate.mean() == pytest.approx(
        1500 / 4 / area_km2 * 10_000, rel=0.12
    )


def test_constant_rate_point_source_is_classified_as_background(spark):
    rng = np.random.default_rng(1)
    positions = [(11.01, 11.01)] * 800 + list(rng.uniform(10, 16, (800, 2)))
    rows = [
        _make_earthquake(n, rng.uniform(0, DAYS), *position, 2.0)
        for n, position in enumerate(positions)
    ]
    scored = triggering.fit_and_score(frame(spark, rows), AS_OF).toPandas()
    assert scored.triggered_probability[scored.latitude == 11.01].mean() < 0.1


def test_source_model_recovers_known_rate_and_b_value(spark):
    rng, count = np.random.default_rng(1), 4000
    mags = np.round(2.95 + rng.exponential(1 / (1.2 * math.log(10)), count), 1)
    rows = [
        _make_earthquake(n, rng.uniform(0, DAYS), *rng.uniform(0, 10, 2), mag)
        for n, mag in enumerate(mags)
    ]
    misdated = _make_earthquake(count, -20_000, 5, 5, 3.0)
    blast = {**_make_earthquake(count + 1, 9, 5, 5, 9.0), "type": "explosion"}
    model = hazard.fit_sources(frame(spark, [*rows, misdated, blast]), AS_OF)
    assert model.b_value == pytest.approx(1.2, abs=0.12)
    assert model.sources.toPandas().annual_rate.sum() == pytest.approx(
        count / 4 * 10 ** (-1.2 * 1.05), rel=0.15
    )


def test_hazard_curves_match_brute_force_sum_over_sources(spark, medium_data):
    sites = datasets.building_sites(spark, medium_data)
    sites = sites.union(
        frame(
            spark,
            [{"site_id": -1, "latitude": 90.0, "longitude": 180.0}],
            schemas.SITES,
        )
    )
    model = hazard.fit_sources(
        datasets.stored_earthquakes(spark, medium_data), date(2024, 2, 1)
    )
    curves = hazard.hazard_curves(
        sites, model, datasets.site_designs(spark, medium_data), (5, 8)
    ).toPandas()
    sources = model.sources.toPandas()
    sites = sites.toPandas().set_index("site_id")
    latitudes = np.degrees(np.arcsin(sources.z / EARTH_RADIUS_KM))
    longitudes = np.degrees(np.arctan2(sources.y, sources.x))

    assert (
        len(curves)
        == 2 * ((sites.latitude.abs() <= 90) & (sites.longitude.abs() <= 180)).sum()
    )
    underestimate_tolerance = 1e-5 * sources.annual_rate.sum()
    assert curves.annual_rate.max() > 100 * underestimate_tolerance
    for point in curves[::3].itertuples():
        distances = haversine_km(
            sites.latitude[point.site_id],
            sites.longitude[point.site_id],
            latitudes,
            longitudes,
        )
        reference_soil_intensity = point.intensity - soil_intensity_increment(
            point.soil_class
        )
        expected_rate = sum(
            source_group.annual_rate
            @ hazard.source_exceedance_probability(
                model, tenths, reference_soil_intensity, source_group.km.to_numpy()
            )
            for tenths, source_group in sources.assign(
                km=np.hypot(distances, sources.depth)
            ).groupby("tenths")
        )
        assert (
            0.96 * expected_rate - underestimate_tolerance
            <= point.annual_rate
            <= 1.04 * expected_rate + 1e-12
        )
        assert point.exceedance_probability == pytest.approx(
            1 - math.exp(-point.design_life_years * point.annual_rate)
        )


def test_hazard_depends_on_soil_class_and_design_life(spark, tmp_path):
    design_inputs = [
        ("A", 50),
        (" b ", 50),
        ("C", 50),
        ("d", 50),
        ("E", 50),
        ("C", 100),
        ("clay", 0),
        ("", -5),
        (None, None),
    ]
    designs = [
        {"site_id": n, "soil_class": soil_class, "design_life_years": design_life}
        for n, (soil_class, design_life) in enumerate(design_inputs)
    ]
    data_dir = write_data_dir(
        tmp_path,
        stored_earthquakes=[
            _make_earthquake(n, 100 * n, 10 * n, 0, 5.0) for n in range(10)
        ],
        building_sites=[
            {"site_id": n, "longitude": 10.0, "latitude": 0.3} for n in range(10)
        ],
        site_designs=[
            *designs,
            {"site_id": 99, "soil_class": "E", "design_life_years": 1},
        ],
    )
    curves = (
        site_hazard_curves(spark, data_dir, AS_OF)
        .where("intensity = 7")
        .orderBy("site_id")
        .toPandas()
    )
    assert "".join(curves.soil_class) == "ABCDECCCCC"
    assert curves.design_life_years.tolist() == [50] * 5 + [100] + [50] * 4
    probabilities = curves.exceedance_probability
    assert 0.01 < probabilities[2] < 0.5 and (np.diff(probabilities[:5]) > 0).all()
    assert probabilities[5] == pytest.approx(1 - (1 - probabilities[2]) ** 2)
    assert probabilities[6:].tolist() == pytest.approx([probabilities[2]] * 4)


def test_sites_without_designs_use_default_soil_class_and_design_life(spark, tmp_path):
    sites_df = frame(spark, [{"site_id": 1}], schemas.SITES)
    enriched_df = with_designs(sites_df, datasets.site_designs(spark, str(tmp_path)))
    assert (
        collect_sorted_rows(enriched_df, "soil_class", "design_life_years")
        == [("C", 50)]
        and soil_intensity_increment("C") == 0
    )


def _compute_annual_rates(
    spark, base_dir, earthquakes: list[dict], positions: list[tuple]
):
    sites = [
        {"site_id": n, "longitude": longitude, "latitude": latitude}
        for n, (longitude, latitude) in enumerate(positions)
    ]
    data_dir = write_data_dir(
        base_dir, stored_earthquakes=earthquakes, building_sites=sites
    )
    curves_df = site_hazard_curves(spark, data_dir, AS_OF)
    return curves_df.toPandas().pivot(
        index="site_id", columns="intensity", values="annual_rate"
    )


def test_isolated_large_earthquake_recurs_about_once_per_catalog_and_affects_distant_sites(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    small_events = [
        _make_earthquake(
            n, rng.uniform(0, DAYS), *rng.uniform(0, 10, 2), 2 + n % 7 / 10
        )
        for n in range(300)
    ]
    large_events = [
        _make_earthquake(300, 500, 100, 40, 7.5),
        _make_earthquake(301, -41_500, -100, -40, 9.0),
    ]
    exceedances_per_catalog = (
        _compute_annual_rates(
            spark,
            tmp_path,
            small_events + large_events,
            [(100.0, 40.2), (-100.0, -44.0)],
        )
        * DAYS
        / 365.25
    )
    assert (
        0.2 < exceedances_per_catalog[7][0] < 1.5
        and 0.2 < exceedances_per_catalog[5][1] < 1.5
    )


def test_hazard_rates_predict_exceedances_in_holdout_period(spark, tmp_path):
    rng, count = np.random.default_rng(2), 12_000
    mags = np.round(2.95 + rng.exponential(1 / math.log(10), count), 1)
    days, (longitudes, latitudes) = rng.uniform(0, 3 * DAYS, count), rng.uniform(
        0, 10, (2, count)
    )
    positions = [
        (float(longitude), float(latitude))
        for longitude in range(1, 10)
        for latitude in range(1, 10)
    ]
    rows = [
        _make_earthquake(n, *event)
        for n, event in enumerate(zip(days, longitudes, latitudes, mags))
    ]
    predicted_exceedances = (
        _compute_annual_rates(spark, tmp_path, rows, positions)[5].sum()
        * 2
        * DAYS
        / 365.25
    )

    holdout_exceedances = 0.0
    for mag in np.unique(mags[mags >= 4]):
        holdout_mask = (mags == mag) & (days >= DAYS)
        distances_km = np.hypot(
            [
                haversine_km(
                    latitude,
                    longitude,
                    latitudes[holdout_mask],
                    longitudes[holdout_mask],
                )
                for longitude, latitude in positions
            ],
            10,
        )
        holdout_exceedances += hazard.exceedance_probability(
            5, distances_km.ravel(), np.array([mag])
        ).sum()
    assert predicted_exceedances == pytest.approx(holdout_exceedances, rel=0.4)


def test_exceedance_probability_decreases_with_intensity_and_distance():
    distances = np.array([5.0, 50.0, 300.0])
    magnitude = np.array([6.0])
    probabilities = np.vstack(
        [
            hazard.exceedance_probability(intensity, distances, magnitude)
            for intensity in (5, 7, 9)
        ]
    )
    assert (
        (np.diff(probabilities, axis=0) < 0).all()
        and (np.diff(probabilities, axis=1) < 0).all()
        and probabilities.max() < 1
    )
