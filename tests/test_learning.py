"""Tests for ML model accuracy on held-out data and for data leakage."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import functions as F
from seismicspark.functions.times import DAY_MS, epoch_ms
from seismicspark.learning import event_models, forecast, queries, zones
from seismicspark.sources import datasets
from tests.support import query_to_pandas, make_event, frame, collect_sorted_rows

CUTOFF = date(2023, 8, 1)


def _to_pandas_by_id(df):
    return df.toPandas().set_index("id").sort_index()


def test_blast_classifier_is_accurate_without_label_leakage(spark, medium_data):
    scored = _to_pandas_by_id(queries.classify_event_type(spark, medium_data))
    expected = query_to_pandas(
        "SELECT id FROM stored_events WHERE is_on_globe AND mag + depth IS NOT NULL AND event_date >= '2023-08-01'",
        medium_data,
    )
    assert (
        list(scored.index) == sorted(expected.id)
        and scored.blast_probability.between(0, 1).all()
    )
    blast_scores, non_blast_scores = (
        scored.blast_probability[scored.is_blast == label].to_numpy()
        for label in (True, False)
    )
    assert (blast_scores[:, None] > non_blast_scores).mean() > 0.95

    events_df = datasets.stored_earthquakes(spark, medium_data)
    relabelled_df = events_df.withColumn(
        "type", F.expr(f"if(time < {epoch_ms(CUTOFF)}, type, 'explosion')")
    )
    rescored = _to_pandas_by_id(
        event_models.predict_blast_probabilities(relabelled_df, CUTOFF)
    )
    assert np.allclose(rescored.blast_probability, scored.blast_probability)


def test_intensity_model_beats_mean_baseline_without_label_leakage(spark, medium_data):
    estimates = _to_pandas_by_id(queries.predict_shaking_intensity(spark, medium_data))
    train, test = (estimates[estimates.split == split] for split in ("train", "test"))
    assert estimates.predicted_mmi.between(1, 10).all()
    assert np.linalg.norm(test.predicted_mmi - test.mmi) < 0.6 * np.linalg.norm(
        train.mmi.mean() - test.mmi
    )

    events_df = datasets.stored_earthquakes(spark, medium_data)
    relabelled_df = events_df.withColumn(
        "mmi", F.expr(f"if(time < {epoch_ms(CUTOFF)}, mmi, 9)")
    )
    assert np.allclose(
        _to_pandas_by_id(
            event_models.estimate_shaking_intensity(relabelled_df, CUTOFF)
        ).predicted_mmi,
        estimates.predicted_mmi,
    )


def test_models_fall_back_on_insufficient_training_data(spark):
    recent_event = make_event("recent", type="earthquake")
    assert collect_sorted_rows(
        event_models.predict_blast_probabilities(frame(spark, [recent_event]), CUTOFF)
    ) == [("recent", False, 0.5)]
    single_example_df = frame(
        spark, [recent_event, make_event("old", type="earthquake", time=0, mmi=3.0)]
    )
    assert collect_sorted_rows(
        event_models.predict_blast_probabilities(single_example_df, CUTOFF),
        "blast_probability",
    ) == [(0.0,)]
    assert collect_sorted_rows(
        event_models.estimate_shaking_intensity(single_example_df, CUTOFF),
        "predicted_mmi",
    ) == [(3.0,), (3.0,)]


def test_kmeans_zones_converge_with_low_inertia(spark, medium_data):
    points = query_to_pandas(
        """SELECT cos(radians(latitude)) * cos(radians(longitude)), cos(radians(latitude)) * sin(radians(longitude)),
                  sin(radians(latitude))
           FROM stored_events WHERE is_on_globe ORDER BY id""",
        medium_data,
    ).to_numpy()
    assignments = _to_pandas_by_id(queries.seismic_zone_centres(spark, medium_data))
    assigned_centroids = assignments[["centre_x", "centre_y", "centre_z"]].to_numpy()
    distances = np.linalg.norm(points - assigned_centroids, axis=1)
    assert assignments.zone.between(0, 19).all()
    assert (
        distances
        <= np.linalg.norm(
            points[:, None] - np.unique(assigned_centroids, axis=0), axis=2
        ).min(axis=1)
        + 1e-9
    ).all()
    for members in assignments.groupby("zone").indices.values():
        assert (
            np.linalg.norm(
                points[members].mean(axis=0) - assigned_centroids[members], axis=1
            ).max()
            < 0.01
        )
    assert (distances**2).sum() < 0.08 * ((points - points.mean(axis=0)) ** 2).sum()


def test_positions_become_centroids_when_fewer_than_zones(spark):
    events_df = frame(
        spark,
        [
            make_event("a", (0, 0)),
            make_event("b", (0, 0)),
            make_event("c", (10, 90)),
            make_event("off", (0, 91)),
        ],
    )
    centroids = collect_sorted_rows(
        zones.cluster_epicentres(events_df), "id", "centre_x", "centre_z"
    )
    assert centroids == [("a", 1.0, 0.0), ("b", 1.0, 0.0), ("c", 0.0, 1.0)]


def test_forecast_beats_naive_baseline_without_lookahead(spark, large_data):
    keys = ["region", "week_start"]
    cutoff = date(2023, 11, 6)
    forecasts = (
        queries.forecast_region_counts(spark, large_data)
        .toPandas()
        .set_index(keys)
        .sort_index()
    )
    event_weeks = query_to_pandas(
        "SELECT region, date_trunc('week', event_date)::DATE AS week_start FROM stored_events",
        large_data,
    )
    event_weeks = event_weeks.dropna()
    assert (
        len(forecasts)
        == 12 * event_weeks[event_weeks.week_start < cutoff].region.nunique()
    )
    assert (
        forecasts.actual_count
        == event_weeks.value_counts().reindex(forecasts.index, fill_value=0)
    ).all()
    forecast_error, baseline_error = (
        abs(forecasts[f"{prefix}_count"] - forecasts.actual_count).sum()
        for prefix in ("forecast", "previous")
    )
    assert (forecasts.forecast_count >= 0).all() and forecast_error < baseline_error

    truncated_df = datasets.stored_earthquakes(spark, large_data).where(
        F.col("time") < epoch_ms(cutoff) + 7 * DAY_MS
    )
    truncated_forecasts = (
        forecast.forecast_weekly_counts(truncated_df, cutoff, weeks=2)
        .toPandas()
        .set_index(keys)
    )
    assert (
        truncated_forecasts.forecast_count
        == forecasts.forecast_count[truncated_forecasts.index]
    ).all()


def test_forecast_covers_exactly_the_regions_seen_before_cutoff(spark):
    cutoff = date(2023, 11, 6)
    steady_events = [
        make_event("e", place="A, Steady", time=epoch_ms(cutoff) + day * DAY_MS)
        for day in range(-600, 14)
    ]
    edge_cases = [
        make_event("e", place="Dormant", time=-5),
        make_event("e", place="New", time=epoch_ms(cutoff)),
        make_event("e", time=0),
    ]
    forecasts_df = forecast.forecast_weekly_counts(
        frame(
            spark, [*steady_events, *edge_cases, make_event("e", place="X", time=None)]
        ),
        cutoff,
        2,
    )
    expected = [("Dormant", 0, 0, 0.0)] * 2 + [("Steady", 7, 7, 7.0)] * 2
    assert (
        collect_sorted_rows(
            forecasts_df, "region", "actual_count", "previous_count", "forecast_count"
        )
        == expected
    )


def test_forecast_is_tuned_on_full_history(spark):
    # A gradual increase ten years earlier is the only evidence that deviations from the baseline persist.
    cutoff = date(2023, 11, 6)
    week_offsets = [week - 520 for week in range(40) for _ in range(week)] + [-1] * 10
    events_df = frame(
        spark,
        [
            make_event("e", place="X", time=epoch_ms(cutoff) + week * 7 * DAY_MS)
            for week in week_offsets
        ],
    )
    assert collect_sorted_rows(
        forecast.forecast_weekly_counts(events_df, cutoff, 1), "forecast_count"
    ) == [(7.0,)]
