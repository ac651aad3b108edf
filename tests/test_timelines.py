"""Tests for counting candidate parent events when timelines are split into many blocks."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from seismicspark.functions.times import DAY_MS
from seismicspark.seismology import timelines, triggering
from seismicspark.seismology.selections import observed_earthquakes
from seismicspark.session import setting
from tests.support import (
    NEW_YEAR_EPOCH_MS,
    make_event,
    get_executed_plan,
    frame,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def observed(spark):
    rng = np.random.default_rng(1)
    positions = zip(
        (rng.normal(0, 0.2, 500) + 360) % 360 - 180, rng.normal(0, 0.2, 500)
    )
    times = NEW_YEAR_EPOCH_MS - rng.integers(0, 1_500, 500) * DAY_MS // 10
    mags = rng.uniform(2, 8, 500)
    rows = [
        make_event(f"e{n}", position, time=times[n], mag=mags[n], type="earthquake")
        for n, position in enumerate(positions)
    ]
    return observed_earthquakes(frame(spark, rows), date(2024, 1, 2))


def test_splitting_timelines_preserves_parent_counts(observed, monkeypatch):
    baseline_df = triggering.count_parents(*observed)
    monkeypatch.setattr(timelines, "MARKS_PER_BLOCK", 200)
    split_df = triggering.count_parents(*observed)
    assert (
        split_df.select("block").distinct().count()
        > 5 * baseline_df.select("block").distinct().count()
    )
    assert collect_sorted_rows(split_df, "id", "earlier") == collect_sorted_rows(
        baseline_df, "id", "earlier"
    )


@pytest.mark.usefixtures("as_if_huge")
def test_fit_iteration_does_not_shuffle_parent_counts(spark, observed):
    parent_counts_df = triggering.count_parents(*observed)
    model = triggering.fit(parent_counts_df, observed[1], tolerance=np.inf)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan_above_scan, _, scan_plan = get_executed_plan(
            model.with_background(parent_counts_df)
        ).partition("FileScan")
    assert "Exchange" not in plan_above_scan and "packed" in scan_plan.splitlines()[0]
