"""Tests for the streaming jobs with out-of-order, duplicate and interrupted batches."""

from __future__ import annotations

import os
import random
import time
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from seismicspark import catalog, schemas
from seismicspark.functions.times import HOUR_MS
from seismicspark.session import CHECKPOINT_DIR
from seismicspark.sources.tables import StoredTable
from seismicspark.streaming import queries
from seismicspark.streaming.activity import RegionWindows, SwarmSessions
from seismicspark.streaming.alerts import MagnitudeNotices, OverdueReviews
from seismicspark.streaming.monitor import QualityMonitor
from tests.support import (
    make_arrow_table,
    make_delivery,
    get_executed_plan,
    frame,
    collect_sorted_rows,
    stopped_before_writing,
)


def write_landing_file(base_dir: Path, *deliveries: dict) -> str:
    """Write one Parquet file to the landing directory under `base_dir` and return the landing directory path.

    Each file's mtime is a year earlier than the previous one's, simulating a late-arriving archive with preserved mtimes.
    """
    landing_dir = base_dir / "landing"
    landing_dir.mkdir(exist_ok=True)
    file_index = len(list(landing_dir.iterdir()))
    pq.write_table(
        make_arrow_table(deliveries, schemas.DELIVERIES),
        landing_dir / f"{file_index}.parquet",
    )
    os.utime(
        landing_dir / f"{file_index}.parquet",
        (time.time() - file_index * 365 * 86_400,) * 2,
    )
    return str(landing_dir)


def test_stream_recovers_from_failure_between_writes(spark, tmp_path):
    job = RegionWindows(spark, str(tmp_path), steps_per_window=1)
    job.catch_up(
        write_landing_file(
            tmp_path,
            make_delivery(1, "a", mag=5.0, place="Left"),
            make_delivery(2, "b", mag=2.0, place="Left"),
        )
    )
    assert collect_sorted_rows(
        job.result(), "region", "event_count", "max_magnitude"
    ) == [("Left", 2, 5.0)]

    landing_dir = write_landing_file(
        tmp_path, make_delivery(3, "a", mag=4.0, place="Joined")
    )
    with stopped_before_writing("events"), pytest.raises(StreamingQueryException):
        job.catch_up(landing_dir)
    job.catch_up(landing_dir)
    assert collect_sorted_rows(
        job.result(), "region", "event_count", "max_magnitude"
    ) == [("Joined", 1, 4.0), ("Left", 1, 2.0)]


def test_stream_cleans_up_intermediate_results(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    initial_paths = set(checkpoint_dir.iterdir())
    job = MagnitudeNotices(spark, str(tmp_path))
    job.catch_up(
        write_landing_file(
            tmp_path,
            *[
                make_delivery(index, "a", mag=mag)
                for index, mag in enumerate([2.0, 2.2, 2.3, 2.1])
            ],
        )
    )
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert collect_sorted_rows(
        job.result(), "notice", "magnitude", "previous_magnitude"
    ) == [(1, 2.0, None), (2, 2.3, 2.0)]


def test_quality_monitor_deduplicates_deliveries_across_failure(spark, tmp_path):
    job = QualityMonitor(spark, str(tmp_path))
    invalid_delivery = make_delivery(1, "a", mag=11.0)
    job.catch_up(write_landing_file(tmp_path, invalid_delivery, invalid_delivery))
    landing_dir = write_landing_file(tmp_path, invalid_delivery, make_delivery(2, None))
    with stopped_before_writing("counts"), pytest.raises(StreamingQueryException):
        job.catch_up(landing_dir)
    job.catch_up(landing_dir)
    assert collect_sorted_rows(
        job.result(), "net", "deliveries", "invalid", "bad_magnitude"
    ) == [(None, 2, 1, 1)]


@pytest.mark.usefixtures("as_if_huge")
def test_late_event_merges_two_sessions(spark, tmp_path):
    job = SwarmSessions(spark, str(tmp_path))
    job.catch_up(
        write_landing_file(
            tmp_path,
            *[
                make_delivery(hour, f"e{hour}", time=hour * HOUR_MS)
                for hour in (0, 1, 2, 8, 9, 10)
            ],
        )
    )
    assert collect_sorted_rows(job.result(), "event_count") == [(3,), (3,)]
    job.catch_up(
        write_landing_file(tmp_path, make_delivery(999, "late", time=5 * HOUR_MS))
    )
    assert collect_sorted_rows(job.result(), "event_count") == [(7,)]


def test_batch_does_not_broadcast_session_slots(spark, tmp_path, monkeypatch):
    job = SwarmSessions(spark, str(tmp_path))
    plans = {}
    original_merge = StoredTable.merge

    def make_deliveries(*hours: int):
        return frame(
            spark,
            [make_delivery(hour, f"e{hour}", time=hour * HOUR_MS) for hour in hours],
            schemas.DELIVERIES,
        )

    def record_plan(table: StoredTable, df, cleared=None) -> int:
        plans[table.path] = get_executed_plan(df)
        return original_merge(table, df, cleared)

    job.apply(make_deliveries(0, 1, 13))
    monkeypatch.setattr(StoredTable, "merge", record_plan)
    job.apply(make_deliveries(2, 7))
    assert "BroadcastHashJoin [cell_y" not in plans[job.slots.path]
    assert collect_sorted_rows(job.slots.read(), "slot", "events") == [
        (0, 3),
        (1, 1),
        (2, 1),
    ]
    assert collect_sorted_rows(job.result(), "event_count") == [(4,)]


def test_event_becomes_overdue_when_arrival_time_passes_deadline(spark, tmp_path):
    job = OverdueReviews(spark, str(tmp_path))
    unreviewed_deliveries = [
        make_delivery(index, event_id, hours=0, status="automatic")
        for index, event_id in enumerate(["late", "in time"])
    ]
    job.catch_up(
        write_landing_file(
            tmp_path,
            *unreviewed_deliveries,
            make_delivery(24, "in time", status="reviewed"),
        )
    )
    assert job.result().isEmpty()
    for delivery in (
        make_delivery(25, "other"),
        make_delivery(26, "late", status="reviewed"),
    ):
        job.catch_up(write_landing_file(tmp_path, delivery))
        assert collect_sorted_rows(job.result(), "id") == [("late",)]
