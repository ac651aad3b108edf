"""Builders for small inputs, and the comparison with DuckDB. All events in the tests are made up."""

from __future__ import annotations

import json
import math
import threading
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seismicspark import catalog, schemas
from seismicspark.functions.times import epoch_ms
from seismicspark.operators import graph, linkage, proximity, skew
from seismicspark.session import setting
from seismicspark.sources import feed, tables
from seismicspark.sources.tables import StoredTable

TABLE_SCHEMAS = {
    "feed_responses": schemas.RESPONSES,
    "feed_features": schemas.DELIVERIES,
    "stored_earthquakes": schemas.RAW_EVENTS,
    "raw_earthquakes": schemas.RAW_EVENTS,
    "building_sites": schemas.SITES,
    "site_designs": schemas.SITE_DESIGNS,
}

NEW_YEAR = datetime(2024, 1, 1)
NEW_YEAR_EPOCH_MS = epoch_ms(NEW_YEAR)


def make_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    """Columns that a row does not mention are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def frame(
    spark: SparkSession, rows: Iterable[dict], schema: str = schemas.RAW_EVENTS
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_data_dir(folder: Path, **rows: Iterable[dict]) -> str:
    """A data folder with the given tables; the others are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_event(
    event_id: str | None, position: Iterable | None = (10.0, 20.0, 5.0), **properties
) -> dict:
    """A raw row; `position` is longitude, latitude and depth."""
    coordinates = None if position is None else json.dumps(list(position))
    return {
        "id": event_id,
        "mag": 2.0,
        "time": NEW_YEAR_EPOCH_MS,
        "coordinates": coordinates,
        **properties,
    }


def feature(
    event_id: str | None, position: Iterable = (10.0, 20.0, 5.0), **properties
) -> dict:
    return {
        "id": event_id,
        "properties": {"mag": 2.0, "time": NEW_YEAR_EPOCH_MS, **properties},
        "geometry": {"coordinates": list(position)},
    }


def make_delivery(
    number: int,
    event_id: str | None,
    *position,
    hours: float | None = None,
    **properties,
) -> dict:
    """Delivery `number`, received that many hours into the year unless `hours` says otherwise."""
    received_at = NEW_YEAR + timedelta(hours=number if hours is None else hours)
    return {
        "delivery_id": number,
        "received_at": received_at,
        **feature(event_id, *position, **properties),
    }


def response(
    number: int, content: list | str | None, status: int | None = 200, url: str = "feed"
) -> dict:
    """Poll `number`, made that many hours into the year; `content` is its features or its whole body."""
    return {
        "response_id": number,
        "fetched_at": NEW_YEAR + timedelta(hours=number),
        "request_url": url,
        "http_status": status,
        "body": (
            json.dumps({"features": content}) if isinstance(content, list) else content
        ),
    }


@contextmanager
def tiny_size_limits(spark: SparkSession) -> Iterator[None]:
    """Shrink every size limit, so that a few hundred rows take the paths meant for billions."""
    with (
        mock.patch.multiple(skew, ROWS_PER_PART=5, BROADCAST_ROWS=20),
        mock.patch.multiple(graph, EDGES_PER_TASK=40),
        mock.patch.multiple(
            proximity, LEAF_ROWS=12, PAIRS_PER_CORE=0, ROWS_PER_PART=25
        ),
        mock.patch.multiple(feed, SHUFFLED_WHOLE_BYTES=0),
        mock.patch.multiple(tables, BROADCAST_PATCH_BYTES=0, PRUNED_FROM_BYTES=0),
        mock.patch.multiple(linkage, DIRECT_COMPARISONS=4),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


@contextmanager
def losing_shuffle_output(spark: SparkSession, times: int = 20) -> Iterator[None]:
    """Make Spark forget all shuffle output again and again, as it must when it loses the executor that holds it."""
    environment = spark._jsc.sc().env()
    finished = threading.Event()

    def lose() -> None:
        for _ in range(times):
            if not finished.wait(0.7):
                environment.mapOutputTracker().removeOutputsOnExecutor(
                    environment.executorId()
                )

    with ThreadPoolExecutor(1) as pool:
        losses = pool.submit(lose)
        try:
            yield
        finally:
            finished.set()
    losses.result()


class SimulatedJobFailure(Exception):
    """Stands in for a job being killed."""


@contextmanager
def stopped_before_writing(table_name: str) -> Iterator[None]:
    write = StoredTable._write

    def write_unless_stopped(table: StoredTable, *arguments) -> int:
        if Path(table.path).name == table_name:
            raise SimulatedJobFailure(table_name)
        return write(table, *arguments)

    with mock.patch.object(StoredTable, "_write", write_unless_stopped):
        yield


def collect_sorted_rows(rows: DataFrame, *columns: str) -> list[tuple]:
    """The rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, (rows.select(*columns) if columns else rows).collect()),
        key=_sort_key,
    )


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def haversine_km(latitude_a, longitude_a, latitude_b, longitude_b) -> np.ndarray:
    north_a = np.radians(latitude_a)
    north_b = np.radians(latitude_b)
    east = np.radians(longitude_a - longitude_b)
    inner = (
        np.sin((north_a - north_b) / 2) ** 2
        + np.cos(north_a) * np.cos(north_b) * np.sin(east / 2) ** 2
    )
    return 2 * 6371.0088 * np.arcsin(np.sqrt(np.minimum(inner, 1)))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as database:
        for table in TABLE_SCHEMAS:
            database.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return database.sql(sql).to_arrow_table()


def query_to_pandas(sql: str, data_dir: str):
    """A pandas frame from a DuckDB query that may use the shared derived tables."""
    return run_sql(catalog.with_shared_tables(sql), data_dir).to_pandas()


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
    return actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Equal columns, types and rows, in any order of rows. Doubles may differ in their last digits."""
    columns = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert columns[0] == columns[1], columns
    ours, theirs = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    )
    for row, wanted in zip(ours, theirs):
        assert row == wanted or all(
            map(_values_match, row, wanted)
        ), f"{row} != {wanted}"
    assert len(ours) == len(theirs), f"{len(ours)} rows instead of {len(theirs)}"
