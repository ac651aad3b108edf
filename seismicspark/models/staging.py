"""The staging model, from which all marts are built."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seismicspark import schemas
from seismicspark.functions.coordinates import with_position
from seismicspark.functions.times import utc_time
from seismicspark.sources.tables import conform_to_schema


def stage_events(raw: DataFrame) -> DataFrame:
    """Convert epoch values to timestamps and parse coordinate strings into numbers, keeping every raw row."""
    typed = with_position(raw).withColumns(
        {"event_time": utc_time("time"), "updated_time": utc_time("updated")}
    )
    return conform_to_schema(typed, schemas.STAGED_EVENTS)
