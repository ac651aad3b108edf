"""Serialize, parse and validate coordinates, which are an array in the feed and a JSON string in the raw table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismicspark.functions.columns import evaluate_once
from seismicspark.functions.text import parse_strict_json_sql

GEOJSON_ORDER = ["longitude", "latitude", "depth"]
EPICENTRE_COLUMNS = ["latitude", "longitude"]
LOCATION_COLUMNS = [*EPICENTRE_COLUMNS, "depth"]

# Approximate maximum depth at which earthquakes occur.
MAX_DEPTH_KM = 700

_ELEMENT_PATTERN = (
    r" *+(?:-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|null)"
)
_NUMERIC_ARRAY_PATTERN = (
    rf"\A\[(?:{_ELEMENT_PATTERN}(?:,{_ELEMENT_PATTERN}){{0,3}}+)?+\]\z"
)


def serialize_coordinates(coordinates: Column) -> Column:
    """Serialize a coordinate array to JSON losslessly. A null array becomes "[]"."""
    return F.coalesce(F.to_json(coordinates), F.lit("[]"))


def _position_sql(array_col: str) -> list[str]:
    # Adding zero normalizes -0.0 to 0.0.
    return [
        f"try_cast(get({array_col}, {index}) AS DOUBLE) + 0D AS {name}"
        for index, name in enumerate(GEOJSON_ORDER)
    ]


def position_columns() -> list[Column]:
    """Extract `longitude`, `latitude` and `depth` from a GeoJSON feature's geometry. Missing values are null."""
    return list(map(F.expr, _position_sql("geometry.coordinates")))


def with_position(df: DataFrame) -> DataFrame:
    """Add `longitude`, `latitude` and `depth` by parsing the `coordinates` JSON string once per row.

    Missing or non-numeric elements become null. If the string is not a JSON array, all three columns are null.
    """
    # Fast path: nearly every value is a flat numeric array, and splitting it is twice as fast as JSON parsing.
    # Other values are parsed and their elements re-serialized, so strings keep their quotes and cast to null.
    parsed_sql = ", ".join(
        f"to_json(try_variant_get({parse_strict_json_sql('coordinates')}, '$[{index}]'))"
        for index in range(3)
    )
    elements_sql = f"if(coordinates RLIKE r'{_NUMERIC_ARRAY_PATTERN}', split(btrim(coordinates, '[]'), ','), array({parsed_sql}))"
    inline_sql = f"inline(array(struct({', '.join(_position_sql('_elements'))})))"
    return df.withColumn("_elements", evaluate_once(F.expr(elements_sql))).selectExpr(
        "* EXCEPT (_elements)", inline_sql
    )


def has_valid_epicentre() -> Column:
    """Check that `latitude` and `longitude` are within their valid ranges. Depth is not checked."""
    return F.expr("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


def filter_located_events(events: DataFrame) -> DataFrame:
    """Add position columns to raw events and keep those with a valid epicentre."""
    return with_position(events).filter(has_valid_epicentre())


def grid_cell_columns(cell_degrees: float) -> list[Column]:
    """Return the grid indices `cell_y` and `cell_x`. Latitude 90 is clamped to the last row; longitude 180 wraps to -180."""
    max_cell_y = round(90 / cell_degrees) - 1
    return [
        F.expr(
            f"int(least(floor(latitude / {cell_degrees}D), {max_cell_y})) AS cell_y"
        ),
        F.expr(
            f"int(floor(if(longitude = 180, -180, longitude) / {cell_degrees}D)) AS cell_x"
        ),
    ]
