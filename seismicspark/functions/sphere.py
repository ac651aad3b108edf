"""Great-circle geometry using 3D Cartesian coordinates.

Positions are stored as Earth-centred (x, y, z) coordinates in kilometres. Chord length, the Euclidean distance
between two points, increases monotonically with great-circle distance, so distance filters need no trigonometry,
and the poles and the antimeridian need no special cases.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088

# Distances within this tolerance may tie after rounding to whole metres.
TIE_TOLERANCE_KM = 0.002

# Column names for the two sides of a spatial join. The probe is the query point of a neighbour search.
POINT_COLUMNS = ("x", "y", "z")
PROBE_COLUMNS = ("probe_x", "probe_y", "probe_z")


def point_columns(
    output_cols: Sequence[str] = POINT_COLUMNS,
    latitude: str = "latitude",
    longitude: str = "longitude",
) -> list[Column]:
    """Convert latitude and longitude to Cartesian columns, normalizing equivalent points at the poles and antimeridian."""
    lon_radians = f"radians(if({longitude} = 180, -180, {longitude}))"
    cos_lat = f"if(abs({latitude}) = 90, 0, cos(radians({latitude})))"
    unit_vector = [
        f"{cos_lat} * cos({lon_radians})",
        f"{cos_lat} * sin({lon_radians})",
        f"sin(radians({latitude}))",
    ]
    return [
        F.expr(f"{EARTH_RADIUS_KM}D * {component} + 0D AS {name}")
        for component, name in zip(unit_vector, output_cols)
    ]


def add_probe_prefix(points: DataFrame) -> DataFrame:
    """Prefix every column with "probe_" to avoid ambiguous names in a self-join."""
    return points.toDF(*[f"probe_{name}" for name in points.columns])


def chord_km(distance_km: float | Column) -> float | Column:
    """Convert a great-circle distance to its chord length."""
    half_angle = distance_km / (2 * EARTH_RADIUS_KM)
    if isinstance(half_angle, Column):
        return 2 * EARTH_RADIUS_KM * F.sin(F.least(half_angle, F.lit(math.pi / 2)))
    return 2 * EARTH_RADIUS_KM * math.sin(min(half_angle, math.pi / 2))


def length(components: Iterable[str]) -> Column:
    """Return the Euclidean norm of a vector whose components are SQL expressions."""
    return F.expr(
        f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"
    )


def chord_between(
    left_cols: Sequence[str] = PROBE_COLUMNS, right_cols: Sequence[str] = POINT_COLUMNS
) -> Column:
    return length(f"{a} - {b}" for a, b in zip(left_cols, right_cols))


def distance_km() -> Column:
    """Return the great-circle distance from probe to point, numerically stable from one metre to antipodal distances."""
    antipode_chord = length(f"{a} + {b}" for a, b in zip(PROBE_COLUMNS, POINT_COLUMNS))
    return 2 * EARTH_RADIUS_KM * F.atan2(chord_between(), antipode_chord)


def distance_m() -> Column:
    """Return the great-circle distance from probe to point in metres, rounded to the nearest integer."""
    return F.floor(distance_km() * 1000 + 0.5)


def min_max_aggregates(cols: Iterable[str] = POINT_COLUMNS) -> list[Column]:
    """Return `min_<name>` and `max_<name>` aggregates. For point columns, these form a group's bounding box."""
    return [
        F.expr(f"{bound}({name}) AS {bound}_{name}")
        for name in cols
        for bound in ("min", "max")
    ]


def min_chord_to_box() -> Column:
    """Return a lower bound on the chord length from the probe to any point in the bounding box."""
    return length(
        f"greatest(min_{axis} - {probe}, {probe} - max_{axis}, 0)"
        for probe, axis in zip(PROBE_COLUMNS, POINT_COLUMNS)
    )


def max_chord_to_box() -> Column:
    """Return an upper bound on the chord length from the probe to any point in the bounding box."""
    return length(
        f"greatest(max_{axis} - {probe}, {probe} - min_{axis})"
        for probe, axis in zip(PROBE_COLUMNS, POINT_COLUMNS)
    )
