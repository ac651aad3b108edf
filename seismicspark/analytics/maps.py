"""Global map aggregations. Each first aggregates events to grid cells, which bounds the row count."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismicspark.functions.coordinates import (
    filter_located_events,
    grid_cell_columns,
    has_valid_epicentre,
)
from seismicspark.functions.measures import risk_from_units, risk_units
from seismicspark.functions.sphere import (
    POINT_COLUMNS,
    PROBE_COLUMNS,
    chord_between,
    distance_km,
    point_columns,
)
from seismicspark.models.facts import counted_events
from seismicspark.operators.graph import with_component
from seismicspark.operators.proximity import Grid, point_cell_id
from seismicspark.session import materialize

# Cell width shrinks by a factor of four at each zoom level.
_FINEST_ZOOM, _FINEST_DEGREES = 2, 0.125

_DENSITY_CELL_DEGREES = 0.5
_KERNEL_BANDWIDTH_KM = 50
_NEGLIGIBLE_DENSITY = 0.002

_ZONE_CELL_DEGREES = 0.25
# (dy, dx) offsets for four of a cell's eight neighbours; adjacency is symmetric, so the rest are implied.
_NEIGHBOUR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def build_risk_map(events: DataFrame) -> DataFrame:
    """Aggregate activity and risk per 0.125-degree cell, then roll up to 0.5-degree and 2-degree cells."""
    finest_cells = (
        filter_located_events(counted_events(events))
        .groupBy(*grid_cell_columns(_FINEST_DEGREES))
        .agg(
            F.count("*").alias("events"),
            F.max("mag").alias("mag"),
            F.sum("depth").alias("depth_sum"),
            F.count("depth").alias("depths"),
            F.sum(risk_units()).alias("risk"),
        )
    )
    scale_factor = F.pow(4, _FINEST_ZOOM - F.col("zoom"))
    return (
        finest_cells.withColumn(
            "zoom", F.explode(F.sequence(F.lit(0), F.lit(_FINEST_ZOOM)))
        )
        .groupBy(
            "zoom",
            *[
                F.floor(F.col(axis) / scale_factor).cast("int").alias(axis)
                for axis in ("cell_y", "cell_x")
            ],
        )
        .agg(
            F.sum("events").alias("event_count"),
            F.max("mag").alias("max_magnitude"),
            F.try_divide(F.sum("depth_sum"), F.sum("depths")).alias("avg_depth"),
            risk_from_units(F.sum("risk")).alias("risk_sum"),
        )
    )


def compute_kernel_density(events: DataFrame) -> DataFrame:
    """Estimate Gaussian kernel density (50 km bandwidth) for each non-empty half-degree cell, to within 2%.

    Two approximations, both sized from the event count, keep the cost independent of that count. The kernel is
    truncated at the radius where all events combined would contribute less than 0.002; a cell's own event
    contributes at least 0.73, so the error is under 0.3%. Events are aggregated to their centroid in bins across
    which the kernel's exponent varies by at most 0.32, so the error is under cosh(0.16) - 1, or 1.3%.
    """
    twice_variance = 2 * _KERNEL_BANDWIDTH_KM**2
    cutoff_km = math.sqrt(
        twice_variance * math.log(max(events.count(), 1) / _NEGLIGIBLE_DENSITY)
    )
    bin_km = 0.32 * _KERNEL_BANDWIDTH_KM**2 / cutoff_km / math.sqrt(3)
    bins = materialize(
        filter_located_events(events)
        .select(*grid_cell_columns(_DENSITY_CELL_DEGREES), *point_columns())
        .groupBy("cell_y", "cell_x", point_cell_id(POINT_COLUMNS, bin_km).alias("bin"))
        .agg(
            F.count("*").alias("events"),
            *[F.avg(axis).alias(axis) for axis in POINT_COLUMNS],
        )
    )

    latitude, longitude = (
        f"({axis} + 0.5D) * {_DENSITY_CELL_DEGREES}" for axis in ("cell_y", "cell_x")
    )
    centres = bins.groupBy("cell_y", "cell_x").agg(F.sum("events").alias("event_count"))
    centres = centres.select("*", *point_columns(PROBE_COLUMNS, latitude, longitude))
    grid = Grid([2 * (cutoff_km + 2 * bin_km)])
    search_radius_km = cutoff_km + 2 * bin_km
    # Small enough to broadcast: at most 259,200 centres, each covering at most eight grid cells.
    covering_cells = F.broadcast(grid.cover(centres, search_radius_km))
    pairs = (
        grid.place(bins.select("events", *POINT_COLUMNS))
        .join(covering_cells, grid.keys)
        .filter(chord_between() <= search_radius_km)
    )
    weight = F.col("events") * F.exp(-F.pow(distance_km(), 2) / twice_variance)
    return pairs.groupBy("cell_y", "cell_x", "event_count").agg(
        F.sum(weight).alias("density")
    )


def find_hotspot_zones(
    events: DataFrame, sites: DataFrame, min_events: int = 5
) -> DataFrame:
    """Find connected components of quarter-degree cells with at least `min_events`, and count their building sites."""
    num_grid_columns = round(360 / _ZONE_CELL_DEGREES)
    y, x = F.col("cell_y"), F.col("cell_x")

    def cell_id(dy: int = 0, dx: int = 0) -> Column:
        return (y + dy).cast("long") * num_grid_columns + F.pmod(
            x + dx, F.lit(num_grid_columns)
        )

    active_cells = materialize(
        filter_located_events(events)
        .groupBy(*grid_cell_columns(_ZONE_CELL_DEGREES))
        .agg(F.count("*").alias("events"), F.max("mag").alias("mag"))
        .filter(F.col("events") >= min_events)
        .withColumn("number", cell_id())
    )
    neighbour_ids = F.explode(
        F.array(*[cell_id(*offset) for offset in _NEIGHBOUR_OFFSETS])
    )
    edges = active_cells.select(
        F.col("number").alias("a"), neighbour_ids.alias("b")
    ).join(active_cells.select(F.col("number").alias("b")), "b", "left_semi")
    site_counts = (
        sites.filter(has_valid_epicentre())
        .groupBy(*grid_cell_columns(_ZONE_CELL_DEGREES))
        .agg(F.count("*").alias("sites"))
    )
    cells = with_component(active_cells, "number", edges).join(
        site_counts, ["cell_y", "cell_x"], "left"
    )
    first_cell = F.min(F.struct(y, x))
    zones = cells.groupBy("component").agg(
        first_cell["cell_y"].alias("zone_y"),
        first_cell["cell_x"].alias("zone_x"),
        F.count("*").alias("cell_count"),
        F.sum("events").alias("event_count"),
        F.coalesce(F.sum("sites"), F.lit(0)).alias("site_count"),
        F.max("mag").alias("max_magnitude"),
    )
    return zones.drop("component")
