"""Radius, nearest-neighbour and best-match queries, each expressed as a `proximity.SearchSpec`.

Probes must have the `PROBE_COLUMNS` coordinates and points the `POINT_COLUMNS`, with no column names in common.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismicspark.functions.sphere import (
    EARTH_RADIUS_KM,
    POINT_COLUMNS,
    TIE_TOLERANCE_KM,
    max_chord_to_box,
    chord_between,
    chord_km,
    min_chord_to_box,
    distance_m,
    min_max_aggregates,
)
from seismicspark.operators.proximity import Grid, SearchSpec, proximity_join
from seismicspark.operators.skew import salted_join
from seismicspark.session import materialize

_UNBOUNDED_GRID = Grid([8 * 4**band for band in range(7)])


def build_radius_search(
    radius_km: float | Column, value_cols: Sequence[str]
) -> SearchSpec:
    """Build a search for all individual points within a great-circle distance of the probe (inclusive)."""
    chord = chord_km(radius_km)
    return SearchSpec(
        value_cols,
        matches=chord_between() <= chord,
        may_match=min_chord_to_box() <= chord,
    )


def join_within_radius(
    probes: DataFrame, points: DataFrame, radius_km: float, cell_radii: float = 2
) -> DataFrame:
    """Join each probe to every point within `radius_km`, returning the columns of both.

    Grid cells are `cell_radii` radii wide. Wider cells mean less probe replication but more comparisons per probe.
    """
    grid = Grid([cell_radii * radius_km])
    return proximity_join(
        grid,
        grid.cover(probes, radius_km),
        grid.place(points),
        build_radius_search(radius_km, points.columns),
    )


def aggregate_within_radius(
    probes: DataFrame,
    points: DataFrame,
    radius_km: float,
    agg_funcs: dict[str, Callable[[str], Column]],
    group_by: Sequence[str] = (),
    cell_radii: float = 2,
) -> DataFrame:
    """Aggregate the points within `radius_km` by probe and `group_by`, omitting probes with no match.

    `agg_funcs` maps a point column to an aggregate function that can merge its own partial results, such as
    `F.sum` or `F.max`. A bounding box entirely within the radius can then be pre-aggregated to a single row.
    """
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    spec = replace(
        build_radius_search(radius_km, [*group_by, *agg_funcs]),
        summary=aggregates,
        settled=max_chord_to_box() <= chord_km(radius_km),
        kept_apart=group_by,
    )
    grid = Grid([cell_radii * radius_km])
    matches = proximity_join(
        grid, grid.cover(probes, radius_km), grid.place(points), spec
    )
    return matches.groupBy(*probes.columns, *group_by).agg(*aggregates)


def nearest(probes: DataFrame, points: DataFrame, k: int, tie: str) -> DataFrame:
    """Return each probe's `k` nearest points at any distance, with `distance_m` and a 1-based `nearness` rank.

    The unique column `tie` breaks ties between points at the same distance in whole metres. Any nearby cell
    with at least `k` points gives an upper bound on the search radius, which tightens as boxes are subdivided.
    """

    def take_top_k(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn("nearness", row_number).filter(F.col("nearness") <= k)

    grid = _UNBOUNDED_GRID
    radius = F.col("_reach")
    point_count = F.count("*").alias("_size")
    upper_bound = F.when(F.col("_size") >= k, max_chord_to_box() + TIE_TOLERANCE_KM)
    indexed_points = grid.place(
        materialize(take_top_k(points, POINT_COLUMNS, tie).drop("nearness"))
    )

    probe_cells = grid.cover(
        probes.withColumn(
            "_reach", F.explode(F.lit([side / 2 for side in grid.sides_km]))
        ),
        "_reach",
    )
    cells = salted_join(
        probe_cells,
        indexed_points.groupBy(*grid.keys).agg(point_count, *min_max_aggregates()),
        grid.keys,
        "left",
    )
    max_radius = F.lit(2 * EARTH_RADIUS_KM + TIE_TOLERANCE_KM)
    bounded_probes = materialize(
        cells.groupBy(*probes.columns).agg(
            F.least(F.min(upper_bound), max_radius).alias("_reach")
        )
    )

    def tighten_radius(boxes: DataFrame, _: Sequence[str]) -> DataFrame:
        tightest_bound = F.min(upper_bound).over(Window.partitionBy(*probes.columns))
        return boxes.withColumn("_reach", F.least(radius, tightest_bound)).filter(
            min_chord_to_box() <= radius
        )

    spec = SearchSpec(
        points.columns,
        chord_between() <= radius,
        min_chord_to_box() <= radius,
        [point_count],
        narrow=tighten_radius,
    )
    candidates = proximity_join(
        grid, grid.cover(bounded_probes, "_reach"), indexed_points, spec
    ).drop("_reach")
    return take_top_k(
        candidates.withColumn("distance_m", distance_m()),
        probes.columns,
        "distance_m",
        tie,
    )


def find_best_ranked_match(
    grid: Grid,
    probes: DataFrame,
    points: DataFrame,
    point_predicate: Callable[[str], Column],
    box_predicate: Column,
    range_cols: Sequence[str],
    **split_factors: int,
) -> DataFrame:
    """Return the minimum `rank` among matching points for each `probe_rank` that has a match.

    Both sides must be keyed by `grid`. `point_predicate(prefix)` tests the point whose columns have that prefix.
    `box_predicate` tests whether a bounding box may contain a match; a box exposes its best-ranked point as
    `best`, plus the min and max of each column in `range_cols`. If a box's best point matches, the box is not
    subdivided and all boxes with a worse rank are pruned.
    """
    rank = F.col("rank")
    is_resolved = point_predicate("best.")

    def prune_by_rank(boxes: DataFrame, _: Sequence[str]) -> DataFrame:
        best_rank = F.min(F.when(is_resolved, rank)).over(
            Window.partitionBy("probe_rank")
        )
        return boxes.withColumn("_to_beat", F.coalesce(best_rank, rank)).filter(
            rank <= F.col("_to_beat")
        )

    point = F.struct(*[name for name in points.columns if name not in grid.keys])
    aggregates = [
        F.min(rank).alias("rank"),
        F.min_by(point, rank).alias("best"),
        *min_max_aggregates(range_cols),
    ]
    spec = SearchSpec(
        ["rank"],
        point_predicate(""),
        box_predicate,
        aggregates,
        is_resolved,
        narrow=prune_by_rank,
        **split_factors,
    )
    return (
        proximity_join(grid, probes, points, spec)
        .groupBy("probe_rank")
        .agg(F.min(rank).alias("rank"))
    )
