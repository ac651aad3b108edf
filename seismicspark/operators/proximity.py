"""Exact spatial and spatiotemporal joins that avoid quadratic cost in dense regions.

Both sides are keyed by `Grid` cell, which turns the proximity condition into an equi-join. In cells with many
probes and many points, the points are instead aggregated into progressively smaller bounding boxes. For each
probe, a box is pruned if it cannot match, resolved from its aggregates if possible, and otherwise subdivided.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from seismicspark.functions.sphere import (
    POINT_COLUMNS,
    PROBE_COLUMNS,
    min_max_aggregates,
)
from seismicspark.operators.skew import (
    explode_salts,
    lookup_join,
    salt_count_sql,
    assign_salt,
)
from seismicspark.session import core_count, materialize, materialize_measured

# Join a cell directly if either side has at most this many rows, which keeps the cost linear in the row count.
LEAF_ROWS = 1_000
# Join all cells directly if that takes at most this many comparisons per core, as subdividing would be slower.
PAIRS_PER_CORE = 20_000_000
# If one side of a cell has more rows than this, salt it to spread the rows across tasks.
ROWS_PER_PART = 5_000

_MAX_DEPTH = 8
_ROWS_PER_TASK = 1_000_000
_PAIRS_PER_ROW = 20
_SKEW_COLUMNS = ("_crowded", "_probe_parts", "_point_parts")

# A cell ID packs three axis indices and the grid band into one long, which imposes a minimum cell size.
_CELLS_PER_AXIS = 2**20
_MAX_BANDS = 8
MIN_CELL_SIDE_KM = 0.0125


def _encode_cell_id(indices: Sequence[str], band: str) -> Column:
    x, y, z = indices
    return F.expr(
        f"(({x} * {_CELLS_PER_AXIS} + {y}) * {_CELLS_PER_AXIS} + {z}) * {_MAX_BANDS} + {band}"
    )


def _axis_index_sql(coordinate: str, side_km: str | float) -> str:
    return f"floor(({coordinate}) / greatest(double({side_km}), {MIN_CELL_SIDE_KM}D))"


def point_cell_id(
    point: Sequence[str], side_km: str | float, band: str = "0"
) -> Column:
    """Return the ID of the cubic cell containing `point`. `side_km` is a number or a SQL expression."""
    return _encode_cell_id([_axis_index_sql(axis, side_km) for axis in point], band)


def _band_size_sql(sizes: Sequence[float], band: str) -> str:
    if len(sizes) == 1:
        return f"{sizes[0]}D"
    return f"array({', '.join(f'{size}D' for size in sizes)})[{band}]"


@dataclass(frozen=True)
class Grid:
    """A grid index of cubic cells at one or more resolutions (bands), also bucketed by `time` if `spans_ms` is set.

    `place` assigns one side of a join to its cells and `cover` replicates the other to every cell in range, so
    each pair is joined at most once. With multiple bands, ordered from fine to coarse, each row is replicated
    to only a few cells regardless of its search radius.
    """

    sides_km: Sequence[float]
    spans_ms: Sequence[int] = ()
    layers: Sequence[str] = ()
    """Additional equi-join keys, present on both sides."""

    @property
    def keys(self) -> list[str]:
        return (
            ["cell", "slot", *self.layers] if self.spans_ms else ["cell", *self.layers]
        )

    def place(
        self,
        df: DataFrame,
        point: Sequence[str] = POINT_COLUMNS,
        time: str = "time",
        band: str | None = None,
    ) -> DataFrame:
        """Key each row by its containing cell, in the band given by the SQL expression `band` (default: all bands)."""
        df = df.withColumn(
            "_band", F.expr(band) if band else explode_salts(str(len(self.sides_km)))
        )
        df = df.withColumn(
            "cell",
            point_cell_id(point, _band_size_sql(self.sides_km, "_band"), "_band"),
        )
        slot_exprs = (
            [f"floor({time} / {_band_size_sql(self.spans_ms, '_band')}) AS slot"]
            if self.spans_ms
            else []
        )
        return df.selectExpr("* EXCEPT (_band)", *slot_exprs)

    def cover(
        self,
        df: DataFrame,
        radius_km: str | float,
        time_range: tuple[str, str] | None = None,
        point: Sequence[str] = PROBE_COLUMNS,
    ) -> DataFrame:
        """Replicate each row to the cells within its search radius and time range, using the finest band that fits.

        `radius_km` and the inclusive millisecond bounds of `time_range` are SQL expressions.
        """
        conditions = [f"2 * {radius_km} <= {side}" for side in self.sides_km]
        if time_range:
            conditions = [
                f"{cond} AND {time_range[1]} - ({time_range[0]}) <= {span}"
                for cond, span in zip(conditions, self.spans_ms)
            ]
        when_clauses = " ".join(
            f"WHEN {cond} THEN {band}" for band, cond in enumerate(conditions)
        )
        df = df.selectExpr(
            "*", f"CASE {when_clauses} ELSE {len(conditions) - 1} END AS _band"
        )

        side = _band_size_sql(self.sides_km, "_band")
        index_ranges = {
            f"_{axis}": [
                _axis_index_sql(f"{axis} {sign} {radius_km}", side) for sign in "-+"
            ]
            for axis in point
        }
        index_cols = list(index_ranges)
        if time_range:
            index_ranges["slot"] = [
                f"floor(({bound}) / {_band_size_sql(self.spans_ms, '_band')})"
                for bound in time_range
            ]
        for name, (low, high) in index_ranges.items():
            df = df.selectExpr("*", f"explode(sequence({low}, {high})) AS {name}")
        return df.withColumn("cell", _encode_cell_id(index_cols, "_band")).drop(
            "_band", *index_cols
        )

    def subdivisions(
        self, depth: int, space_split: int, time_split: int
    ) -> dict[str, Column]:
        """Return the additional key columns that subdivide a cell's points into boxes at the given depth."""
        band = f"int(pmod(cell, {_MAX_BANDS}))"
        keys = {
            f"cell_{depth}": point_cell_id(
                POINT_COLUMNS,
                f"{_band_size_sql(self.sides_km, band)} / {space_split**depth}",
            )
        }
        if self.spans_ms:
            span = f"greatest({_band_size_sql(self.spans_ms, band)} / {time_split**depth}, 1)"
            keys[f"slot_{depth}"] = F.expr(f"floor(time / {span})")
        return keys


@dataclass(frozen=True)
class SearchSpec:
    """Predicates and outputs of a proximity search. Each box exposes its `min_max_aggregates` and `summary` columns."""

    values: Sequence[str]
    """Columns to return for each matching point or resolved box."""
    matches: Column
    """Whether a point matches a probe."""
    may_match: Column
    """Pruning predicate: false only if no point in the box matches the probe."""
    summary: Sequence[Column] = ()
    """Per-box aggregates. These must include `values` for a box to be returned in place of its points."""
    settled: Column | None = None
    """Whether a box is resolved, meaning its aggregated `values` give the probe the same result as its points."""
    kept_apart: Sequence[str] = ()
    """Additional grouping keys that all points in a box must share."""
    narrow: Callable[[DataFrame, Sequence[str]], DataFrame] = (
        lambda pairs, box_keys: pairs
    )
    """Hook that compares candidate probe-box pairs, for example to prune dominated ones."""
    space_split: int = 4
    time_split: int = 16
    """Split factors for each spatial axis and for the time span when a box is subdivided."""


@dataclass(frozen=True)
class _JoinStats:
    """The skewed cells that need salting or subdivision, and the number of partitions for the join."""

    special: DataFrame
    special_count: int
    is_crowded: bool
    tasks: int | None

    def mark(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the `_SKEW_COLUMNS` for each row's cell."""
        annotated_df = lookup_join(df, self.special, self.special_count, keys, "left")
        return annotated_df.withColumn("_crowded", F.coalesce("_crowded", F.lit(False)))

    def join(
        self, probes: DataFrame, points: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Join probes to points, salting to balance tasks. If any cell is skewed, call `mark` on both sides first."""
        if self.special_count:
            probes = _salt_and_replicate(probes, "_probe", "_point")
            points = _salt_and_replicate(points, "_point", "_probe")
            keys = [*keys, "_part"]
        if self.tasks:
            probes = probes.repartition(self.tasks, *keys)
            points = points.repartition(self.tasks, *keys).hint("merge")
        return probes.join(points, list(keys))


def _salt_and_replicate(df: DataFrame, prefix: str, other_prefix: str) -> DataFrame:
    """Assign each row a salt for its own side of the join and replicate it for every salt of the other side."""
    df = df.withColumn(f"{prefix}_part", assign_salt(f"{prefix}_parts"))
    df = df.withColumn(f"{other_prefix}_part", explode_salts(f"{other_prefix}_parts"))
    combined_salt = F.expr("shiftleft(bigint(_probe_part), 32) + _point_part")
    return df.withColumn("_part", combined_salt).drop(
        "_probe_part", "_point_part", *_SKEW_COLUMNS
    )


def _compute_join_stats(
    probes: DataFrame, points: DataFrame, keys: Sequence[str], may_subdivide: bool
) -> _JoinStats:
    observation = Observation()
    cells = (
        probes.selectExpr(*keys, "true AS is_probe")
        .union(points.selectExpr(*keys, "false"))
        .groupBy(*keys)
        .agg(
            F.expr("count_if(is_probe) AS probes"),
            F.expr("count_if(NOT is_probe) AS points"),
        )
        .observe(
            observation,
            F.expr("(sum(probes), sum(points), sum(double(probes) * points)) AS sums"),
        )
        .selectExpr(
            *keys,
            f"{may_subdivide} AND least(probes, points) > {LEAF_ROWS} AS _crowded",
            f"{salt_count_sql('probes', ROWS_PER_PART)} AS _probe_parts",
            f"{salt_count_sql('points', ROWS_PER_PART)} AS _point_parts",
        )
    )
    skewed_cells, (skewed_count, dense_count) = materialize_measured(
        cells.filter("_crowded OR _probe_parts > 1 OR _point_parts > 1"),
        F.expr("(count(*), count_if(_crowded))"),
    )

    *row_counts, pair_count = (total or 0 for total in observation.get["sums"])
    num_cores = core_count(probes.sparkSession)
    # Spark sizes join partitions by input bytes, which gives too few tasks when comparisons dominate the cost.
    num_partitions = (
        max(num_cores, sum(row_counts) // _ROWS_PER_TASK)
        if pair_count > _PAIRS_PER_ROW * min(row_counts)
        else None
    )
    return _JoinStats(
        skewed_cells,
        skewed_count,
        dense_count > 0 and pair_count > PAIRS_PER_CORE * num_cores,
        num_partitions,
    )


@dataclass(frozen=True)
class SearchResult:
    """Probes joined to their matching points, or to their resolved boxes at one subdivision depth."""

    rows: DataFrame
    box_keys: Sequence[str] = ()
    boxed_points: DataFrame | None = None
    """The points, including the `box_keys` columns that identify their boxes."""


def iter_search_results(
    grid: Grid, probes: DataFrame, points: DataFrame, spec: SearchSpec
) -> Iterator[SearchResult]:
    """Yield search results at each depth, starting from the grid cells and subdividing dense ones as needed.

    Both sides must have the key columns of `grid` and no other column names in common. They are evaluated
    more than once, so they should be cheap to compute.
    """
    probe_cols = [name for name in probes.columns if name not in grid.keys]
    output_cols, keys = [*probe_cols, *spec.values], grid.keys
    for depth in count(1):
        stats = _compute_join_stats(
            probes, points, keys, may_subdivide=depth <= _MAX_DEPTH
        )
        if stats.special_count:
            probes, points = stats.mark(probes, keys), stats.mark(points, keys)
        is_dense = F.col("_crowded") if stats.is_crowded else F.lit(False)
        pairs = stats.join(probes.filter(~is_dense), points.filter(~is_dense), keys)
        yield SearchResult(pairs.filter(spec.matches).select(*output_cols))
        if not stats.is_crowded:
            return

        subcell_keys = grid.subdivisions(depth, spec.space_split, spec.time_split)
        box_keys = list(dict.fromkeys([*keys, *subcell_keys, *spec.kept_apart]))
        points = materialize(points.filter(is_dense).withColumns(subcell_keys))
        boxes = points.groupBy(*box_keys, "_probe_parts").agg(
            *min_max_aggregates(), *spec.summary
        )
        # Each cell has few boxes, so only the probe side needs salting.
        join_inputs = [
            df.withColumn("_point_parts", F.lit(1))
            for df in (probes.filter(is_dense), boxes)
        ]
        candidates = spec.narrow(
            stats.join(*join_inputs, keys).filter(spec.may_match), box_keys
        )

        keys, points = box_keys, points.drop(*_SKEW_COLUMNS)
        if spec.settled is None:
            probes = materialize(candidates.select(*probe_cols, *keys))
        else:
            is_resolved = F.coalesce(spec.settled, F.lit(False)).alias("_settled")
            candidates = materialize(
                candidates.select(
                    *[
                        name
                        for name in candidates.columns
                        if name in (*output_cols, *keys)
                    ],
                    is_resolved,
                )
            )
            yield SearchResult(
                candidates.filter("_settled").drop("_settled"), keys, points
            )
            probes = candidates.filter("NOT _settled").select(*probe_cols, *keys)


def proximity_join(
    grid: Grid, probes: DataFrame, points: DataFrame, spec: SearchSpec
) -> DataFrame:
    """Join each probe to the `spec.values` of every matching point or resolved box, ready to aggregate by probe."""
    first_df, *other_dfs = [
        result.rows for result in iter_search_results(grid, probes, points, spec)
    ]
    return reduce(
        DataFrame.union, [df.select(*first_df.columns) for df in other_dfs], first_df
    )
