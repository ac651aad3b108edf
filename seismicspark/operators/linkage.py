"""Spatiotemporal single-linkage clustering that avoids enumerating all links within a dense swarm.

Points are first bucketed into cliques: cells small enough in space and time that all their points are linked.
It then remains to check whether two nearby cliques share any link. Usually a single pair of points confirms
one, or the bounding boxes rule it out. Unresolved cliques are subdivided until one of the two checks succeeds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count, product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismicspark.functions.columns import any_of
from seismicspark.functions.sphere import (
    POINT_COLUMNS,
    chord_between,
    chord_km,
    min_max_aggregates,
    length,
)
from seismicspark.operators.proximity import Grid, point_cell_id
from seismicspark.operators.skew import lookup_join
from seismicspark.session import materialize, materialize_measured

# Two subcells are compared point by point once that takes at most this many comparisons.
DIRECT_COMPARISONS = 250_000

_SPLIT_FACTOR = 4
_MAX_DEPTH = 5
_PAIR_COLUMNS = ("a", "b", "a_part", "b_part")


@dataclass(frozen=True)
class Linkage:
    """Linkage criterion: two points are linked if they are within `radius_km` in space and `gap_ms` in `time`."""

    radius_km: float
    gap_ms: int | None = None

    @property
    def _side_km(self) -> float:
        return 0.999 * chord_km(self.radius_km) / math.sqrt(3)

    def _time(self) -> Column:
        return F.col("time") if self.gap_ms else F.lit(0)

    def _period(self) -> Column:
        return F.floor(self._time() / (self.gap_ms or 1))

    def clique(self) -> Column:
        """Return the ID of a point's clique."""
        cell_id = point_cell_id(POINT_COLUMNS, self._side_km)
        return F.concat_ws(":", cell_id, self._period()) if self.gap_ms else cell_id

    def links(self, points: DataFrame) -> DataFrame:
        """Return the edges (`a`, `b`) between linked cliques. `points` must have a materialized `clique` column."""
        pairs = self._neighbouring_cliques(points)
        edge_dfs = []
        points = points.select(
            "clique",
            *POINT_COLUMNS,
            self._time().alias("time"),
            F.lit("").alias("part"),
        )
        for depth in count(1):
            candidates = pairs.filter(self._may_link()).select(
                *_PAIR_COLUMNS,
                self._surely_linked().alias("linked"),
                F.expr("double(a_size) * b_size AS comparisons"),
            )
            candidates, (unresolved_count, max_comparisons) = materialize_measured(
                candidates,
                F.expr("(count_if(NOT linked), max(if(linked, 0, comparisons)))"),
            )
            edge_dfs.append(candidates.filter("linked").select("a", "b"))
            if not unresolved_count:
                return reduce(DataFrame.union, edge_dfs)

            unresolved = candidates.filter("NOT linked")
            if depth > 1:
                unresolved = unresolved.join(
                    edge_dfs[-1].distinct(), ["a", "b"], "left_anti"
                )
            if max_comparisons <= DIRECT_COMPARISONS:
                return reduce(
                    DataFrame.union,
                    edge_dfs,
                    self._compare(
                        unresolved.select(*_PAIR_COLUMNS), unresolved_count, points
                    ),
                )

            unresolved_cliques = unresolved.selectExpr(
                "explode(array(a, b)) AS clique"
            ).distinct()
            points = lookup_join(
                points,
                unresolved_cliques,
                2 * unresolved_count,
                ["clique"],
                "left_semi",
            )
            subcell_keys = (
                POINT_COLUMNS
                if depth > _MAX_DEPTH
                else [
                    point_cell_id(POINT_COLUMNS, self._side_km / _SPLIT_FACTOR**depth)
                ]
            )
            points = materialize(
                points.withColumns(
                    {"whole": F.col("part"), "part": F.concat_ws(":", *subcell_keys)}
                )
            )
            pairs = self._pairs_of_parts(unresolved, points)

    def _compare(
        self, pairs: DataFrame, pair_count: int, points: DataFrame
    ) -> DataFrame:
        """Find links between small subcells by brute force. Each is joined as one array of points, then exploded."""
        keys = ["clique", "part"]
        subcell_ids = pairs.selectExpr(
            "stack(2, a, a_part, b, b_part) AS (clique, part)"
        ).distinct()
        subcells = lookup_join(
            points, subcell_ids, 2 * pair_count, keys, "left_semi"
        ).groupBy(*keys)
        subcells = subcells.agg(
            F.collect_list(F.struct("time", *POINT_COLUMNS)).alias("points")
        )
        for side in "ab":
            pairs = pairs.join(
                _alias_join_side(subcells, side).hint("merge"), [side, f"{side}_part"]
            )
        for side in "ab":
            pairs = pairs.withColumn(f"{side}_point", F.explode(f"{side}_points"))
        return pairs.filter(self._linked("a_point", "b_point")).select("a", "b")

    def _summaries(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each group's size, bounding box, and earliest and latest point."""
        timed_point = F.struct(self._time().alias("time"), *POINT_COLUMNS)
        return points.groupBy(*keys).agg(
            F.count("*").alias("size"),
            *min_max_aggregates(),
            F.min(timed_point).alias("first"),
            F.max(timed_point).alias("last"),
        )

    def _neighbouring_cliques(self, points: DataFrame) -> DataFrame:
        """Return each pair of nearby cliques once, the earlier as `a`. The clique count per grid cell is bounded."""
        cliques = self._summaries(
            points.withColumn("period", self._period()), ["clique", "period"]
        )
        cliques = materialize(cliques.withColumn("part", F.lit("")))
        corner_radius_km = self.radius_km + self._side_km
        grid = Grid([4 * corner_radius_km], [1])
        period_range = ("a_period", "a_period + 1" if self.gap_ms else "a_period")
        earlier = grid.cover(
            _alias_join_side(cliques, "a"),
            corner_radius_km,
            period_range,
            [f"a_min_{axis}" for axis in POINT_COLUMNS],
        )
        later = grid.place(
            _alias_join_side(cliques, "b"),
            [f"b_min_{axis}" for axis in POINT_COLUMNS],
            "b_period",
        )
        return earlier.join(later, grid.keys).filter("a_period < b_period OR a < b")

    def _pairs_of_parts(self, pairs: DataFrame, points: DataFrame) -> DataFrame:
        """Expand each pair into all combinations of the subcells of its two sides."""
        pairs = pairs.select(*_PAIR_COLUMNS).toDF("a", "b", "a_whole", "b_whole")
        subcells = self._summaries(points, ["clique", "whole", "part"])
        return pairs.join(_alias_join_side(subcells, "a"), ["a", "a_whole"]).join(
            _alias_join_side(subcells, "b"), ["b", "b_whole"]
        )

    def _may_link(self) -> Column:
        box_distance = length(
            f"greatest(a_min_{axis} - b_max_{axis}, b_min_{axis} - a_max_{axis}, 0)"
            for axis in POINT_COLUMNS
        )
        within_time_gap = F.expr(f"b_first.time - a_last.time <= {self.gap_ms or 0}")
        return within_time_gap & (box_distance <= chord_km(self.radius_km))

    def _surely_linked(self) -> Column:
        """Check whether the first or last point of one side is linked to the first or last point of the other."""
        return any_of(
            starmap(self._linked, product(["a_last", "a_first"], ["b_first", "b_last"]))
        )

    def _linked(self, a: str, b: str) -> Column:
        """Check whether point `a` of the earlier clique is linked to point `b` of the later clique."""
        chord = chord_between(
            [f"{a}.{axis}" for axis in POINT_COLUMNS],
            [f"{b}.{axis}" for axis in POINT_COLUMNS],
        )
        return F.expr(f"{b}.time - {a}.time <= {self.gap_ms or 0}") & (
            chord <= chord_km(self.radius_km)
        )


def _alias_join_side(summaries: DataFrame, side: str) -> DataFrame:
    """Rename the `clique` column to `side` and prefix all other columns with `side`."""
    return summaries.toDF(
        *[side if name == "clique" else f"{side}_{name}" for name in summaries.columns]
    )
