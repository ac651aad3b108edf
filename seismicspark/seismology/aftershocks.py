"""Aftershock declustering and trigger trees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismicspark.functions.measures import is_plausible_magnitude
from seismicspark.functions.sphere import (
    POINT_COLUMNS,
    PROBE_COLUMNS,
    add_probe_prefix,
    chord_between,
    chord_km,
    min_chord_to_box,
)
from seismicspark.functions.times import DAY_MS
from seismicspark.operators.graph import traverse_forest
from seismicspark.operators.neighbours import find_best_ranked_match
from seismicspark.operators.ordered import with_ordinal
from seismicspark.operators.proximity import Grid, point_cell_id
from seismicspark.operators.skew import salted_join
from seismicspark.seismology.selections import timed_points
from seismicspark.session import materialize

# Three grid levels, sized for the aftershock windows of magnitudes up to about 2.1, up to 4.3, and above.
_WINDOW_GRID = Grid([80, 140, 340], [4 * DAY_MS, 64 * DAY_MS, 512 * DAY_MS])
_WINDOW_KM = "pow(10, 0.1238 * mag + 0.983)"
_WINDOW_DAYS = "pow(10, if(mag >= 6.5, 0.032 * mag + 2.7389, 0.5409 * mag - 0.547))"

# Number of largest events whose windows are checked first, since they contain most aftershocks.
LIKELY_MAINSHOCKS = 10_000
_LIKELY_MAINSHOCK_GRID = Grid([160], [256 * DAY_MS])
_SWARM_KM, _SWARM_MS = 15, 2 * DAY_MS


def _chord_to(prefix: str) -> Column:
    return chord_between(PROBE_COLUMNS, [f"{prefix}{axis}" for axis in POINT_COLUMNS])


def _with_aftershock_windows(shocks: DataFrame) -> DataFrame:
    """Add the radius (`chord`) and end time (`until`) of each aftershock window (Gardner and Knopoff, 1974)."""
    window_end = F.expr(f"time + floor({_WINDOW_DAYS} * {DAY_MS})")
    return shocks.withColumns(
        {"chord": chord_km(F.expr(_WINDOW_KM)), "until": window_end}
    )


def _window_contains_probe(its: str) -> Column:
    is_within_radius = _chord_to(its) <= F.col(f"{its}chord")
    return (
        F.expr(
            f"{its}mag > probe_mag AND {its}time < probe_time AND probe_time <= {its}until"
        )
        & is_within_radius
    )


def _find_mainshock_ranks(
    ranked: DataFrame, probes: DataFrame | None = None
) -> DataFrame:
    """Return, for each probe, the best rank among the larger, earlier events whose window contains it.

    `probes` defaults to all events. Probes without a match are omitted.
    """
    shocks = ranked.select("rank", "mag", "time", *POINT_COLUMNS)
    may_contain = F.expr(
        "best.mag > probe_mag AND min_time < probe_time AND probe_time <= max_until"
    )
    may_contain &= min_chord_to_box() <= F.col("best.chord")
    probes = _WINDOW_GRID.place(
        add_probe_prefix(shocks) if probes is None else probes,
        PROBE_COLUMNS,
        "probe_time",
    )
    points = _WINDOW_GRID.cover(
        _with_aftershock_windows(shocks), _WINDOW_KM, ("time", "until"), POINT_COLUMNS
    )
    return find_best_ranked_match(
        _WINDOW_GRID,
        probes,
        points,
        _window_contains_probe,
        may_contain,
        ["time", "until"],
    )


def _find_independent_candidates(ranked: DataFrame) -> DataFrame:
    """Prefilter aftershocks and return the remaining events as probes.

    An event is dropped if it is in the window of a likely mainshock or of the largest preceding event in its swarm.
    """
    shocks = ranked.select("rank", "mag", "time", *POINT_COLUMNS)
    grid = _LIKELY_MAINSHOCK_GRID
    likely_mainshocks = grid.cover(
        _with_aftershock_windows(shocks.orderBy("rank").limit(LIKELY_MAINSHOCKS)),
        _WINDOW_KM,
        ("time", "until"),
        POINT_COLUMNS,
    )
    probes = add_probe_prefix(shocks)
    gridded_probes = grid.place(probes, PROBE_COLUMNS, "probe_time").withColumnsRenamed(
        {key: f"probe_{key}" for key in grid.keys}
    )
    is_in_window = F.expr(
        "probe_cell = cell AND probe_slot = slot"
    ) & _window_contains_probe("")
    unmatched = (
        gridded_probes.join(F.broadcast(likely_mainshocks), is_in_window, "left_anti")
        .select(*probes.columns)
        .toDF(*shocks.columns)
    )

    swarm_window = Window.partitionBy(
        point_cell_id(POINT_COLUMNS, _SWARM_KM), F.floor(F.col("time") / _SWARM_MS)
    ).orderBy("time")
    running_largest = F.min(F.struct(*shocks.columns, "chord", "until")).over(
        swarm_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = (
        _with_aftershock_windows(unmatched)
        .select(*shocks.columns, running_largest)
        .toDF(*probes.columns, "leader")
    )
    return materialize(
        candidates.filter(~_window_contains_probe("leader.")).drop("leader")
    )


def _rank_by_magnitude(points: DataFrame) -> DataFrame:
    return with_ordinal(points, "rank", F.desc("mag"), "time", "id")


def find_independent_events(points: DataFrame) -> DataFrame:
    """Return the events that are not in the aftershock window of a larger, earlier event.

    `points` must come from `timed_points` and contain only plausible magnitudes.
    """
    ranked = _rank_by_magnitude(points)
    probes = _find_independent_candidates(ranked)
    independent = probes.join(
        _find_mainshock_ranks(ranked, probes), "probe_rank", "left_anti"
    )
    return ranked.join(
        independent.select(F.col("probe_rank").alias("rank")), "rank", "left_semi"
    ).drop("rank")


def decluster(events: DataFrame) -> DataFrame:
    """Assign each aftershock to its mainshock: the largest event whose window contains it, or the earliest on a tie.

    An aftershock also has its own window, so it can be the mainshock of other events.
    """
    ranked = _rank_by_magnitude(
        timed_points(events.filter(is_plausible_magnitude())).select(
            "id", "mag", "time", *POINT_COLUMNS
        )
    )
    mainshock_ranks = materialize(_find_mainshock_ranks(ranked))
    mainshock_ids = salted_join(
        mainshock_ranks,
        ranked.select("rank", F.col("id").alias("mainshock_id")),
        ["rank"],
    )
    aftershock_counts = mainshock_ranks.groupBy("rank").agg(
        F.count("*").alias("aftershock_count")
    )
    return (
        ranked.join(
            mainshock_ids.select(F.col("probe_rank").alias("rank"), "mainshock_id"),
            "rank",
            "left",
        )
        .join(aftershock_counts, "rank", "left")
        .select(
            "id",
            F.col("mag").alias("magnitude"),
            F.col("mainshock_id").isNull().alias("independent"),
            "mainshock_id",
            F.coalesce("aftershock_count", F.lit(0)).alias("aftershock_count"),
        )
    )


def build_trigger_trees(
    events: DataFrame,
    min_magnitude: float = 2.5,
    radius_km: float = 50,
    max_gap_ms: int = 30 * DAY_MS,
) -> DataFrame:
    """Link each event to the latest preceding nearby event of equal or greater magnitude, and traverse the trees."""
    points = timed_points(
        events.filter((F.col("mag") >= min_magnitude) & is_plausible_magnitude())
    )
    ranked = with_ordinal(
        points.select("id", "mag", "time", *POINT_COLUMNS), "rank", F.desc("time"), "id"
    )
    start_time = f"probe_time - {max_gap_ms}"
    end_time = "probe_time - 1"
    max_chord = chord_km(radius_km)

    def triggers_probe(its: str) -> Column:
        is_within_radius = _chord_to(its) <= max_chord
        return (
            F.expr(
                f"{its}mag >= probe_mag AND {its}time BETWEEN {start_time} AND {end_time}"
            )
            & is_within_radius
        )

    may_trigger = F.expr(
        f"max_mag >= probe_mag AND max_time >= {start_time} AND min_time <= {end_time}"
    )
    may_trigger &= min_chord_to_box() <= max_chord
    grid = Grid([4 * radius_km], [max_gap_ms])
    shocks = ranked.drop("id")
    probes = grid.cover(add_probe_prefix(shocks), radius_km, (start_time, end_time))
    # The parent is almost always recent, so split bounding boxes mainly along the time axis.
    edges = find_best_ranked_match(
        grid,
        probes,
        grid.place(shocks),
        triggers_probe,
        may_trigger,
        ["time", "mag"],
        space_split=2,
        time_split=64,
    )

    parents = salted_join(
        materialize(edges), ranked.select("rank", F.col("id").alias("parent")), ["rank"]
    )
    forest = materialize(
        ranked.join(
            parents.select(F.col("probe_rank").alias("rank"), "parent"), "rank", "left"
        ).select(F.col("id").alias("node"), "parent")
    )
    return forest.join(traverse_forest(forest), "node").select(
        F.col("node").alias("id"),
        F.col("parent").alias("parent_id"),
        F.col("root").alias("root_id"),
        F.col("generation").cast("int"),
        "descendant_count",
    )
