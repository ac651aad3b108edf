"""Event clustering: spatiotemporal sequences and density-based clusters of epicentres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismicspark.functions.coordinates import filter_located_events
from seismicspark.functions.sphere import (
    POINT_COLUMNS,
    PROBE_COLUMNS,
    add_probe_prefix,
    point_columns,
)
from seismicspark.functions.times import DAY_MS, utc_time
from seismicspark.operators.graph import with_component
from seismicspark.operators.linkage import Linkage
from seismicspark.operators.neighbours import (
    join_within_radius,
    aggregate_within_radius,
)
from seismicspark.operators.skew import lookup_join
from seismicspark.seismology.selections import timed_points
from seismicspark.session import materialize, materialize_with_count

# Sparse positions have few neighbours, so wide cells add few comparisons and cut row replication by over half.
_NON_CORE_CELL_RADII = 4


def find_sequences(
    events: DataFrame, radius_km: float = 20, max_gap_ms: int = DAY_MS
) -> DataFrame:
    """Return one row per single-linkage cluster of two or more events, linked by proximity in both space and time."""
    linkage = Linkage(radius_km, max_gap_ms)
    points, event_count = materialize_with_count(
        timed_points(events).select(
            "id", "mag", "time", *POINT_COLUMNS, linkage.clique().alias("clique")
        )
    )
    members = with_component(points, "clique", linkage.links(points))
    component_stats = members.groupBy("component").agg(
        F.min_by("id", F.struct("time", "id")).alias("first_id"),
        F.min_by(
            F.struct("id", "mag", "time"), F.struct(-F.col("mag"), "time", "id")
        ).alias("mainshock"),
        F.count("*").alias("event_count"),
    )
    sequences = component_stats.filter(F.col("event_count") > 1)
    return (
        lookup_join(
            members.select("component", "time"),
            sequences,
            event_count // 2,
            ["component"],
        )
        .groupBy(
            "first_id",
            F.col("mainshock.id").alias("mainshock_id"),
            "event_count",
            F.col("mainshock.mag").alias("max_magnitude"),
        )
        .agg(
            utc_time(F.min("time")).alias("first_time"),
            utc_time(F.max("time")).alias("last_time"),
            F.count_if(F.col("time") < F.col("mainshock.time")).alias(
                "foreshock_count"
            ),
        )
    )


def _find_non_core_positions(
    positions: DataFrame, position_count: int, radius_km: float, min_neighbours: int
) -> DataFrame:
    """Return positions with too few neighbours, skipping the neighbour count for cliques with enough events."""
    cliques = positions.groupBy("clique").agg(F.sum("events").alias("events"))
    sparse_cliques = cliques.filter(F.col("events") < min_neighbours).select("clique")
    candidates = materialize(
        lookup_join(
            positions, sparse_cliques, position_count, ["clique"], "left_semi"
        ).select(*POINT_COLUMNS)
    )
    weighted_points = positions.select(*POINT_COLUMNS, "events")
    neighbour_counts = aggregate_within_radius(
        add_probe_prefix(candidates),
        weighted_points,
        radius_km,
        {"events": F.sum},
        cell_radii=_NON_CORE_CELL_RADII,
    )
    return materialize(
        neighbour_counts.filter(F.col("events") < min_neighbours)
        .select(*PROBE_COLUMNS)
        .toDF(*POINT_COLUMNS)
    )


def find_density_clusters(
    events: DataFrame, radius_km: float = 5, min_neighbours: int = 10
) -> DataFrame:
    """Run exact DBSCAN on the epicentres, returning each event's `role` and the smallest core id in its cluster.

    A border event reachable from several clusters is assigned to the one with the smallest id. Uses the grid
    method of Gan and Tao (2015), which avoids enumerating neighbour pairs in dense regions.
    """
    linkage = Linkage(radius_km)
    join_keys = list(POINT_COLUMNS)
    epicentres = materialize(
        filter_located_events(events).select("id", *point_columns())
    )
    positions, position_count = materialize_with_count(
        epicentres.groupBy(*POINT_COLUMNS)
        .agg(F.count("*").alias("events"), F.min("id").alias("first_id"))
        .withColumn("clique", linkage.clique())
    )
    non_core = _find_non_core_positions(
        positions, position_count, radius_km, min_neighbours
    )

    core = materialize(positions.join(non_core, join_keys, "left_anti"))
    cliques, clique_count = materialize_with_count(
        core.groupBy("clique").agg(F.min("first_id").alias("first_id"))
    )
    cliques = materialize(with_component(cliques, "clique", linkage.links(core)))
    cluster_ids = cliques.groupBy("component").agg(
        F.min("first_id").alias("cluster_id")
    )
    clique_clusters = lookup_join(
        cliques, cluster_ids, clique_count, ["component"]
    ).select("clique", "cluster_id")
    core = materialize(
        lookup_join(core, clique_clusters, clique_count, ["clique"]).select(
            *POINT_COLUMNS, "cluster_id"
        )
    )

    border = join_within_radius(
        add_probe_prefix(non_core), core, radius_km, _NON_CORE_CELL_RADII
    )
    border = border.groupBy(*PROBE_COLUMNS).agg(F.min("cluster_id"))
    clustered = core.withColumn("role", F.lit("core")).union(
        border.withColumn("role", F.lit("border"))
    )
    return lookup_join(epicentres, clustered, position_count, join_keys, "left").select(
        "id", F.coalesce("role", F.lit("noise")).alias("role"), "cluster_id"
    )
