"""Identify duplicate records of the same earthquake, which the marts would otherwise count more than once."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismicspark.functions.columns import descending_sort_key, all_not_null
from seismicspark.functions.coordinates import filter_located_events
from seismicspark.functions.sphere import (
    add_probe_prefix,
    distance_m,
    min_max_aggregates,
    point_columns,
)
from seismicspark.functions.text import split_distinct_items
from seismicspark.operators.graph import connected_components
from seismicspark.operators.neighbours import build_radius_search
from seismicspark.operators.proximity import Grid, proximity_join
from seismicspark.operators.skew import lookup_join
from seismicspark.session import materialize


def find_duplicate_reports(
    events: DataFrame, max_gap_ms: int = 16_000, radius_km: float = 100
) -> DataFrame:
    """Return pairs of events from different networks that are close enough in time and space to be duplicates."""
    reports = materialize(
        filter_located_events(events.filter(all_not_null("time", "net"))).select(
            "id", "net", "mag", "time", *point_columns()
        )
    )
    earliest = f"probe_time - {max_gap_ms}"
    latest = f"probe_time + {max_gap_ms}"
    radius_search = build_radius_search(radius_km, reports.columns)
    # Ordering the two networks emits each pair once, and allows a single-network swarm to be pruned entirely.
    duplicate_search = replace(
        radius_search,
        matches=F.expr(f"probe_net < net AND time BETWEEN {earliest} AND {latest}")
        & radius_search.matches,
        may_match=F.expr(
            f"probe_net < net AND max_time >= {earliest} AND min_time <= {latest}"
        )
        & radius_search.may_match,
        summary=min_max_aggregates(["time"]),
        kept_apart=["net"],
    )
    grid = Grid([8 * radius_km], [16 * max_gap_ms])
    pairs = proximity_join(
        grid,
        grid.cover(add_probe_prefix(reports), radius_km, (earliest, latest)),
        grid.place(reports),
        duplicate_search,
    )
    return pairs.withColumn("distance_m", distance_m()).selectExpr(
        "least(probe_id, id) AS id_a",
        "greatest(probe_id, id) AS id_b",
        "abs(time - probe_time) AS gap_ms",
        "distance_m",
        "if(probe_id < id, mag - probe_mag, probe_mag - mag) AS magnitude_gap",
    )


def explode_alias_ids(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode `ids` into one row per event and alias (`name`), excluding the event's own `id`."""
    aliases = events.select(
        "id", *extra_columns, F.explode(split_distinct_items("ids")).alias("name")
    )
    return aliases.filter(F.col("name") != F.col("id"))


def resolve_event_identities(events: DataFrame) -> DataFrame:
    """Group events that share an id or alias, directly or transitively, even through an alias with no row of its own.

    Each group is identified by its smallest id, and its most recently updated row is the preferred record. Most
    events have no aliases and are left out of the graph.
    """
    labels, label_count = connected_components(explode_alias_ids(events).toDF("a", "b"))
    linked_events = materialize(
        lookup_join(
            events.select("id", "updated"),
            labels.toDF("id", "component"),
            label_count,
            ["id"],
        )
    )
    groups = linked_events.groupBy("component").agg(
        F.min("id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.min_by("id", F.struct(descending_sort_key(F.col("updated")), "id")).alias(
            "preferred_id"
        ),
    )
    members = lookup_join(linked_events, groups, label_count, ["component"])
    return (
        events.select("id")
        .join(members, "id", "left")
        .select(
            "id",
            F.coalesce("group_id", "id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.coalesce("preferred_id", "id").alias("preferred_id"),
        )
    )
