"""Count the sites and projects within the impact radius of each strong earthquake.

Distinct project counts are not additive across groups of sites, so the spatial search is inverted: sites
are the probe side. In dense areas, a site whose radius covers an entire bounding box of events is counted once
for that box, and each event sums the counts of the boxes that contain it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismicspark.functions.coordinates import (
    EPICENTRE_COLUMNS,
    filter_located_events,
    has_valid_epicentre,
)
from seismicspark.functions.measures import is_plausible_magnitude
from seismicspark.functions.sphere import (
    PROBE_COLUMNS,
    TIE_TOLERANCE_KM,
    max_chord_to_box,
    chord_km,
    min_chord_to_box,
    distance_m,
    point_columns,
)
from seismicspark.operators.neighbours import build_radius_search
from seismicspark.operators.proximity import SearchResult, Grid, iter_search_results
from seismicspark.operators.skew import lookup_join, salted_join
from seismicspark.session import materialize, materialize_with_count

# Impact radius in kilometres, keyed by minimum magnitude.
IMPACT_RADIUS_KM = {4.5: 100, 6: 300, 7: 1000}

_CIRCLE_KEYS = [*EPICENTRE_COLUMNS, "reach_km"]


def _mark_covering(pairs: DataFrame, box: Sequence[str]) -> DataFrame:
    """Flag the site probes that cover an entire bounding box and cannot be the nearest to any event in it.

    Their projects are counted at box level, so the box's other probes for those projects get a null `project_id`
    to avoid double counting.
    """
    pairs = materialize(pairs)
    nearest_bounds = pairs.groupBy(*box).agg(
        (F.min(max_chord_to_box()) + TIE_TOLERANCE_KM).alias("nearest_within")
    )
    covers = (max_chord_to_box() <= chord_km(F.col("probe_reach"))) & (
        min_chord_to_box() > F.col("nearest_within")
    )
    flagged_pairs = salted_join(pairs, nearest_bounds, box).withColumn("covers", covers)

    join_keys = [*box, "project_id"]
    counted_projects = (
        flagged_pairs.filter("covers")
        .select(*join_keys)
        .distinct()
        .withColumn("is_counted", F.lit(True))
    )
    flagged_pairs = salted_join(
        flagged_pairs, counted_projects, join_keys, "left", counted=pairs
    )
    return flagged_pairs.withColumn(
        "project_id", F.expr("if(is_counted AND NOT covers, NULL, project_id)")
    )


def _count_sites_per_circle(finding: SearchResult) -> DataFrame:
    count_aggs = [
        F.expr("sum(sites) AS sites"),
        F.expr("count(DISTINCT project_id) AS projects"),
    ]
    if not finding.box_keys:
        nearest_site = F.min(F.struct(distance_m().alias("metres"), "site_id")).alias(
            "nearest"
        )
        return finding.rows.groupBy(*_CIRCLE_KEYS).agg(*count_aggs, nearest_site)
    box_counts = finding.rows.groupBy(*finding.box_keys).agg(*count_aggs)
    circle_counts = salted_join(finding.boxed_points, box_counts, finding.box_keys)
    return circle_counts.selectExpr(*_CIRCLE_KEYS, "sites", "projects", "NULL")


def impact_on_sites(events: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the site count, distinct project count and nearest site within each strong event's impact radius."""
    radius_km = F.greatest(
        *[
            F.when(F.col("mag") >= magnitude, km)
            for magnitude, km in IMPACT_RADIUS_KM.items()
        ]
    )
    strong_events = filter_located_events(
        events.filter(
            (F.col("mag") >= min(IMPACT_RADIUS_KM)) & is_plausible_magnitude()
        )
    )
    strong_events, event_count = materialize_with_count(
        strong_events.select(
            "id", "mag", *EPICENTRE_COLUMNS, radius_km.alias("reach_km")
        )
    )
    circles = (
        strong_events.select(*_CIRCLE_KEYS).distinct().select("*", *point_columns())
    )

    radii_sql = f"array({', '.join(map(str, IMPACT_RADIUS_KM.values()))})"
    site_probes = (
        sites.filter(has_valid_epicentre())
        .groupBy(*EPICENTRE_COLUMNS, "project_id")
        .agg(F.expr("count(*) AS sites"), F.expr("min(site_id) AS site_id"))
        .select(
            "project_id",
            "sites",
            "site_id",
            *point_columns(PROBE_COLUMNS),
            F.expr(f"explode({radii_sql}) AS probe_reach"),
        )
    )
    grid = Grid([2 * km for km in IMPACT_RADIUS_KM.values()])
    search = replace(
        build_radius_search(F.col("probe_reach"), circles.columns),
        narrow=_mark_covering,
        settled=F.col("covers"),
    )
    indexed_circles = grid.place(
        circles, band=f"int(array_position({radii_sql}, reach_km)) - 1"
    )
    partial_counts = map(
        _count_sites_per_circle,
        iter_search_results(
            grid, grid.cover(site_probes, "probe_reach"), indexed_circles, search
        ),
    )
    total_aggs = [
        F.expr("sum(sites) AS sites"),
        F.expr("sum(projects) AS projects"),
        F.expr("min(nearest) AS nearest"),
    ]
    impact = (
        reduce(DataFrame.union, partial_counts).groupBy(*_CIRCLE_KEYS).agg(*total_aggs)
    )
    return lookup_join(
        strong_events, impact, event_count, _CIRCLE_KEYS, "left"
    ).selectExpr(
        "id",
        "mag AS magnitude",
        "reach_km",
        "coalesce(sites, 0) AS site_count",
        "coalesce(projects, 0) AS project_count",
        "nearest.site_id AS nearest_site_id",
        "nearest.metres AS nearest_m",
    )
