"""Seismic zones learned from the epicentres alone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismicspark.functions.coordinates import filter_located_events
from seismicspark.functions.sphere import EARTH_RADIUS_KM, POINT_COLUMNS, point_columns
from seismicspark.operators.proximity import point_cell_id
from seismicspark.session import materialize_with_count

_SUMMARY_CELL_KM = 400
_STARTS, _SUMMARY_STEPS = 8, 15
_CONVERGENCE_TOLERANCE = 0.002


def _nearest_zone(centres: np.ndarray) -> Column:
    """The index of the nearest centre, which is the one with the greatest point · centre - |centre|² / 2."""
    nearness = [
        " + ".join(
            f"{axis} * {weight!r}D"
            for axis, weight in zip(POINT_COLUMNS, centre.tolist())
        )
        + f" - {float(centre @ centre) / 2!r}D"
        for centre in centres
    ]
    scores = F.array(*map(F.expr, nearness))
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def _init_centres(
    cells: np.ndarray, weights: np.ndarray, zones: int, seed: int
) -> np.ndarray:
    """The best of several k-means++ starts (Arthur and Vassilvitskii, 2007), each settled on the cell summary."""
    chance = np.random.default_rng(seed)
    candidates = []

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centres) ** 2).sum(axis=2)

    for _ in range(_STARTS):
        centres, appeal = np.empty((0, len(POINT_COLUMNS))), weights
        while len(centres) < zones and appeal.any():
            centres = np.vstack(
                [centres, chance.choice(cells, p=appeal / appeal.sum())]
            )
            appeal = weights * squared_distances(centres).min(axis=1)
        for _ in range(_SUMMARY_STEPS):
            nearest = squared_distances(centres).argmin(axis=1)
            shares = weights * (nearest == np.unique(nearest)[:, None])
            centres = shares @ cells / shares.sum(axis=1, keepdims=True)
        candidates.append(centres)
    return min(
        candidates, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )


def _refine_centres(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Lloyd's steps over all points, until each centre is next to the mean of the points nearest to it."""
    while True:
        means = centres.copy()
        for zone, *mean in (
            points.groupBy(_nearest_zone(centres)).avg(*POINT_COLUMNS).collect()
        ):
            means[zone] = mean
        if np.linalg.norm(means - centres, axis=1).max() <= _CONVERGENCE_TOLERANCE:
            return centres
        centres = means


def cluster_epicentres(events: DataFrame, zones: int = 20, seed: int = 1) -> DataFrame:
    """Each event's `zone` and that zone's centre, by k-means over the epicentres on the unit sphere.

    Every step of k-means is a pass over all events, so a good start matters. It is worked out from the weighted
    centroids of 400 km cells, of which the Earth has under 5,000; after that a pass or two usually suffice.
    """
    epicentres = filter_located_events(events).select("id", *point_columns())
    unit = [(F.col(axis) / EARTH_RADIUS_KM).alias(axis) for axis in POINT_COLUMNS]
    points, count = materialize_with_count(
        epicentres.select(
            "id", point_cell_id(POINT_COLUMNS, _SUMMARY_CELL_KM).alias("cell"), *unit
        )
    )

    centres = np.zeros((1, len(POINT_COLUMNS)))
    if count:
        # Sorting and cutting off the last digits make the seeded start the same on any cluster.
        cells = (
            points.groupBy("cell")
            .agg(*[F.round(F.avg(axis), 9) for axis in POINT_COLUMNS], F.count("*"))
            .drop("cell")
        )
        summary = np.array(sorted(cells.collect()))
        centres = _refine_centres(
            points, _init_centres(summary[:, :-1], summary[:, -1], zones, seed)
        )

    centre = [
        F.get(F.lit(values.tolist()), F.col("zone")).alias(f"centre_{axis}")
        for axis, values in zip(POINT_COLUMNS, centres.T)
    ]
    return points.withColumn("zone", _nearest_zone(centres)).select(
        "id", "zone", *centre
    )
