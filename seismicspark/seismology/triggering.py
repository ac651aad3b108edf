"""A self-exciting space-time model, in which every earthquake can trigger others.

The earthquake rate at a given place and time is a stationary background rate plus a contribution from every earlier
earthquake. Following Marsan and Lengline (2008), the triggering kernel is a nonparametric histogram: each magnitude
class has an expected number of offspring per delay bin, distributed uniformly over each of four neighbourhoods.
Three are 3x3 groups of grid cells centred on the earthquake, and the fourth is the whole globe.

The background has one rate per 2-degree tile, plus a rate for each smaller cell that is persistently active.
Without those, a fault or geothermal field could only be modelled as triggering itself indefinitely.

The likelihood only needs each event's number of candidate parents per class, neighbourhood and delay bin. These are
differences of cumulative counts, so no pairwise join is needed. The model is fitted by expectation-maximisation
(EM), with one pass over the counts per iteration. The background rates are also a table, which is joined to the
stored counts without shuffling them.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import date
from itertools import count, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seismicspark.functions.columns import clamp
from seismicspark.functions.coordinates import grid_cell_columns
from seismicspark.functions.sphere import EARTH_RADIUS_KM
from seismicspark.functions.times import DAY_MS, utc_month, utc_time
from seismicspark.seismology.selections import Period, observed_earthquakes
from seismicspark.seismology.timelines import BLOCK_TILE_SQL, CountSpec, unpack_counts
from seismicspark.session import (
    core_count,
    materialize,
    materialize_bucketed,
    materialize_with_count,
    materialize_measured,
    short_lived_intermediates,
)

log = logging.getLogger(__name__)

# Histogram bins: lower bounds of all magnitude classes except the lowest, neighbourhood cell sizes, and delay edges.
CLASS_MAGNITUDES = (3, 4, 5, 6, 7)
CELL_DEGREES = (0.03125, 0.125, 1.0)
DELAY_DAYS = (0, 0.1, 1, 10, 100)
# Sizes of the nested zones that can have a background rate. The largest zones (tiles) always have one.
ZONE_DEGREES = (0.0625, 0.25, 1.0, 2.0)

_PERSISTENT_MONTHS = 6
# Longer delays are indistinguishable from the background, so they are extrapolated with Omori's law: each further
# tenfold delay bin, up to the age of the catalog, has this fraction of the previous bin's offspring.
_TAIL_SHARE = 0.3
_EVENTS_PER_TASK = 100_000

_CLASSES = len(CLASS_MAGNITUDES) + 1
_SCALES = len(CELL_DEGREES) + 1
_ZONES = range(len(ZONE_DEGREES))
_PATCH_COLUMNS = round(360 / ZONE_DEGREES[0])


@dataclass(frozen=True)
class Kernel:
    delay_days: tuple[float, ...]
    offspring: np.ndarray
    """Expected number of direct offspring per earthquake, by neighbourhood, delay bin and parent magnitude class."""

    def rates(self, events: pa.RecordBatch) -> np.ndarray:
        """Return each histogram bin's contribution to the rate at each event, per km^2 per day."""
        latitude = events["latitude"].to_numpy()
        globe_area = np.full(len(latitude), 4 * math.pi * EARTH_RADIUS_KM**2)
        areas = np.stack(
            [
                *[cell_area_km2(latitude, size, margin=1) for size in CELL_DEGREES],
                globe_area,
            ],
            axis=1,
        )
        cumulative_counts = unpack_counts(
            events["packed"], self.offspring.size
        ).reshape(-1, *self.offspring.shape)
        density = (
            -np.diff(cumulative_counts, axis=2, append=0)
            / areas[:, :, None, None]
            / np.diff(self.delay_days)[:, None]
        )
        return (density * self.offspring).reshape(len(latitude), -1)


@dataclass(frozen=True)
class TriggeringModel:
    kernel: Kernel
    background: DataFrame
    """One row per `patch` (the smallest zone), with the rate of each enclosing zone per km^2 per day."""
    blocks: DataFrame
    """Mapping from each `block` of stored events to its `tile`."""

    def with_background(self, events: DataFrame) -> DataFrame:
        """Add the background rate as `steady`. The only join key is `block`, so the events are not shuffled."""
        # Unpacking the counts would stop Spark from recognising that the events are bucketed by block.
        events = events.drop("earlier")
        patch_rate = F.struct("patch", sum(F.col(f"rate_{level}") for level in _ZONES))
        tile_rates = self.background.groupBy(_tile_id()).agg(
            F.map_from_entries(F.collect_list(patch_rate)).alias("steady")
        )
        block_rates = self.blocks.join(tile_rates.hint("shuffle_hash"), "tile").drop(
            "tile"
        )
        return events.join(block_rates.hint("shuffle_hash"), "block").withColumn(
            "steady", F.expr("steady[patch]")
        )


def cell_area_km2(latitude: np.ndarray, degrees: float, margin: int = 0) -> np.ndarray:
    """Return the area of the grid cell at each latitude, padded by `margin` cells on every side."""
    south = np.minimum(np.floor(latitude / degrees) * degrees, 90 - degrees)
    edge_sines = np.sin(
        np.radians(
            np.clip([south - margin * degrees, south + (margin + 1) * degrees], -90, 90)
        )
    )
    return (
        EARTH_RADIUS_KM**2
        * math.radians((2 * margin + 1) * degrees)
        * (edge_sines[1] - edge_sines[0])
    )


def delay_bin_edges(period: Period) -> tuple[float, ...]:
    """Return `DELAY_DAYS`, extended by factors of ten until the last edge covers the whole period."""
    edges = DELAY_DAYS
    while edges[-1] * DAY_MS < period.end_ms - period.start_ms:
        edges += (10 * edges[-1],)
    return edges


def count_parents(earthquakes: DataFrame, period: Period) -> DataFrame:
    """Add `earlier`: counts of events older than each delay edge except the last, by neighbourhood, edge and class.

    Also adds `packed` (the same counts in binary form), each event's `patch`, and `block` (the bucketing key).
    """
    size_class = sum(
        (F.col("mag") >= magnitude).cast("int") for magnitude in CLASS_MAGNITUDES
    )
    events = earthquakes.select(
        "id", "mag", "time", "latitude", "longitude", size_class.alias("size_class")
    )
    events, event_count = materialize_with_count(events)
    num_partitions = max(
        core_count(events.sparkSession), event_count // _EVENTS_PER_TASK
    )

    delays_ms = [round(days * DAY_MS) for days in delay_bin_edges(period)[:-1]]
    global_spec = CountSpec(
        delays_ms, period.end_ms, _CLASSES, np.min_scalar_type(event_count)
    )
    global_events = events.withColumns(
        dict.fromkeys(["tile", "row", "column"], F.lit(0))
    )
    parent_counts = global_spec.count(
        global_events.withColumn("packed", F.lit(b"")), global_events, num_partitions
    )

    finest = CELL_DEGREES[0]
    coarsest = CELL_DEGREES[-1]
    local_spec = replace(
        global_spec,
        columns=round(360 / finest),
        scales=[round(size / finest) for size in CELL_DEGREES],
    )
    cell_columns = dict(zip(["row", "column"], _cell_indices(finest)))
    (row, column), tile_width, grid_width = (
        _cell_indices(coarsest),
        round(ZONE_DEGREES[-1] / coarsest),
        round(360 / coarsest),
    )
    neighbour_tiles = [
        F.floor((row + north) / tile_width) * (grid_width // tile_width)
        + F.floor(F.pmod(column + east, F.lit(grid_width)) / tile_width)
        for north, east in product((-1, 0, 1), repeat=2)
    ]
    marks = events.withColumns(cell_columns).withColumn(
        "tile", F.explode(F.array_distinct(F.array(*neighbour_tiles)))
    )
    row, column = _cell_indices(ZONE_DEGREES[0])
    parent_counts = parent_counts.drop("block").withColumns(
        {**cell_columns, "patch": row.cast("long") * _PATCH_COLUMNS + column}
    )
    parent_counts = local_spec.count(
        parent_counts.withColumn("tile", _tile_id()),
        marks.filter("tile >= 0"),
        num_partitions,
    )
    num_bins = _SCALES * len(delays_ms) * _CLASSES

    @F.arrow_udf("array<bigint>")
    def unpack_to_array(packed: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(packed) + 1) * num_bins,
            unpack_counts(packed, num_bins).ravel(),
        )

    return materialize_bucketed(
        parent_counts.drop(*cell_columns), num_partitions, "block"
    ).withColumn("earlier", unpack_to_array("packed"))


def _cell_indices(degrees: float) -> tuple[Column, Column]:
    """Return the zero-based row and column of an event's grid cell."""
    row, column = grid_cell_columns(degrees)
    return row + round(90 / degrees), column + round(180 / degrees)


def _zone_indices(level: int) -> tuple[Column, Column]:
    """Return the zero-based row and column of the zone containing a `patch` at the given level."""
    zone_width = round(ZONE_DEGREES[level] / ZONE_DEGREES[0])
    return F.expr(f"patch div {_PATCH_COLUMNS * zone_width}"), F.expr(
        f"(patch % {_PATCH_COLUMNS}) div {zone_width}"
    )


def _tile_id() -> Column:
    """Return the zero-based id of the tile (the largest zone) containing a `patch`."""
    row, column = _zone_indices(_ZONES[-1])
    return (row * round(360 / ZONE_DEGREES[-1]) + column).alias("tile")


def _zone_area(level: int) -> Column:
    degrees = ZONE_DEGREES[level]
    south = F.radians(_zone_indices(level)[0] * degrees - 90)
    step = math.radians(degrees)
    return EARTH_RADIUS_KM**2 * step * (F.sin(south + step) - F.sin(south))


def _zone_window(level: int) -> WindowSpec:
    """Return a window partitioned by zone. Partitions are small: even a tile has at most 1,024 patches."""
    return Window.partitionBy("tile", *_zone_indices(level))


def _initial_background(events: DataFrame, period: Period) -> DataFrame:
    """Compute the initial background rates by splitting each event's weight evenly across the zone levels."""
    patches = events.groupBy("patch").agg(
        F.count("*").alias("events"), F.collect_set(utc_month("time")).alias("months")
    )
    rate_columns = {}
    for level in _ZONES:
        rate = (
            F.sum("events").over(_zone_window(level))
            / len(ZONE_DEGREES)
            / _zone_area(level)
            / period.days
        )
        active_months = F.size(
            F.array_distinct(
                F.flatten(F.collect_list("months").over(_zone_window(level)))
            )
        )
        rate_columns[f"rate_{level}"] = (
            rate
            if level == _ZONES[-1]
            else rate * (active_months >= _PERSISTENT_MONTHS).cast("int")
        )
    return (
        patches.select("*", _tile_id())
        .repartition("tile")
        .withColumns(rate_columns)
        .select("patch", *rate_columns)
    )


def _parents_at_risk(events: DataFrame, period: Period) -> np.ndarray:
    """Count candidate parents by delay bin and class, weighting each by the fraction of the bin within the period."""
    days_left = (period.end_ms - F.col("time")) / DAY_MS
    weighted_counts = [
        F.sum(clamp((days_left - start) / (end - start), 0, 1))
        for start, end in pairwise(delay_bin_edges(period))
    ]
    at_risk = np.zeros((len(weighted_counts), _CLASSES))
    for size_class, *counts_by_delay in (
        events.groupBy("size_class").agg(*weighted_counts).collect()
    ):
        at_risk[:, size_class] = counts_by_delay
    return at_risk


def _estimate_productivity(
    offspring_totals: np.ndarray, at_risk: np.ndarray
) -> np.ndarray:
    """Estimate the offspring per parent. The last fitted delay bin and the tail after it are estimated jointly."""
    last_bin = len(DELAY_DAYS) - 2
    offspring = offspring_totals / np.maximum(at_risk, 1e-12)
    tail_weights = _TAIL_SHARE ** np.arange(len(at_risk) - last_bin)[:, None]
    exposure = np.maximum((tail_weights * at_risk[last_bin:]).sum(axis=0), 1e-12)
    offspring[:, last_bin:] = (
        tail_weights
        * offspring_totals[:, last_bin:].sum(axis=1, keepdims=True)
        / exposure
    )
    return offspring


def _run_em_step(
    model: TriggeringModel, events: DataFrame, at_risk: np.ndarray, days: float
) -> tuple[TriggeringModel, float]:
    """Run one EM iteration. Return the updated model and the events' mean log rate under the input `model`."""
    kernel = model.kernel

    def compute_sufficient_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield each event's inverse rate keyed by patch, and the batch totals under negative sentinel keys."""
        for batch in batches:
            triggered_rates = kernel.rates(batch)
            rate = batch["steady"].to_numpy() + triggered_rates.sum(axis=1)
            totals = np.concatenate(
                [[len(rate), np.log(rate).sum()], (1 / rate) @ triggered_rates]
            )
            keys = np.append(batch["patch"].to_numpy(), np.arange(-len(totals), 0))
            yield pa.record_batch({"patch": keys, "total": np.append(1 / rate, totals)})

    features = model.with_background(events).select(
        "patch", "latitude", "packed", "steady"
    )
    stats = (
        features.mapInArrow(compute_sufficient_stats, "patch long, total double")
        .groupBy("patch")
        .agg(F.sum("total").alias("total"))
    )
    rate_columns = {
        f"rate_{level}": F.col(f"rate_{level}")
        * F.sum("total").over(_zone_window(level))
        / _zone_area(level)
        / days
        for level in _ZONES
    }
    patches = stats.join(model.background.hint("merge"), "patch", "left").select(
        "*", _tile_id()
    )
    background, totals_json = materialize_measured(
        patches.repartition("tile").withColumns(rate_columns).drop("tile"),
        F.expr(
            "to_json(sort_array(collect_list(if(patch < 0, (patch, total), NULL))).total)"
        ),
    )
    event_count, log_rate_sum, *offspring_totals = json.loads(totals_json)
    offspring = _estimate_productivity(
        np.reshape(offspring_totals, kernel.offspring.shape), at_risk
    )
    updated_model = TriggeringModel(
        replace(kernel, offspring=offspring),
        background.filter("patch >= 0").drop("total"),
        model.blocks,
    )
    return updated_model, log_rate_sum / event_count


def fit(events: DataFrame, period: Period, tolerance: float = 1e-3) -> TriggeringModel:
    """Fit the model to the output of `count_parents` until the per-event log-likelihood gain is below `tolerance`.

    After each iteration the expected and observed event counts are equal, so the mean log rate tracks the likelihood.
    """
    at_risk = _parents_at_risk(events, period)
    # Start with about 0.1 expected offspring per event.
    offspring = _estimate_productivity(
        np.full((_SCALES, 1, 1), 0.1 / _SCALES / len(at_risk)) * at_risk, at_risk
    )
    background, patch_count = materialize_with_count(
        _initial_background(events, period)
    )
    blocks = materialize(
        events.select("block")
        .distinct()
        .selectExpr("block", f"{BLOCK_TILE_SQL} AS tile")
    )
    model = TriggeringModel(
        Kernel(delay_bin_edges(period), offspring), background, blocks
    )
    prev_log_likelihood = -math.inf
    for iteration in count() if patch_count else ():
        model, log_likelihood = _run_em_step(model, events, at_risk, period.days)
        log.info("Step %d: mean log rate %.5f", iteration, log_likelihood)
        if iteration > 1 and log_likelihood - prev_log_likelihood < tolerance:
            break
        prev_log_likelihood = log_likelihood
    return model


def score(model: TriggeringModel, events: DataFrame) -> DataFrame:
    """Compute each event's probability of having been triggered, expected offspring and local background rate.

    `events` must be those the model was fitted to. `background_rate` is in earthquakes per year per 10,000 km^2.
    """
    kernel = model.kernel

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            background_rate = batch["steady"].to_numpy()
            triggered_rate = kernel.rates(batch).sum(axis=1)
            offspring = kernel.offspring.sum(axis=(0, 1))[
                batch["size_class"].to_numpy()
            ]
            scores = [
                background_rate * 365.25 * 10_000,
                triggered_rate / (background_rate + triggered_rate),
                offspring,
            ]
            yield pa.record_batch(
                [*batch.select(event_columns).columns, *scores],
                [*event_columns, *score_columns],
            )

    event_columns = ["id", "magnitude", "event_time", "latitude", "longitude"]
    score_columns = ["background_rate", "triggered_probability", "expected_offspring"]
    events = model.with_background(events).withColumns(
        {"magnitude": F.col("mag"), "event_time": utc_time("time")}
    )
    schema = events.select(
        *event_columns,
        *[F.lit(None).cast("double").alias(name) for name in score_columns],
    ).schema
    return events.select(*event_columns, "size_class", "packed", "steady").mapInArrow(
        score_batches, schema
    )


def fit_and_score(events: DataFrame, as_of: date) -> DataFrame:
    """Fit the model to all natural earthquakes before `as_of`, and `score` each of them."""
    earthquakes, period = observed_earthquakes(events, as_of)
    with short_lived_intermediates(events.sparkSession) as materialize_result:
        parent_counts = count_parents(earthquakes, period)
        return materialize_result(score(fit(parent_counts, period), parent_counts))
