"""Probabilistic seismic hazard at building sites, after Cornell (1968), from gridded seismicity.

Independent earthquakes are assumed to recur as a Poisson process at their observed locations. Two magnitude models are
weighted equally: a truncated Gutenberg-Richter law scaled to the local event count, and recurrence of each earthquake
at its observed magnitude. The first captures the hazard in areas with many small events, and the second that of a large
event in a low-seismicity area. Faults are not modelled and soil is represented only by its class, so the curves are for
comparing candidate sites and do not replace a site study.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismicspark.functions.columns import clamp
from seismicspark.functions.coordinates import (
    EPICENTRE_COLUMNS,
    MAX_DEPTH_KM,
    grid_cell_columns,
    has_valid_epicentre,
)
from seismicspark.functions.sphere import (
    EARTH_RADIUS_KM,
    POINT_COLUMNS,
    PROBE_COLUMNS,
    chord_km,
    min_chord_to_box,
    min_max_aggregates,
)
from seismicspark.operators.proximity import point_cell_id
from seismicspark.operators.skew import explode_salts, salt_count_sql
from seismicspark.seismology import aftershocks
from seismicspark.seismology.selections import observed_earthquakes
from seismicspark.session import core_count, materialize, materialize_measured
from seismicspark.sites.designs import (
    DEFAULT_SOIL_CLASS,
    soil_intensity_increment,
    with_designs,
)
from seismicspark.sites.distance_bins import NUM_BINS, LOG_BIN_WIDTH, DistanceBins
from seismicspark.sites.positions import join_to_sites, build_site_probes

# Minimum magnitude of engineering significance.
MIN_MAGNITUDE = 4.0
# Sentinel for a source's magnitude in tenths: its magnitudes follow the Gutenberg-Richter distribution.
ANY_SIZE = 0
# Approximate number of site positions and sources that a task holds in memory at a time.
SITES_PER_BLOCK = 2_000
SOURCES_PER_BLOCK = 30_000

_RECURRENCE_WEIGHT = 0.5
_SOURCE_SIDE_KM = 10
# Completeness is estimated from the smallest area with enough events: a 10-degree tile, a 30-degree tile or the globe.
_TILE_DEGREES, _TILES_ACROSS = 10, (1, 3, 36)
_MIN_COMPLETENESS_EVENTS = 50
_DEFAULT_DEPTH_KM = 10.0
# Prior pseudo-count that shrinks the b-value of a small catalog towards the worldwide value of 1.
_PRIOR_EVENTS = 25
_SOIL_KEYS = ["soil_class"]
# Sites are grouped into at most 64 cubic regions, and each source is replicated to the regions within its range.
_REGION_SIDE_KM = 3_200
_BLOCK_KEYS = ["region", "site_part", "source_part"]
_PAIRS_PER_TASK = 500_000_000
_PROBE_BATCH_SIZE = 4


@dataclass(frozen=True)
class SourceModel:
    sources: DataFrame
    """Points with a `depth`, a magnitude in `tenths` or `ANY_SIZE`, and their `annual_rate` from `MIN_MAGNITUDE` up."""
    b_value: float
    max_magnitude: float


def fit_sources(
    events: DataFrame, as_of: date, max_magnitude: float | None = None
) -> SourceModel:
    """Fit annual source rates on a 10 km grid from the full declustered catalog.

    Detection thresholds vary by network, so the Gutenberg-Richter law is scaled to the events at or above each area's
    modal 0.1-magnitude bin, with a single maximum-likelihood b-value (Aki, 1965). It is truncated at `max_magnitude`,
    which defaults to the largest observed magnitude plus 0.5, with a minimum of 8.
    """
    earthquakes, period = observed_earthquakes(events, as_of)
    tenths = F.col("tenths")
    centroid_aggs = [F.avg(name).alias(name) for name in (*POINT_COLUMNS, "depth")]
    mainshocks, max_tenths = materialize_measured(
        aftershocks.find_independent_events(earthquakes).select(
            *POINT_COLUMNS,
            *grid_cell_columns(_TILE_DEGREES),
            point_cell_id(POINT_COLUMNS, _SOURCE_SIDE_KM).alias("source"),
            F.floor(F.col("mag") * 10 + 0.5).alias("tenths"),
            clamp(F.coalesce("depth", F.lit(_DEFAULT_DEPTH_KM)), 0, MAX_DEPTH_KM).alias(
                "depth"
            ),
        ),
        F.max(tenths),
    )
    # Safe to broadcast: there are only 648 tiles.
    complete_catalog = mainshocks.join(
        F.broadcast(_estimate_completeness_magnitude(mainshocks)), ["cell_y", "cell_x"]
    ).where("tenths >= lowest")
    threshold = (F.col("lowest") - 0.5) / 10
    cells = complete_catalog.groupBy("source", "lowest").agg(
        F.count("*").alias("events"),
        F.sum(tenths / 10 - threshold).alias("excess"),
        *centroid_aggs,
    )
    cells, (event_count, total_excess) = materialize_measured(
        cells, F.struct(F.sum("events"), F.sum("excess"))
    )

    log10_e = math.log10(math.e)
    b_value = (
        log10_e
        * ((event_count or 0) + _PRIOR_EVENTS)
        / ((total_excess or 0) + _PRIOR_EVENTS * log10_e)
    )
    scaled_count = (
        F.col("events")
        * F.pow(10.0, -b_value * (MIN_MAGNITUDE - threshold))
        * (1 - _RECURRENCE_WEIGHT)
    )
    gutenberg_richter_sources = cells.select(
        *POINT_COLUMNS,
        "depth",
        F.lit(ANY_SIZE).alias("tenths"),
        scaled_count.alias("events"),
    )
    observed_sources = mainshocks.where(tenths >= 10 * MIN_MAGNITUDE).groupBy(
        "source", "tenths"
    )
    observed_sources = observed_sources.agg(
        (F.count("*") * _RECURRENCE_WEIGHT).alias("events"), *centroid_aggs
    ).drop("source")
    sources = (
        gutenberg_richter_sources.unionByName(observed_sources)
        .withColumn("annual_rate", F.col("events") / period.years)
        .drop("events")
    )
    return SourceModel(
        sources, b_value, max_magnitude or max(8.0, (max_tenths or 0) / 10 + 0.5)
    )


def _estimate_completeness_magnitude(mainshocks: DataFrame) -> DataFrame:
    """Estimate each tile's completeness magnitude (`lowest`, in tenths), using `MIN_MAGNITUDE` if the catalog is too small."""
    histogram = mainshocks.groupBy("cell_y", "cell_x", "tenths").count()
    histogram = histogram.withColumn("across", F.explode(F.lit(list(_TILES_ACROSS))))
    histogram = histogram.withColumn(
        "area",
        F.expr("array(across, (cell_y + 9) div across, (cell_x + 18) div across)"),
    )
    modal_bins = (
        histogram.groupBy("area", "tenths")
        .agg(F.sum("count").alias("count"))
        .groupBy("area")
        .agg(
            F.expr(
                f"if(sum(count) >= {_MIN_COMPLETENESS_EVENTS}, min_by(tenths, (-count, tenths)), NULL) AS fullest"
            )
        )
    )
    smallest_area_mode_sql = "min_by(fullest, if(fullest IS NULL, NULL, across))"
    completeness_tenths = F.expr(
        f"coalesce({smallest_area_mode_sql}, {round(10 * MIN_MAGNITUDE)}) AS lowest"
    )
    return (
        histogram.join(modal_bins, "area")
        .groupBy("cell_y", "cell_x")
        .agg(completeness_tenths)
    )


def exceedance_probability(
    intensity: float, hypocentral_km: np.ndarray, magnitudes: np.ndarray
) -> np.ndarray:
    """Return the probability that shaking from one earthquake exceeds `intensity`, by magnitude and distance.

    Modified Mercalli intensity is normally distributed about the hypocentral-distance equation of Allen, Wald and
    Worden (2012), from which the coefficients are taken.
    """
    magnitude = magnitudes[:, None]
    distance = hypocentral_km
    saturation_km = -0.209 + 2.042 * np.exp(magnitude - 5)
    mean = 2.085 + 1.428 * magnitude - 1.402 * np.log(np.hypot(distance, saturation_km))
    mean += 0.078 * np.log(np.maximum(distance, 50) / 50)
    stddev = 0.82 + 0.37 / (1 + (distance / 22.9) ** 2)
    return (
        np.vectorize(math.erfc, otypes=[float])(
            (intensity - mean) / (stddev * math.sqrt(2))
        )
        / 2
    )


def source_exceedance_probability(
    model: SourceModel,
    magnitude_tenths: int,
    intensity: float,
    hypocentral_km: np.ndarray,
) -> np.ndarray:
    """Return the `exceedance_probability` at each distance for one earthquake from a source."""
    if magnitude_tenths != ANY_SIZE:
        return exceedance_probability(
            intensity, hypocentral_km, np.array([magnitude_tenths / 10])
        )[0]
    edges = np.linspace(MIN_MAGNITUDE, model.max_magnitude, 51)
    weights = -np.diff(10 ** (-model.b_value * edges))
    return (
        weights
        / weights.sum()
        @ exceedance_probability(
            intensity, hypocentral_km, (edges[:-1] + edges[1:]) / 2
        )
    )


def _build_probability_table(
    model: SourceModel,
    magnitude_bins: Sequence[int],
    intensities: Sequence[int],
    soil_class: str,
    min_probability: float,
) -> np.ndarray:
    """Tabulate `source_exceedance_probability` for one soil class, with negligible probabilities set to zero.

    The table is indexed by magnitude bin (at most 62), distance bin and intensity.
    """
    bin_km = np.expm1((np.arange(NUM_BINS) + 0.5) * LOG_BIN_WIDTH)
    soil_increment = soil_intensity_increment(soil_class)
    by_level = [
        [
            source_exceedance_probability(model, tenths, level - soil_increment, bin_km)
            for tenths in magnitude_bins
        ]
        for level in intensities
    ]
    probabilities = np.stack(by_level, axis=2)
    return probabilities * (
        probabilities[:, :, [np.argmin(intensities)]] >= min_probability
    )


def _cutoff_chords(probabilities: np.ndarray) -> np.ndarray:
    """Return, per magnitude bin, the chord length beyond which a `_build_probability_table` result is all zero."""
    cutoff_bins = (probabilities.any(axis=2) * np.arange(1, NUM_BINS + 1)).max(axis=1)
    return np.array([chord_km(km) for km in np.expm1(cutoff_bins * LOG_BIN_WIDTH)])


def _compute_exceedance_rates(
    probes: np.ndarray,
    sources: pd.DataFrame,
    probabilities: np.ndarray,
    binning: DistanceBins,
) -> np.ndarray:
    """Return annual exceedance rates by probe and intensity.

    `sources` must be sorted by `size`, their magnitude bin index in `probabilities`.
    """
    points = sources[list(POINT_COLUMNS)].to_numpy()
    magnitude_indices = sources["size"].to_numpy()
    bbox_offsets = points - points.clip(probes.min(axis=0), probes.max(axis=0))
    in_range = (
        np.linalg.norm(bbox_offsets, axis=1)
        <= _cutoff_chords(probabilities)[magnitude_indices]
    )
    points = points[in_range]
    magnitude_indices = magnitude_indices[in_range]
    squared_depths = sources["depth"].to_numpy()[in_range] ** 2
    annual_rates = sources["annual_rate"].to_numpy()[in_range]
    # The dot product of a probe with these vectors is the cosine of the angle that `distance_km` measures.
    directions = np.ascontiguousarray(
        2 * points.T / (EARTH_RADIUS_KM**2 + (points * points).sum(axis=1))
    )

    # Most sources in range are `ANY_SIZE`. They sort first, and are summed per distance bin before the table lookup.
    any_size_count = magnitude_indices.searchsorted(1)
    row_offsets = magnitude_indices[any_size_count:] * NUM_BINS
    table = probabilities.reshape(-1, probabilities.shape[2])
    rates = np.empty((len(probes), table.shape[1]))
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        for i, cosines in enumerate(
            probes[start : start + _PROBE_BATCH_SIZE] @ directions, start
        ):
            bins = binning.of(1 - cosines, squared_depths)
            rates[i] = (
                np.bincount(
                    bins[:any_size_count], annual_rates[:any_size_count], NUM_BINS
                )
                @ probabilities[0]
            )
            rates[i] += annual_rates[any_size_count:] @ table.take(
                row_offsets + bins[any_size_count:], axis=0
            )
    return rates


def _partition_into_blocks(
    positions: DataFrame, sources: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides into blocks of bounded size, so each position-source pair within `reach` occurs in exactly one."""

    def hash_bucket(num_buckets_col: str, columns: Sequence[str]) -> Column:
        return F.pmod(F.xxhash64(*columns), F.col(num_buckets_col)).cast("int")

    positions = positions.withColumn(
        "region", point_cell_id(PROBE_COLUMNS, _REGION_SIDE_KM)
    )
    regions = positions.withColumnsRenamed(
        dict(zip(PROBE_COLUMNS, POINT_COLUMNS))
    ).groupBy("region")
    regions = materialize(
        regions.agg(
            F.expr(salt_count_sql("count(*)", SITES_PER_BLOCK)).alias("site_parts"),
            *min_max_aggregates(),
        )
    )
    region_sources = (
        sources.withColumns(dict(zip(PROBE_COLUMNS, map(F.col, POINT_COLUMNS))))
        .join(F.broadcast(regions), min_chord_to_box() <= F.col("reach"))
        .select(*sources.columns, "region", "site_parts")
    )
    source_parts = F.expr(salt_count_sql("count(*)", SOURCES_PER_BLOCK)).alias(
        "source_parts"
    )
    salt_counts, block_count = materialize_measured(
        region_sources.groupBy("region", "site_parts").agg(source_parts),
        F.expr("sum(site_parts * source_parts)"),
    )
    positions = positions.join(F.broadcast(salt_counts), "region").withColumn(
        "site_part", hash_bucket("site_parts", PROBE_COLUMNS)
    )
    positions = positions.withColumn("source_part", explode_salts("source_parts"))
    region_sources = region_sources.join(
        F.broadcast(salt_counts), ["region", "site_parts"]
    )
    region_sources = region_sources.withColumn(
        "source_part", hash_bucket("source_parts", sources.columns)
    )
    region_sources = region_sources.withColumn(
        "site_part", explode_salts("site_parts")
    ).drop("reach")

    # Spark sizes tasks by input bytes, which gives too few partitions for CPU-bound pairwise comparisons.
    max_pairs = (block_count or 0) * SITES_PER_BLOCK * SOURCES_PER_BLOCK
    num_partitions = max(core_count(sources.sparkSession), max_pairs // _PAIRS_PER_TASK)
    sides = [
        side.drop("site_parts", "source_parts") for side in (positions, region_sources)
    ]
    return tuple(side.repartition(num_partitions, *_BLOCK_KEYS) for side in sides)


def hazard_curves(
    sites: DataFrame,
    model: SourceModel,
    designs: DataFrame | None = None,
    intensities: Sequence[int] = (5, 6, 7, 8, 9),
    min_probability: float = 1e-5,
) -> DataFrame:
    """Return the annual exceedance rate and design-life exceedance probability per valid site and intensity.

    `with_designs` assigns each site's soil class and design life; both are included in the result.

    A source is ignored beyond the distance at which the probability of one of its earthquakes exceeding the lowest
    intensity falls below `min_probability`. For a very large earthquake, this range covers the globe. A rate is
    therefore underestimated by at most `min_probability` times the combined rate of all sources.
    """
    sources, magnitude_bins = materialize_measured(
        model.sources, F.collect_set("tenths")
    )
    magnitude_bins, levels = sorted({ANY_SIZE, *magnitude_bins}), list(
        map(str, intensities)
    )
    sites = with_designs(
        sites.where(has_valid_epicentre()).select("site_id", *EPICENTRE_COLUMNS),
        designs,
    )
    sites, soil_classes = materialize_measured(sites, F.collect_set("soil_class"))
    tables = {
        soil: _build_probability_table(
            model, magnitude_bins, intensities, soil, min_probability
        )
        for soil in soil_classes or [DEFAULT_SOIL_CLASS]
    }
    broadcast_tables = sites.sparkSession.sparkContext.broadcast(tables)

    def compute_block_rates(
        probes: pd.DataFrame, block_sources: pd.DataFrame
    ) -> pd.DataFrame:
        block_sources = block_sources.sort_values("size")
        binning = DistanceBins()
        points = probes[list(PROBE_COLUMNS)].to_numpy()
        totals = np.zeros((len(probes), len(levels)))
        for soil, row_indices in probes.groupby("soil_class").indices.items():
            totals[row_indices] = _compute_exceedance_rates(
                points[row_indices],
                block_sources,
                broadcast_tables.value[soil],
                binning,
            )
        return probes[[*EPICENTRE_COLUMNS, *_SOIL_KEYS]].assign(
            **dict(zip(levels, totals.T))
        )

    magnitude_index = (
        F.array_position(F.lit(magnitude_bins), F.col("tenths")) - 1
    ).cast("int")
    cutoff_chord = F.lit(
        np.max([_cutoff_chords(table) for table in tables.values()], axis=0).tolist()
    )[magnitude_index]
    positions, sources = _partition_into_blocks(
        materialize(build_site_probes(sites, _SOIL_KEYS)),
        sources.select(
            *POINT_COLUMNS,
            "depth",
            "annual_rate",
            magnitude_index.alias("size"),
            cutoff_chord.alias("reach"),
        ),
    )
    schema = sites.select(
        *EPICENTRE_COLUMNS, *_SOIL_KEYS, *[F.lit(0.0).alias(level) for level in levels]
    ).schema
    rates = (
        positions.groupBy(*_BLOCK_KEYS)
        .cogroup(sources.groupBy(*_BLOCK_KEYS))
        .applyInPandas(compute_block_rates, schema)
        .groupBy(*EPICENTRE_COLUMNS, *_SOIL_KEYS)
        .agg(*[F.sum(level).alias(level) for level in levels])
    )
    design_cols = [*_SOIL_KEYS, "design_life_years"]
    curves = join_to_sites(sites, rates, "left", _SOIL_KEYS).unpivot(
        ["site_id", *design_cols], levels, "level", "rate"
    )
    rate = F.coalesce("rate", F.lit(0.0))
    return curves.select(
        "site_id",
        F.col("level").cast("int").alias("intensity"),
        rate.alias("annual_rate"),
        (0.0 - F.expm1(-rate * F.col("design_life_years"))).alias(
            "exceedance_probability"
        ),
        F.try_divide(F.lit(1.0), rate).alias("return_period_years"),
        *design_cols,
    )
