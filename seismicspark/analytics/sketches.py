"""Approximate aggregations using mergeable sketches, where an exact result would shuffle every event."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismicspark.functions.columns import case_when, all_not_null
from seismicspark.functions.coordinates import LOCATION_COLUMNS, with_position
from seismicspark.functions.text import filter_events_with_region
from seismicspark.functions.times import utc_month
from seismicspark.models.facts import counted_events

LOCATION_SKETCH_SCHEMA = "net string, month_start date, row_count bigint, sketch binary"

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14
# A percentile's rank error is at most the value count divided by this accuracy.
_QUANTILE_ACCURACY = 2_000
_MERGE_GROUPS = 256


def _serialize_location() -> Column:
    """Serialize a non-null coordinate triple to a unique string that round-trips losslessly."""
    return F.concat_ws(" ", *LOCATION_COLUMNS)


def build_location_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of locations per network and month (`LOCATION_SKETCH_SCHEMA`)."""
    valid_events = with_position(events.filter(all_not_null("net", "time"))).filter(
        all_not_null(*LOCATION_COLUMNS)
    )
    return valid_events.groupBy("net", utc_month("time").alias("month_start")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64(*LOCATION_COLUMNS), _REGISTER_BITS).alias("sketch"),
    )


def estimate_distinct_locations(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct locations per network and month, per network, per month and overall."""
    merged = sketches.cube("net", "month_start").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("locations"),
    )
    levels = {
        "net_month": all_not_null("net", "month_start"),
        "net": all_not_null("net"),
        "month": all_not_null("month_start"),
    }
    return merged.select(case_when(levels, otherwise="all").alias("level"), "*")


def estimate_region_quantiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of magnitude, significance and depth for each region."""
    measures = with_position(filter_events_with_region(counted_events(events))).select(
        "region",
        F.col("mag").alias("magnitude"),
        F.col("sig").cast("double").alias("significance"),
        "depth",
    )
    percentiles = F.percentile_approx("value", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        measures.unpivot("region", None, "measure", "value")
        .filter(all_not_null("value"))
        .groupBy("region", "measure")
        .agg(
            F.count("*").alias("value_count"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ],
        )
    )


def find_frequent_locations(events: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return every location whose share of rows is at least `min_support`, and none below half of that.

    A Misra-Gries frequent-items sketch uses a fixed number of counters, avoiding an exact count per location.
    Its error is at most 2.7 / `num_counters` of the rows, under a quarter of `min_support`, and the threshold is
    midway between the two guaranteed bounds. Sketches are merged in two stages so no task receives all of them.
    """
    num_counters = math.ceil(12 / min_support)
    partial_sketches = (
        with_position(events)
        .filter(all_not_null(*LOCATION_COLUMNS))
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(
            F.count("*").alias("rows"),
            F.call_function(
                "approx_top_k_accumulate", _serialize_location(), F.lit(num_counters)
            ).alias("sketch"),
        )
    )
    # Group by a constant so that empty input returns no rows instead of raising an error.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
        ).alias("sketch"),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_support))
    )
    frequent_items = merged.select("total_rows", F.inline(top_items)).filter(
        F.col("count") >= 0.75 * min_support * F.col("total_rows")
    )
    return frequent_items.select(
        *[
            F.split("item", " ")[index].cast("double").alias(name)
            for index, name in enumerate(LOCATION_COLUMNS)
        ],
        F.col("count").alias("estimated_count"),
        "total_rows",
    )
