"""Review metrics for each network's automatic solutions. Input is `deliveries.delivered_events`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismicspark.functions.text import isin_ignore_case
from seismicspark.operators.ordered import exact_percentiles
from seismicspark.operators.skew import join_null_safe
from seismicspark.session import materialize
from seismicspark.sources.deliveries import ARRIVAL


def compute_review_latency(deliveries: DataFrame) -> DataFrame:
    """Compute per-network review counts, latency percentiles and mean absolute magnitude change for automatic solutions."""
    delivery = F.struct(*ARRIVAL, "mag", "net", "status")
    events = deliveries.groupBy("id").agg(
        F.min(delivery).alias("first"),
        F.min(F.when(isin_ignore_case("status", "reviewed"), delivery)).alias("review"),
    )
    latency_seconds = F.expr("bigint(review.received_at - first.received_at)")
    abs_mag_change = F.abs(F.col("review.mag") - F.col("first.mag"))
    histogram = materialize(
        events.filter(isin_ignore_case("first.status", "automatic"))
        .groupBy("first.net", latency_seconds.alias("seconds"))
        .agg(
            F.count("*").alias("events"),
            F.sum(abs_mag_change).alias("change"),
            F.count(abs_mag_change).alias("changes"),
        )
    )

    totals = histogram.groupBy("net").agg(
        F.sum("events").alias("event_count"),
        F.sum(F.when(F.col("seconds").isNotNull(), F.col("events")).otherwise(0)).alias(
            "reviewed_count"
        ),
        F.try_divide(F.sum("change"), F.sum("changes")).alias("avg_abs_change"),
    )
    latency_percentiles = exact_percentiles(
        histogram,
        ["net"],
        "seconds",
        "events",
        {"median_seconds": 50, "p90_seconds": 90},
    )
    return join_null_safe(totals, latency_percentiles, ["net"], "left").select(
        "net",
        "event_count",
        "reviewed_count",
        "median_seconds",
        "p90_seconds",
        "avg_abs_change",
    )
