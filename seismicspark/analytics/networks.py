"""Contribution metrics across seismic networks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismicspark.functions.text import split_distinct_items
from seismicspark.operators.skew import join_null_safe


def compute_contributions(events: DataFrame) -> DataFrame:
    """Count events per authoring network, contributor and product, with their share of the authoring network's total.

    Most events share a few (`sources`, `types`) combinations, so rows are pre-aggregated before the lists are exploded.
    """
    list_counts = events.groupBy("net", "sources", "types").agg(
        F.count("*").alias("events")
    )
    contributions = (
        list_counts.withColumn(
            "contributor", F.explode_outer(split_distinct_items("sources"))
        )
        .withColumn("product", F.explode_outer(split_distinct_items("types")))
        .groupBy("net", "contributor", "product")
        .agg(F.sum("events").alias("event_count"))
    )
    network_totals = list_counts.groupBy("net").agg(F.sum("events").alias("net_events"))
    share = (F.col("event_count") / F.col("net_events")).alias("share")
    return join_null_safe(contributions, network_totals, ["net"]).select(
        *contributions.columns, share
    )
