"""Build the full star schema as DataFrames without persisting it."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from seismicspark.models import dimensions, facts


def get_mart_builders(
    staged: DataFrame, run_date: date
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each of the five marts. Staging is their only dependency, so they can run in parallel."""
    return {
        "dim_date": partial(dimensions.date_dimension, staged.sparkSession, run_date),
        "dim_location": partial(dimensions.location_dimension, staged),
        "dim_source": partial(dimensions.source_dimension, staged),
        "fact_earthquakes": partial(facts.event_facts, staged),
        "fct_earthquake_daily_stats": partial(facts.daily_stats, staged),
    }


def build_marts(staged: DataFrame, run_date: date) -> dict[str, DataFrame]:
    return {
        name: build() for name, build in get_mart_builders(staged, run_date).items()
    }
