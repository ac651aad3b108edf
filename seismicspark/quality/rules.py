"""Validation rules shared by the quality report, the quarantine and the live monitor.

Each predicate is true for an invalid value. Valid ranges are inclusive, and nulls are not flagged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seismicspark.functions.coordinates import has_valid_epicentre
from seismicspark.functions.measures import is_plausible_magnitude


def bad_magnitude(column: str = "mag") -> Column:
    return ~is_plausible_magnitude(column)


def bad_significance(column: str = "sig") -> Column:
    return ~F.col(column).between(0, 1000)


def bad_tsunami_flag(column: str = "tsunami") -> Column:
    return ~F.col(column).isin(0, 1)


def bad_position() -> Column:
    """Flag an out-of-range latitude or longitude, or a negative depth."""
    return ~has_valid_epicentre() | (F.col("depth") < 0)
