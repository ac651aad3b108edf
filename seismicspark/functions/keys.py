"""Deterministic, hash-based surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seismicspark.functions.coordinates import LOCATION_COLUMNS

SOURCE_COLUMNS = ["net", "code"]


def surrogate_key(*exprs: str) -> Column:
    """Return the MD5 hash of columns or SQL expressions. Values are length-prefixed so the concatenation is unambiguous."""
    length_prefixed = [
        f"coalesce(octet_length(string({expr})) || ':' || string({expr}), '-')"
        for expr in exprs
    ]
    return F.expr(f"md5(concat({', '.join(length_prefixed)}))")


def location_key() -> Column:
    """Return the surrogate key for latitude, longitude and depth. Adding zero normalizes -0.0 to 0.0."""
    return surrogate_key(*[f"{name} + 0D" for name in LOCATION_COLUMNS])


def source_key() -> Column:
    """Return the surrogate key for network and event code."""
    return surrogate_key(*SOURCE_COLUMNS)
