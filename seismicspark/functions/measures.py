"""Magnitude arithmetic that is deterministic regardless of row order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGNITUDE_RANGE = (-2, 10)

_RISK_SCALE = 10_000


def to_decimal_sql(expr: str) -> str:
    """Return SQL that casts a double to decimal, so 2.3 - 2.0 is exactly 0.3. Absolute values >= 1e9 overflow to null."""
    return f"try_cast({expr} AS DECIMAL(27, 18))"


_RISK_UNITS_SQL = (
    f"rint(10 * coalesce(double(round({to_decimal_sql('mag')} * sig, 1)), mag * sig))"
)


def risk_index() -> Column:
    """Return magnitude * significance / 1,000, rounded half away from zero to four decimal places."""
    return F.expr(f"{_RISK_UNITS_SQL} / {_RISK_SCALE}")


def risk_units() -> Column:
    """Return the risk index in fixed-point units of 0.0001, or 0 if it is null.

    Integer values sum exactly in any order, and storing them as doubles avoids overflow.
    """
    return F.expr(f"coalesce({_RISK_UNITS_SQL}, 0)")


def risk_from_units(units: Column) -> Column:
    """Convert a sum of `risk_units` back to a risk index, treating null as 0."""
    return F.coalesce(units, F.lit(0.0)) / _RISK_SCALE


def is_plausible_magnitude(magnitude_col: str = "mag") -> Column:
    min_mag, max_mag = MAGNITUDE_RANGE
    return F.expr(f"{magnitude_col} BETWEEN {min_mag} AND {max_mag}")
