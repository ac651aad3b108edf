"""General-purpose column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Force an expensive `expr` to be evaluated only once per row.

    Spark inlines a projected expression into every filter that references it. It cannot inline generator output,
    so `expr` is exploded from a single-element array. Other filters are still pushed down to the scan.
    """
    return F.explode(F.array(expr))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_not_null(*columns: str) -> Column:
    """Return a condition that is true where all the named columns are non-null."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def case_when(cases: dict[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first true condition, or `otherwise` if none matches."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in cases.items()],
        F.lit(otherwise),
    )


def descending_sort_key(value: Column) -> Column:
    """Build a sort key for use inside structs that orders a numeric `value` descending, nulls last."""
    return F.struct(value.isNull().alias("missing"), (-value).alias("negated"))


def concat_matching_names(conditions: dict[str, str]) -> Column:
    """Return the names of the true SQL conditions as a comma-separated string in alphabetical order."""
    name_exprs = [
        f"if({conditions[name]}, '{name}', NULL)" for name in sorted(conditions)
    ]
    return F.expr(f"concat_ws(',', {', '.join(name_exprs)})")


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp `value`, which must be non-null, to the range [`lower`, `upper`]."""
    return F.least(F.greatest(value, F.lit(float(lower))), F.lit(float(upper)))
