"""Deduplication and upserts by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismicspark.functions.columns import all_not_null
from seismicspark.session import materialize
from seismicspark.sources.tables import StoredTable


class InvalidKeysError(ValueError):
    """Raised when a batch has null or duplicate keys, which make the upsert ambiguous."""


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in `order_by` order. Each task shuffles one row per key, regardless of skew."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key in `order_by` order. Each task shuffles one row per key, regardless of skew."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def require_unique_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    """Raise `InvalidKeysError` with a few examples if `batch` has null or duplicate keys."""
    key_counts = batch.groupBy(*keys).agg(F.count("*").alias("occurrences"))
    invalid_keys = key_counts.filter(
        (F.col("occurrences") > 1) | ~all_not_null(*keys)
    ).take(3)
    if invalid_keys:
        raise InvalidKeysError(
            f"The batch has null or repeated keys, such as {[row.asDict() for row in invalid_keys]}"
        )


def upsert(table: StoredTable, batch: DataFrame) -> int:
    """Insert the rows of `batch` with new keys and overwrite every column of existing rows, even with nulls.

    The write is atomic, and a batch with null or duplicate keys is rejected. Returns the number of rows affected.
    """
    batch = materialize(batch)
    require_unique_keys(batch, table.keys)
    return table.merge(batch)
