"""Equi-joins for skewed data, where one key may account for a large share of the large side's rows.

Adaptive query execution (AQE) splits a skewed partition only when both join inputs come directly from a
shuffle, which is not the case when joining to an aggregate on the same key. These joins do not rely on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismicspark.session import materialize_with_count

ROWS_PER_PART = 100_000
BROADCAST_ROWS = 200_000

# Only the hottest keys are salted. Any key beyond this limit has under 0.01% of the rows and is joined unsalted.
_MAX_SALTED_KEYS = 10_000
# Using more buckets than the cluster has tasks would only replicate the other side more, so buckets grow instead.
_MAX_SALT_BUCKETS = 50_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def salt_count_sql(row_count_sql: str, rows_per_bucket: int) -> str:
    """Build SQL for the number of salt buckets needed for the given row count."""
    return f"least(ceil({row_count_sql} / {rows_per_bucket}), {_MAX_SALT_BUCKETS})"


def assign_salt(parts: str, columns: str = "*") -> Column:
    """Assign each row to one of `parts` salt buckets, deterministically across task retries.

    A null `parts` means one bucket. The input partition ID is hashed with `columns` to spread duplicate rows too.
    """
    return F.expr(
        f"int(if({parts} > 1, pmod(xxhash64(spark_partition_id(), {columns}), {parts}), 0))"
    )


def explode_salts(parts: str) -> Column:
    """Replicate each row across all `parts` salt buckets. A null `parts` means one bucket."""
    return F.expr(f"explode(sequence(0, greatest(int({parts}) - 1, 0)))")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Compute `left.join(right, keys, how)` for inner, left, semi and anti joins, salting the hot keys of `left`.

    One pass counts the rows per key. Pass `counted` to count a DataFrame that has the same keys as `left` but is
    cheaper to read. Each hot key's rows are then spread across salt buckets, and the matching rows of `right` are
    replicated for each bucket.
    """
    counted = left if counted is None else counted
    salt_counts = counted.groupBy(*keys).agg(
        F.expr(salt_count_sql("count(*)", ROWS_PER_PART)).alias("_parts")
    )
    hot_keys = (
        salt_counts.filter(F.col("_parts") > 1)
        .orderBy(F.desc("_parts"))
        .limit(_MAX_SALTED_KEYS)
    )
    hot_keys, hot_key_count = materialize_with_count(hot_keys)
    if not hot_key_count:
        return left.join(right, list(keys), how)

    broadcast_keys = F.broadcast(hot_keys)
    hash_columns = ", ".join(
        f"`{name}`"
        for name, dtype in left.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    salted = join_null_safe(left, broadcast_keys, keys, "left").withColumn(
        "_part", assign_salt("_parts", hash_columns)
    )
    replicated = join_null_safe(right, broadcast_keys, keys, "left").withColumn(
        "_part", explode_salts("_parts")
    )
    return (
        salted.drop("_parts")
        .join(replicated.drop("_parts"), [*keys, "_part"], how)
        .drop("_part")
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    max_table_rows: int,
    keys: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join to a narrow lookup table of at most `max_table_rows` rows: broadcast if small, salted otherwise."""
    if max_table_rows <= BROADCAST_ROWS:
        return df.join(F.broadcast(table), list(keys), how)
    return salted_join(df, table, keys, how, counted)
