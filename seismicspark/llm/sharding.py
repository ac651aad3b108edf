"""Stratified sharding in pure Spark SQL: proportional interleaving gives each shard the corpus's source distribution.

Rows are ranked within each source in a seeded random order. Dividing rank by count spreads every source evenly between
0 and 1, so after sorting by that fraction any contiguous range contains each source in proportion. The sorted rows are
split into shards whose row counts differ by at most one.

Every row gets its own slot, including duplicates and rows with nulls. Ties are broken by row content, so the result is
independent of input order and partitioning. If there are fewer rows than shards, some shards are empty.

A null source is treated as a regular value, and each text counts as one row regardless of length. Empty input produces
empty output, and extra columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismicspark.llm.documents import null_safe_key, row_hash
from seismicspark.operators.ordered import group_sum, build_ordered_groups, running_sum
from seismicspark.operators.skew import salted_join
from seismicspark.session import materialize, materialize_with_count


def assign_shards(
    docs: DataFrame, num_shards: int, stratify_by: str = "source", seed: int = 0
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous zero-based `slot` within it, replacing any columns with those names.

    Both ranking passes use only a few bytes per row and run in evenly sized blocks, so a source can be arbitrarily
    large. The texts are shuffled only once, to join them to their slots.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    content_hash = row_hash(docs.dtypes)
    row_key = F.concat_ws("/", "doc_id", content_hash).alias("identity")
    random_key = F.xxhash64(F.lit(seed), F.coalesce("doc_id", content_hash)).alias(
        "draw"
    )
    sort_keys, row_count = materialize_with_count(
        docs.select(
            null_safe_key(stratify_by).alias("stratum"),
            random_key,
            row_key,
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    slots = materialize(
        _split_into_shards(
            _compute_interleaved_positions(sort_keys, seed), row_count, num_shards
        )
    )
    distinct_rows = docs.select(row_key, F.struct("*").alias("row")).dropDuplicates(
        ["identity"]
    )
    sharded = salted_join(slots, distinct_rows, ["identity"])
    input_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    return sharded.select(*input_cols, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    A large shard is written by multiple tasks. Within each `shard=N`, file name order matches slot order.
    """
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(path, partitionBy="shard")


def _compute_interleaved_positions(sort_keys: DataFrame, seed: int) -> DataFrame:
    """Return each row's `identity` and zero-based `position` in the interleaved order.

    Each source's ranks are shifted by a seeded fractional offset. Otherwise small sources would cluster in the middle.
    """
    by_source = build_ordered_groups(
        sort_keys, ["stratum"], ["draw", "identity", "copy"]
    )
    ranked = by_source.scan(rank=running_sum(F.lit(1)), count=group_sum(F.lit(1))).rows
    offset = F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(1 << 20)) / (1 << 20)
    fractions = ranked.select(
        "identity",
        "stratum",
        ((F.col("rank") - offset) / F.col("count")).alias("fraction"),
    )
    interleaved = (
        build_ordered_groups(fractions, [], ["fraction", "stratum"])
        .scan(number=running_sum(F.lit(1)))
        .rows
    )
    return interleaved.selectExpr("identity", "number - 1 AS position")


def _split_into_shards(
    positions: DataFrame, row_count: int, num_shards: int
) -> DataFrame:
    sharded = positions.withColumn(
        "shard", F.expr(f"position * {num_shards} div {max(row_count, 1)}")
    )
    shard_start = f"(shard * {row_count} + {num_shards - 1}) div {num_shards}"
    return sharded.selectExpr(
        "identity", "int(shard) AS shard", f"position - {shard_start} AS slot"
    )
