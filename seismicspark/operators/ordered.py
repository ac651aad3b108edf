"""Window functions over groups that are too large for one task.

A standard window shuffles each group to a single task. Here, rows are range-partitioned by group and sort keys
into evenly sized blocks, and the window is evaluated within each block. Results for groups that cross a block
boundary are merged using one summary row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seismicspark.operators.skew import join_null_safe
from seismicspark.session import materialize, materialize_measured

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class BlockScan:
    """A window function decomposed for block-by-block evaluation."""

    inside: Callable[[WindowSpec], Column]
    """Computes the local result within one block."""
    summary: Callable[[Column], Column]
    """Computes the partial aggregate that other blocks need, given the sort key."""
    outside: Callable[[Column, WindowSpec], Column]
    """Computes the carry value from the summaries of a group's other blocks."""
    combine: Callable[[Column, Column], Column]
    """Merges the local result and the carry value into the final result."""


def _running_aggregate(
    agg_func: Callable[[Column], Column], value: Column, combine: Callable[..., Column]
) -> BlockScan:
    def aggregate_up_to(frame_end: int, column: Column, window: WindowSpec) -> Column:
        return agg_func(column).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return BlockScan(
        inside=lambda row_window: aggregate_up_to(0, value, row_window),
        summary=lambda sort_key: agg_func(value),
        outside=lambda summary, block_window: aggregate_up_to(
            -1, summary, block_window
        ),
        combine=combine,
    )


def running_sum(value: Column) -> BlockScan:
    """Return the cumulative sum of `value`, including the current row. `value` must not be null."""
    return _running_aggregate(
        F.sum, value, lambda local, carry: local + F.coalesce(carry, F.lit(0))
    )


def running_max(value: Column) -> BlockScan:
    """Return the cumulative maximum of `value`, including the current row."""
    return _running_aggregate(F.max, value, F.greatest)


def group_sum(value: Column) -> BlockScan:
    """Return the sum of `value` over each row's entire group."""

    def sum_over_partition(column: Column, window: WindowSpec) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return BlockScan(
        inside=lambda row_window: sum_over_partition(value, row_window),
        summary=lambda sort_key: F.sum(value),
        outside=sum_over_partition,
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def _adjacent_value(
    value: Column, offset: int, boundary_agg: Callable[[Column, Column], Column]
) -> BlockScan:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = F.struct(value.alias("value"))
    return BlockScan(
        inside=lambda row_window: F.lag(wrapped, offset).over(row_window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        outside=lambda summary, block_window: F.lag(summary, offset).over(block_window),
        combine=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def previous(value: Column) -> BlockScan:
    """Return `value` from the previous row (lag), or null for a group's first row."""
    return _adjacent_value(value, 1, F.max_by)


def next_value(value: Column) -> BlockScan:
    """Return `value` from the next row (lead), or null for a group's last row."""
    return _adjacent_value(value, -1, F.min_by)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned into blocks, reusable across scans. Create with `build_ordered_groups`."""

    blocks: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    block_count: int
    is_laid_out: bool = False

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop(BLOCK_COLUMN)

    def scan(self, **scans: BlockScan) -> OrderedGroups:
        """Add one column per scan. Subsequent calls can reference these columns."""
        window = Window.partitionBy(BLOCK_COLUMN, *self.keys).orderBy(*self.order)
        has_multiple_blocks = self.block_count > 1
        df = self.one_block_per_task()
        if has_multiple_blocks:
            df = join_null_safe(
                df,
                F.broadcast(self._outside(scans)),
                [BLOCK_COLUMN, *self.keys],
                "left",
            )
        result_cols = {
            name: scan.combine(
                scan.inside(window),
                F.col(f"_outside_{name}") if has_multiple_blocks else F.lit(None),
            )
            for name, scan in scans.items()
        }
        result_df = df.withColumns(result_cols).drop(
            *[f"_outside_{name}" for name in scans]
        )
        return replace(self, blocks=result_df, is_laid_out=True)

    def one_block_per_task(self) -> DataFrame:
        """Put each block in its own partition. Hashing would give some tasks several blocks and others none."""
        return (
            self.blocks
            if self.is_laid_out
            else self.blocks.repartitionById(self.block_count, BLOCK_COLUMN)
        )

    def rows_at_edges(self) -> DataFrame:
        """Return the rows of each block's first and last group, the only groups that can span blocks."""
        if not self.keys:
            return self.blocks
        group_key = F.struct(*self.keys)
        boundary_groups = self.blocks.groupBy(BLOCK_COLUMN).agg(
            F.array(F.min(group_key), F.max(group_key)).alias("groups")
        )
        boundary_groups = F.broadcast(
            boundary_groups.select(BLOCK_COLUMN, F.inline("groups"))
        )
        return join_null_safe(
            self.blocks, boundary_groups, [BLOCK_COLUMN, *self.keys], "left_semi"
        )

    def _outside(self, scans: dict[str, BlockScan]) -> DataFrame:
        """Compute the carry values for each block's boundary groups, returning at most two rows per block."""
        summaries = (
            self.rows_at_edges()
            .groupBy(BLOCK_COLUMN, *self.keys)
            .agg(
                *[
                    scan.summary(F.struct(*self.order)).alias(name)
                    for name, scan in scans.items()
                ]
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)
        carry_cols = [
            scan.outside(F.col(name), window).alias(f"_outside_{name}")
            for name, scan in scans.items()
        ]
        return summaries.select(BLOCK_COLUMN, *self.keys, *carry_cols)


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    num_blocks: int | None = None,
) -> OrderedGroups:
    """Range-partition `df` for scans grouped by `keys` and sorted by `order_by`, which must have no ties.

    With no `keys`, the whole table is one group. Spark sizes the blocks unless `num_blocks` is given. The blocks
    are materialized so that all downstream steps see the same partition boundaries.
    """
    columns = [*keys, *order_by]
    partitioned_df = (
        df.repartitionByRange(num_blocks, *columns)
        if num_blocks
        else df.repartitionByRange(*columns)
    )
    blocks, max_block_id = materialize_measured(
        partitioned_df.withColumn(BLOCK_COLUMN, F.spark_partition_id()),
        F.max(BLOCK_COLUMN),
    )
    return OrderedGroups(blocks, keys, order_by, (max_block_id or 0) + 1)


def with_ordinal(df: DataFrame, output_col: str, *order_by: Column | str) -> DataFrame:
    """Add a non-consecutive ID that increases with `order_by`, so a single long can replace the sort key."""
    return materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: dict[str, int],
) -> DataFrame:
    """Compute exact weighted percentiles per group, with one output column per entry in `percentiles`.

    Each result is the smallest value whose cumulative weight reaches that percentage of the total. `histogram`
    must have one row per group and value. No task has to hold all the values of a group.
    """
    groups = build_ordered_groups(
        histogram.filter(F.col(value_col).isNotNull()), keys, [value_col]
    )
    cumulative_df = groups.scan(
        _so_far=running_sum(F.col(weight_col)), _total=group_sum(F.col(weight_col))
    ).rows
    return cumulative_df.groupBy(*keys).agg(
        *[
            F.min(
                F.when(
                    F.col("_so_far") * 100 >= F.col("_total") * percent,
                    F.col(value_col),
                )
            ).alias(name)
            for name, percent in percentiles.items()
        ]
    )


def top(
    df: DataFrame, limit: int, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Return the first `limit` rows sorted by `order_by`, with a 1-based row number in `output_col`.

    Each task applies the limit locally first, so the unpartitioned window sees at most `limit` rows.
    """
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def rank_by_count(
    df: DataFrame, group_col: str, count_col: str, output_col: str
) -> DataFrame:
    """Rank rows within each `group_col` by `count_col` descending. Ties share a rank and leave gaps.

    A rank depends only on how many rows have a higher count, so it can be derived from a histogram. Counts that
    sum to n have at most about sqrt(2n) distinct values, and no task has to sort an entire group.
    Adaptive query execution either broadcasts the histogram, if small enough, or splits skewed join partitions.
    """
    # Spark does not prune columns through a generator, so both branches reuse the same shuffle of `df`.
    df = df.select(F.inline(F.array(F.struct("*"))))
    histogram = df.groupBy(group_col, count_col).agg(F.expr("count(*) AS _rows"))
    rank_sql = f"sum(_rows) OVER (PARTITION BY {group_col} ORDER BY {count_col} DESC) - _rows + 1 AS {output_col}"
    return df.join(
        histogram.selectExpr(group_col, count_col, rank_sql),
        [group_col, count_col],
        "left",
    )
