"""Gap filling for monthly time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month_number(date_col: Column) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)


def fill_missing_months(
    monthly_df: DataFrame, keys: Sequence[str], end_date: date, zeroed: Sequence[str]
) -> DataFrame:
    """Add a row for each missing `month_start`, from each series' first month up to `end_date` (exclusive).

    In the added rows, the `zeroed` columns are 0 and other measures are null. Each row is exploded to cover the
    missing months that follow it, which avoids a join to a calendar table.
    """
    month = F.col("month_start")
    is_original_row = F.col("_step") == 0
    next_month = F.lead(_month_number(month)).over(
        Window.partitionBy(*keys).orderBy(month)
    )
    end_month_exclusive = _month_number(F.lit(end_date - timedelta(days=1))) + 1
    spans_df = monthly_df.withColumn(
        "_months", F.coalesce(next_month, end_month_exclusive) - _month_number(month)
    )
    measures = [
        F.when(is_original_row, F.col(name))
        .otherwise(0 if name in zeroed else None)
        .alias(name)
        for name in monthly_df.columns
        if name not in (*keys, "month_start")
    ]
    filled_df = spans_df.withColumn(
        "_step", F.explode(F.sequence(F.lit(0), F.col("_months") - 1))
    )
    return filled_df.select(
        *keys, F.add_months(month, F.col("_step")).alias("month_start"), *measures
    )
