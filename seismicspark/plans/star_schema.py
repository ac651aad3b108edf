"""Full rebuild of staging and the marts."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismicspark.models import star
from seismicspark.models.staging import stage_events
from seismicspark.plans.incremental import (
    REF_COUNTED_DIMENSIONS,
    rebuild_ref_counts,
    get_ref_counts_table,
)
from seismicspark.session import run_concurrently
from seismicspark.sources.warehouse import RAW_TABLE, TABLES, Warehouse


def build(
    warehouse: Warehouse, run_date: date, raw_table_name: str | None = None
) -> None:
    """Rebuild staging from the catalog table `raw_table_name` (default: the warehouse's raw table), then the marts.

    Each table is fully overwritten. Rows that would fail a data quality check do not stop the build.
    """
    spark = warehouse.spark
    staging = warehouse["stg_earthquakes"]
    if raw_table_name is None:
        warehouse[RAW_TABLE].publish()
    staging.overwrite(
        stage_events(spark.table(raw_table_name or warehouse[RAW_TABLE].name))
    )
    builders = star.get_mart_builders(staging.read(), run_date)

    def rebuild_mart(mart: str) -> None:
        warehouse[mart].overwrite(builders[mart]())
        if (
            mart in REF_COUNTED_DIMENSIONS
            and (ref_counts := get_ref_counts_table(warehouse, mart)).exists()
        ):
            rebuild_ref_counts(ref_counts, staging.read())

    run_concurrently(spark, *[partial(rebuild_mart, mart) for mart in builders])


def describe_models(warehouse: Warehouse) -> DataFrame:
    """Return the row, column and null counts of each model, read through the catalog."""

    def profile_table(table_name: str, layer: str) -> DataFrame:
        df = warehouse.spark.table(warehouse[table_name].name)
        non_null_count = sum(F.count(column) for column in df.columns)
        return df.agg(
            F.lit(layer).alias("layer"),
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            (F.count("*") * len(df.columns) - non_null_count).alias("null_count"),
        )

    profiles = [
        profile_table(name, layer)
        for name, (layer, _, _) in TABLES.items()
        if name != RAW_TABLE
    ]
    return reduce(DataFrame.unionByName, profiles)
