"""Incremental refresh of stored models after an upsert, reading and writing only the data the batch affects.

Each refresh needs the rows that the batch replaces, so the table containing them is written last.
Until that write, retrying the same batch computes the same changes.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismicspark.functions.columns import case_when, all_not_null
from seismicspark.models import dimensions, facts
from seismicspark.models.staging import stage_events
from seismicspark.operators.upsert import require_unique_keys
from seismicspark.session import (
    materialize,
    materialize_with_count,
    materialize_measured,
    run_concurrently,
)
from seismicspark.sources.tables import StoredTable, column_types
from seismicspark.sources.warehouse import Warehouse

REF_COUNTED_DIMENSIONS = {
    "dim_location": dimensions.location_dimension,
    "dim_source": dimensions.source_dimension,
}


class _ChangeSet:
    """The changes from upserting a materialized batch of `count` rows by id into a raw or staged events table."""

    def __init__(
        self, table: StoredTable, batch: DataFrame, count: int, is_staged: bool
    ):
        # Stage raw rows only after filtering, because parsing coordinates is the expensive step.
        ensure_staged = (lambda df: df) if is_staged else stage_events
        table.organise(count)
        replaced = ensure_staged(table.read_keys(batch, count)).withColumn(
            "change", F.lit(-1)
        )
        epoch_day = F.when(
            all_not_null("id", "mag"), F.expr("unix_date(date(event_time))")
        )
        self.touched, (self.touched_count, self.days) = materialize_measured(
            stage_events(batch).withColumn("change", F.lit(1)).unionByName(replaced),
            F.struct(F.count("*"), F.collect_set(epoch_day)),
        )
        self.added = self.touched.filter("change > 0").drop("change")
        unchanged_events = table.read_days(self.days, without=batch, count=count)
        self._events_of_days = ensure_staged(unchanged_events).unionByName(self.added)

    def refresh_daily_stats(self, stats_table: StoredTable) -> None:
        """Fully recompute each day that gains or loses an event, since one event can change every rank in its day."""
        affected_days = (
            facts.counted_events(self.touched)
            .selectExpr("date(event_time) AS event_date")
            .dropna()
            .distinct()
        )
        stats_table.merge(
            facts.daily_stats(self._events_of_days), cleared=affected_days
        )


def get_ref_counts_table(warehouse: Warehouse, dimension: str) -> StoredTable:
    """Return the table counting the staged events that reference each dimension member.

    The counts avoid a scan to check whether a member is still in use. Each row also stores its `last_change` and
    the staging version it was `applied_to`, which makes reapplying a batch idempotent.
    """
    table = warehouse[dimension]
    key_schema = ", ".join(
        f"{key} {column_types(table.schema)[key]}" for key in table.keys
    )
    schema = f"{key_schema}, uses bigint, last_change bigint, applied_to bigint"
    return warehouse.bookkeeping(f"{dimension}_uses", schema, table.keys)


def rebuild_ref_counts(ref_counts: StoredTable, staged_events: DataFrame) -> None:
    ref_counts.overwrite(
        staged_events.groupBy(*ref_counts.keys).agg(F.count("*").alias("uses"))
    )


def _refresh_dimension(
    warehouse: Warehouse, dimension: str, revision: _ChangeSet
) -> None:
    staging = warehouse["stg_earthquakes"]
    ref_counts = get_ref_counts_table(warehouse, dimension)
    if not ref_counts.exists():
        rebuild_ref_counts(ref_counts, staging.read())
    ref_counts.organise(revision.touched_count)
    version, keys = staging.version(), ref_counts.keys
    old_counts = ref_counts.read_keys(
        revision.touched, revision.touched_count
    ).selectExpr(
        *keys,
        f"if(applied_to = {version}, uses - last_change, uses) AS uses",
        "0 AS change",
    )
    new_counts = (
        old_counts.union(revision.touched.selectExpr(*keys, "change", "change"))
        .groupBy(*keys)
        .agg(
            F.sum("uses").alias("uses"),
            F.sum("change").alias("last_change"),
            F.lit(version).alias("applied_to"),
        )
    )
    new_counts = materialize(new_counts.filter("last_change <> 0"))
    members = REF_COUNTED_DIMENSIONS[dimension](new_counts.filter("uses > 0"))
    run_concurrently(
        warehouse.spark,
        partial(ref_counts.merge, new_counts),
        partial(warehouse[dimension].merge, members, new_counts),
    )


def refresh_models(warehouse: Warehouse, batch: DataFrame, count: int) -> None:
    """Apply `count` materialized raw rows with unique ids to staging and the marts, matching a full rebuild."""
    staging = warehouse["stg_earthquakes"]
    change_set = _ChangeSet(staging, batch, count, is_staged=True)
    run_concurrently(
        warehouse.spark,
        *[
            partial(_refresh_dimension, warehouse, dimension, change_set)
            for dimension in REF_COUNTED_DIMENSIONS
        ],
        partial(
            warehouse["fact_earthquakes"].merge,
            facts.event_facts(change_set.added),
            cleared=change_set.added,
        ),
        partial(
            change_set.refresh_daily_stats, warehouse["fct_earthquake_daily_stats"]
        ),
    )
    staging.merge(change_set.added)


def extend_calendar(warehouse: Warehouse, run_date: date) -> None:
    """Extend the date dimension up to, but not including, `run_date`."""
    dim_date = warehouse["dim_date"]
    last_day = dim_date.read().agg(F.max("date_day")).first()[0]
    start = last_day + timedelta(days=1) if last_day else dimensions.CALENDAR_START
    if start < run_date:
        dim_date.merge(dimensions.date_dimension(warehouse.spark, run_date, start))


def upsert_with_daily_stats(
    raw_table: StoredTable, stats_table: StoredTable, batch: DataFrame
) -> DataFrame:
    """Upsert `batch` into `raw_table`, refresh its daily statistics, and return the statistics that changed."""
    batch, count = materialize_with_count(batch)
    require_unique_keys(batch, ["id"])
    change_set = _ChangeSet(raw_table, batch, count, is_staged=False)
    stats_table.organise(count)
    old_stats = stats_table.read_days(change_set.days)
    change_set.refresh_daily_stats(stats_table)
    raw_table.merge(batch)
    return diff_rows(old_stats, stats_table.read_days(change_set.days), facts.DAILY_KEY)


def diff_rows(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Return the row-level diff from `before` to `after`, with `change` set to 'insert', 'update' or 'delete'."""
    values = F.struct(*[name for name in before.columns if name not in keys])
    combined = before.select(*keys, values.alias("old")).unionByName(
        after.select(*keys, values.alias("new")), allowMissingColumns=True
    )
    old, new = F.col("old"), F.col("new")
    paired = combined.groupBy(*keys).agg(
        F.max(old).alias("old"), F.max(new).alias("new")
    )
    change_type = case_when(
        {"insert": old.isNull(), "delete": new.isNull()}, otherwise="update"
    )
    changes = paired.filter(~old.eqNullSafe(new)).withColumns(
        {"change": change_type, "row": F.coalesce(new, old)}
    )
    return changes.select("change", *keys, "row.*")
