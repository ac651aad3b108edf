"""Streaming activity metrics, deduplicated to one delivery per event.

A delivery can move an event out of a group, and a maximum cannot be retracted incrementally. These jobs therefore
store a few columns per event, partitioned by month, and recompute only the time slots that a batch affects.
Group totals are rolled up from per-slot subtotals, whose row count is independent of the number of events per slot.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seismicspark.functions.columns import all_not_null
from seismicspark.functions.coordinates import has_valid_epicentre
from seismicspark.functions.text import extract_region
from seismicspark.functions.times import HOUR_MS, utc_date_sql, utc_time
from seismicspark.operators.sieve import bloom_filter_rows
from seismicspark.operators.skew import lookup_join
from seismicspark.operators.upsert import first_per_key, last_per_key
from seismicspark.session import materialize_with_count, materialize_measured
from seismicspark.sources.deliveries import ARRIVAL, delivered_events
from seismicspark.sources.tables import StoredTable, column_types
from seismicspark.streaming.job import DeliveryJob

_EVENT_SCHEMA = (
    "id string, received_at timestamp_ntz, delivery_id bigint, mag double, time bigint"
)
_SUBTOTAL_SCHEMA = "slot bigint, first bigint, last bigint, events bigint, mag double"


class _GroupedEvents(DeliveryJob):
    """Maintains one row per event in `events`, subtotals per location and time slot in `slots`, and totals in `groups`."""

    groups: StoredTable
    required: Sequence[str]
    """Columns that must be non-null, in addition to the location columns, for an event to be counted."""
    groups_per_slot = 1

    def __init__(self, spark: SparkSession, folder: str, place: str, slot_ms: int):
        super().__init__(spark, folder)
        self.place = list(column_types(place))
        self.slot_ms = slot_ms
        self._slot = f"floor(time / {slot_ms})"
        slot_date = utc_date_sql(f"{self._slot} * {slot_ms}")
        self.events = self.table(
            "events", f"{_EVENT_SCHEMA}, {place}", ["id"], dated_by=slot_date
        )
        self.slots = self.table(
            "slots", f"{place}, {_SUBTOTAL_SCHEMA}", [*self.place, "slot"]
        )

    @abstractmethod
    def placement(self) -> list[Column]:
        """Return the column expressions for a delivery's location key."""

    @abstractmethod
    def choose(self, deliveries: DataFrame) -> DataFrame:
        """Deduplicate `deliveries` to one row per event."""

    def in_groups(self, slots: DataFrame) -> DataFrame:
        """Expand each slot to one row per group it belongs to, including the group key."""
        return slots

    @abstractmethod
    def totals(self, subtotals: DataFrame) -> DataFrame:
        """Aggregate `subtotals` into rows for `groups`. The input must include every slot of each group."""

    def apply(self, batch: DataFrame) -> None:
        incoming = delivered_events(batch).select(
            "id", *ARRIVAL, "mag", "time", *self.placement()
        )
        incoming, id_count = materialize_with_count(self.choose(incoming))
        if not id_count:
            return
        if self.events.exists() and not self.slots.exists():
            self.slots.overwrite(self._subtotals(self._in_slots(self.events.read())))
        self.events.organise(id_count)
        candidates, days = materialize_measured(
            self.events.read_keys(incoming, id_count).union(incoming),
            F.expr(f"collect_set(unix_date({self.events.dated_by}))"),
        )
        affected_slots, slot_count = materialize_with_count(
            self._in_slots(candidates).select(*self.slots.keys).distinct()
        )
        upserts = self.choose(candidates)
        unchanged = self.events.read_days(days, without=incoming, count=id_count)
        # Only a Bloom filter of the affected slots goes through the driver. Drop false positives after aggregating.
        slot_events = bloom_filter_rows(
            self._in_slots(unchanged.union(upserts)),
            affected_slots,
            slot_count,
            self.slots.keys,
        )
        subtotals = self._subtotals(slot_events).join(
            affected_slots.hint("merge"), self.slots.keys, "left_semi"
        )
        self.slots.merge(subtotals, cleared=affected_slots)

        groups, group_count = materialize_with_count(
            self.in_groups(affected_slots).select(*self.groups.keys).distinct()
        )
        group_slots = lookup_join(
            self.in_groups(self.slots.read()),
            groups,
            group_count,
            self.groups.keys,
            "left_semi",
        )
        self.groups.merge(self.totals(group_slots), cleared=groups)
        # Write events last so that a retried batch can still find the slots they previously belonged to.
        self.events.merge(upserts)

    def result(self) -> DataFrame:
        return self.groups.read()

    def _in_slots(self, events: DataFrame) -> DataFrame:
        """Drop events with a null required or location column, and add the `slot` column."""
        return events.filter(all_not_null(*self.required, *self.place)).withColumn(
            "slot", F.expr(self._slot)
        )

    def _subtotals(self, slot_events: DataFrame) -> DataFrame:
        return slot_events.groupBy(*self.slots.keys).agg(
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            F.count("*").alias("events"),
            F.max("mag").alias("mag"),
        )


class RegionWindows(_GroupedEvents):
    """Aggregates events by region over sliding event-time windows, using each event's latest delivery."""

    required = ("time", "mag")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        step_hours: int = 6,
        steps_per_window: int = 4,
    ):
        super().__init__(spark, folder, "region string", step_hours * HOUR_MS)
        self.groups_per_slot = steps_per_window
        self.groups = self.table(
            "windows",
            "region string, window_start timestamp_ntz, event_count bigint, max_magnitude double",
            ["region", "window_start"],
        )

    def placement(self) -> list[Column]:
        return [extract_region().alias("region")]

    def choose(self, deliveries: DataFrame) -> DataFrame:
        return last_per_key(deliveries, ["id"], ARRIVAL)

    def in_groups(self, slots: DataFrame) -> DataFrame:
        windows = slots.withColumn(
            "steps_back",
            F.explode(F.sequence(F.lit(0), F.lit(self.groups_per_slot - 1))),
        )
        return windows.withColumn(
            "window_start",
            utc_time((F.col("slot") - F.col("steps_back")) * self.slot_ms),
        )

    def totals(self, subtotals: DataFrame) -> DataFrame:
        return subtotals.groupBy(*self.groups.keys).agg(
            F.sum("events").alias("event_count"), F.max("mag").alias("max_magnitude")
        )


class SwarmSessions(_GroupedEvents):
    """Sessionizes events per one-degree grid cell, using each event's first delivery.

    A gap of `gap_hours` or more starts a new session.
    """

    required = ("time",)

    def __init__(
        self, spark: SparkSession, folder: str, gap_hours: int = 6, min_events: int = 3
    ):
        # A slot is as long as the session gap and cannot span two sessions, so any cell needs only one row per slot.
        super().__init__(spark, folder, "cell_y int, cell_x int", gap_hours * HOUR_MS)
        self.min_events = min_events
        self.groups = self.table(
            "sessions",
            "cell_y int, cell_x int, first_time timestamp_ntz, last_time timestamp_ntz, "
            "event_count bigint, max_magnitude double",
            ["cell_y", "cell_x"],
        )

    def placement(self) -> list[Column]:
        axes = {"cell_y": "latitude", "cell_x": "longitude"}
        return [
            F.when(has_valid_epicentre(), F.floor(coord)).cast("int").alias(name)
            for name, coord in axes.items()
        ]

    def choose(self, deliveries: DataFrame) -> DataFrame:
        return first_per_key(deliveries, ["id"], ARRIVAL)

    def totals(self, subtotals: DataFrame) -> DataFrame:
        cell_window = Window.partitionBy(*self.groups.keys).orderBy("slot")
        return (
            subtotals.withColumn(
                "after_pause",
                F.col("first") - F.lag("last").over(cell_window) >= self.slot_ms,
            )
            .withColumn("session", F.count_if("after_pause").over(cell_window))
            .groupBy(*self.groups.keys, "session")
            .agg(
                utc_time(F.min("first")).alias("first_time"),
                utc_time(F.max("last")).alias("last_time"),
                F.sum("events").alias("event_count"),
                F.max("mag").alias("max_magnitude"),
            )
            .filter(F.col("event_count") >= self.min_events)
        )
