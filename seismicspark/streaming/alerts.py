"""Streaming alerts for strong events near sites, magnitude changes and overdue reviews."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismicspark.functions.columns import all_not_null
from seismicspark.functions.coordinates import EPICENTRE_COLUMNS, has_valid_epicentre
from seismicspark.functions.sphere import PROBE_COLUMNS, distance_m, point_columns
from seismicspark.functions.text import isin_ignore_case
from seismicspark.functions.times import utc_literal
from seismicspark.operators.deadband import apply_deadband
from seismicspark.operators.neighbours import join_within_radius
from seismicspark.operators.ordered import build_ordered_groups, previous, running_sum
from seismicspark.operators.skew import lookup_join
from seismicspark.operators.upsert import first_per_key, last_per_key
from seismicspark.session import (
    materialize,
    materialize_with_count,
    materialize_measured,
    run_concurrently,
)
from seismicspark.sources.deliveries import ARRIVAL, delivered_events
from seismicspark.streaming.job import ArrivalLog, DeliveryJob, unless_outranked


class SiteAlerts(DeliveryJob):
    """Emits one alert per building site and event, from the first delivery that reports a strong event nearby."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sites: DataFrame,
        min_magnitude: float = 4.0,
        radius_km: float = 100,
    ):
        super().__init__(spark, folder)
        self.sites = sites.filter(has_valid_epicentre()).select(
            "site_id", *point_columns()
        )
        self.min_magnitude = min_magnitude
        self.radius_km = radius_km
        self.alerts = self.table(
            "alerts",
            "site_id bigint, id string, delivery_id bigint, alerted_at timestamp_ntz, "
            "magnitude double, distance_m bigint",
            ["site_id", "id"],
        )

    def apply(self, batch: DataFrame) -> None:
        strong_events = delivered_events(batch).filter(
            (F.col("mag") >= self.min_magnitude) & has_valid_epicentre()
        )
        # Deduplicate by event and epicentre: a later delivery at the same position cannot match any new site.
        reports = first_per_key(
            strong_events.select("id", *EPICENTRE_COLUMNS, *ARRIVAL, "mag"),
            ["id", *EPICENTRE_COLUMNS],
            ARRIVAL,
        )
        reports, report_count = materialize_with_count(
            reports.select("id", *ARRIVAL, "mag", *point_columns(PROBE_COLUMNS))
        )
        if not report_count:
            return
        keys = self.alerts.keys
        matches = join_within_radius(reports, self.sites, self.radius_km).select(
            *keys,
            *ARRIVAL,
            F.col("mag").alias("magnitude"),
            distance_m().alias("distance_m"),
        )
        matches, match_count = materialize_with_count(
            first_per_key(matches, keys, ARRIVAL)
        )
        self.alerts.organise()
        existing_alerts = self.alerts.read_keys(matches, match_count).withColumnRenamed(
            "alerted_at", "received_at"
        )
        new_alerts = unless_outranked(matches, existing_alerts, keys, winner="first")
        self.alerts.merge(new_alerts.withColumnRenamed("received_at", "alerted_at"))

    def result(self) -> DataFrame:
        return self.alerts.read()


class MagnitudeNotices(DeliveryJob):
    """Emits a notice for each event's first magnitude and each change of at least `min_change` from its last notice.

    Processing resumes from each event's latest notice, looked up by id. Earlier notices are read only when files
    arrive out of order: logged deliveries from that point on are then reprocessed and their notices corrected.
    """

    def __init__(self, spark: SparkSession, folder: str, min_change: float = 0.3):
        super().__init__(spark, folder)
        self.drift = min_change
        self._readings = ArrivalLog(
            spark, f"{folder}/readings", "id string, magnitude double"
        )
        notice_schema = "id string, notice int, delivery_id bigint, received_at timestamp_ntz, magnitude double"
        self.notices = self.table(
            "notices", f"{notice_schema}, previous_magnitude double", ["id", "notice"]
        )
        self._last_notices = self.table("last_notices", notice_schema, ["id"])

    def apply(self, batch: DataFrame) -> None:
        events_with_magnitude = delivered_events(batch).filter(all_not_null("mag"))
        readings, (count, min_received_at) = materialize_measured(
            events_with_magnitude.select(
                "id", *ARRIVAL, F.col("mag").alias("magnitude")
            ).distinct(),
            F.struct(F.count("*"), F.min("received_at")),
        )
        if not count:
            return
        history = self._readings.since(min_received_at)
        run_concurrently(
            self.spark,
            lambda: self._readings.add(readings),
            lambda: self._announce(readings, count, history),
        )

    def _announce(self, readings: DataFrame, count: int, history: DataFrame) -> None:
        arrival = F.struct(*ARRIVAL)
        notice_number = F.col("notice")
        first_arrivals = readings.groupBy("id").agg(F.min(arrival).alias("start"))
        precedes_batch = arrival < F.col("start")
        if self.notices.exists() and not self._last_notices.exists():
            self._last_notices.overwrite(
                last_per_key(self.notices.read(), ["id"], ARRIVAL)
            )
        self._last_notices.organise()
        existing_notices, stale_count = materialize_measured(
            lookup_join(
                self._last_notices.read_keys(readings, count),
                first_arrivals,
                count,
                ["id"],
            ),
            F.count_if(~precedes_batch),
        )
        if stale_count:
            existing_notices = materialize(
                lookup_join(self.notices.read(), first_arrivals, count, ["id"])
            )
        baseline = last_per_key(
            existing_notices.filter(precedes_batch).select(
                *readings.columns, notice_number
            ),
            ["id"],
            ARRIVAL,
        )
        replayed = (
            lookup_join(history, first_arrivals, count, ["id"])
            .filter(~precedes_batch)
            .select(*readings.columns)
        )
        series = (
            readings.union(replayed)
            .distinct()
            .unionByName(baseline, allowMissingColumns=True)
        )

        # If a series starts with a baseline notice, numbering continues from that notice.
        changes = apply_deadband(
            build_ordered_groups(series, ["id"], ARRIVAL), "magnitude", self.drift
        ).scan(
            number=running_sum(F.coalesce(notice_number, F.lit(1))),
            previous_magnitude=previous(F.col("magnitude")),
        )
        new_notices = changes.rows.filter(notice_number.isNull()).withColumn(
            "notice", F.col("number")
        )
        self.notices.merge(
            new_notices, cleared=existing_notices.filter(~precedes_batch)
        )
        # Write this table last so that a retried batch resumes from the same notices.
        self._last_notices.merge(
            last_per_key(
                changes.rows.withColumn("notice", F.col("number")), ["id"], ARRIVAL
            )
        )

    def result(self) -> DataFrame:
        return self.notices.read()


class OverdueReviews(DeliveryJob):
    """Flags events first delivered as automatic and not reviewed or deleted within `review_timeout` of that delivery.

    The latest arrival time serves as the current time, so a replay flags the same events as the live run. Per-event
    state is kept in Spark's state store. Only events received within the last `review_timeout`, which may still
    become overdue, are re-evaluated in the next batch.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        review_timeout: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, folder)
        self.patience = review_timeout
        overdue_schema = "id string, net string, magnitude double, due_at timestamp_ntz"
        self.overdue = self.table("overdue", overdue_schema, ["id"])
        self._recent = self.table(
            "recent",
            f"{overdue_schema}, is_open boolean, heard_at timestamp_ntz",
            ["id"],
        )

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        events = (
            delivered_events(deliveries)
            .groupBy("id")
            .agg(
                F.min(F.struct(*ARRIVAL, "net", "mag", "status")).alias("first"),
                F.min(
                    F.when(
                        isin_ignore_case("status", "reviewed", "deleted"),
                        F.col("received_at"),
                    )
                ).alias("closed_at"),
                F.max("received_at").alias("heard_at"),
            )
        )
        is_open = isin_ignore_case("first.status", "automatic") & F.expr(
            "closed_at IS NULL OR closed_at > due_at"
        )
        return events.withColumn(
            "due_at", F.col("first.received_at") + F.lit(self.patience)
        ).select(
            "id",
            "first.net",
            F.col("first.mag").alias("magnitude"),
            "due_at",
            is_open.alias("is_open"),
            "heard_at",
        )

    def apply(self, batch: DataFrame) -> None:
        events = last_per_key(
            self._recent.read()
            .withColumn("is_new", F.lit(False))
            .union(batch.withColumn("is_new", F.lit(True))),
            ["id"],
            ["is_new"],
        )
        events, max_received_at = materialize_measured(events, F.max("heard_at"))
        if max_received_at is None:
            return
        past_due = events.filter(F.col("due_at") < utc_literal(max_received_at))
        self.overdue.merge(past_due.filter("is_open"), cleared=past_due)
        # Write this table last so that a retried batch still finds the events whose deadline passed during it.
        self._recent.overwrite(
            events.filter(
                F.col("heard_at") >= utc_literal(max_received_at - self.patience)
            )
        )

    def result(self) -> DataFrame:
        return self.overdue.read()
