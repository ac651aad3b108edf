"""Streaming jobs that upsert deliveries into the raw table and incrementally refresh the marts."""

from __future__ import annotations

import logging
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismicspark.functions.times import utc_now
from seismicspark.plans.incremental import extend_calendar, refresh_models
from seismicspark.session import (
    materialize_with_count,
    materialize_measured,
    run_concurrently,
)
from seismicspark.sources import geojson
from seismicspark.sources.deliveries import ARRIVAL, latest_rows
from seismicspark.sources.tables import StoredTable
from seismicspark.sources.warehouse import RAW_TABLE, Warehouse
from seismicspark.streaming.job import ArrivalLog, DeliveryJob, unless_outranked

log = logging.getLogger(__name__)

_SKIPPED_SCHEMA = (
    "id string, received_at timestamp_ntz, delivery_id bigint, problem string"
)


class RawTableLoader(DeliveryJob):
    """Upserts the latest delivery of each event into `raw` and quarantines invalid deliveries in `skipped`."""

    def __init__(self, spark: SparkSession, folder: str, raw: StoredTable):
        super().__init__(spark, folder)
        self.raw = raw
        self.skipped = self.table("skipped", _SKIPPED_SCHEMA, ["delivery_id"])
        self._applied = ArrivalLog(spark, f"{folder}/applied", "id string")

    def apply(self, batch_df: DataFrame) -> None:
        skipped_count, (latest_df, min_received_at) = run_concurrently(
            self.spark,
            lambda: self.skipped.merge(
                geojson.invalid_features(batch_df, *ARRIVAL).distinct()
            ),
            lambda: materialize_measured(latest_rows(batch_df), F.min("received_at")),
        )
        if skipped_count:
            log.warning(
                "Skipped %d deliveries; see %s", skipped_count, self.skipped.path
            )
        if min_received_at is None:
            self.raw.create_if_absent()
            return
        latest_df = unless_outranked(
            latest_df, self._applied.since(min_received_at), ["id"], winner="last"
        )
        self.load(latest_df)
        # Update the arrival log last, so a batch retried before this point reloads the same rows.
        self._applied.add(latest_df)

    def load(self, updates_df: DataFrame) -> None:
        self.raw.merge(updates_df)

    def result(self) -> DataFrame:
        return self.raw.read()


class MartRefresher(RawTableLoader):
    """Loads the raw table of an already built warehouse and incrementally refreshes staging and the marts.

    The result matches a full rebuild on `run_date`, which defaults to the UTC date when each batch is processed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warehouse: Warehouse,
        run_date: date | None = None,
    ):
        super().__init__(spark, folder, warehouse[RAW_TABLE])
        if self.raw.exists() and not warehouse["stg_earthquakes"].exists():
            raise ValueError(
                f"Build the warehouse at {warehouse.root} before streaming into it."
            )
        self.warehouse = warehouse
        self.run_date = run_date
        self._extend_calendar = cache(partial(extend_calendar, warehouse))

    def load(self, updates_df: DataFrame) -> None:
        updates_df, row_count = materialize_with_count(updates_df)
        run_concurrently(
            self.spark,
            partial(self.raw.merge, updates_df),
            partial(refresh_models, self.warehouse, updates_df, row_count),
            partial(self._extend_calendar, self.run_date or utc_now().date()),
        )

    def result(self) -> DataFrame:
        return self.warehouse["fct_earthquake_daily_stats"].read()
