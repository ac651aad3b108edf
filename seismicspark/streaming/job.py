"""Shared streaming job infrastructure: the file source, checkpointed start and resume, and archive replay."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seismicspark import schemas
from seismicspark.functions.times import epoch_seconds, utc_literal
from seismicspark.session import (
    core_count,
    create_scratch_folder,
    setting,
    short_lived_intermediates,
)
from seismicspark.sources.deliveries import ARRIVAL
from seismicspark.sources.tables import StoredTable

BYTES_PER_BATCH = 16 * 2**30

# By default Spark ignores files over a week older than the newest one seen. 100,000 years disables that in practice.
_UNLIMITED_FILE_AGE = "36500000d"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class ArrivalLog:
    """Append-only log of a job's processed deliveries. A batch only needs entries from its earliest arrival onward."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        # Parquet predicate pushdown supports date columns but not timestamp_ntz.
        schema = f"{columns}, received_at timestamp_ntz, delivery_id bigint, received_on date"
        self._table = StoredTable(spark, path, schema, sorted_by="received_on")

    def add(self, df: DataFrame) -> None:
        """Append `df` to the log. A retried batch is appended again, so readers must tolerate duplicates."""
        self._table.merge(df.withColumn("received_on", F.expr("date(received_at)")))

    def since(self, start_time: datetime) -> DataFrame:
        is_recent = (F.col("received_on") >= start_time.date()) & (
            F.col("received_at") >= utc_literal(start_time)
        )
        return self._table.read().filter(is_recent).drop("received_on")


class DeliveryJob(ABC):
    """Base class for jobs that stream Parquet delivery files and store their tables and checkpoint in `folder`."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(
        self, name: str, schema: str, keys: Sequence[str], dated_by: str | None = None
    ) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/{name}", schema, keys, dated_by=dated_by
        )

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations ahead of `foreachBatch`."""
        return deliveries

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the stored tables. Must be idempotent, even after a partial failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output stored so far."""

    def _apply_and_tidy_up(self, batch: DataFrame, _: int) -> None:
        with short_lived_intermediates(self.spark):
            self.apply(batch)

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        bytes_per_batch: int = BYTES_PER_BATCH,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if there is one.

        Triggers every `trigger_interval`, such as "1 minute". If unset, processes all available data and stops.
        The number of shuffle `partitions` defaults to the session setting and cannot change after the first start.
        """
        reader = self.spark.readStream.schema(schemas.DELIVERIES)
        reader = reader.options(
            maxBytesPerTrigger=bytes_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(reader.parquet(landing_dir))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_and_tidy_up)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with setting(
            self.spark,
            _SHUFFLE_PARTITIONS_KEY,
            partitions or self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY),
        ):
            return writer.start()

    def catch_up(self, landing_dir: str, partitions: int | None = None) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(landing_dir, partitions=partitions).awaitTermination()

    def replay(self, deliveries: DataFrame, num_batches: int = 3) -> DataFrame:
        """Replay archived deliveries in roughly equal-sized batches split by arrival time, and return the result."""
        landing_dir = create_scratch_folder(self.spark, "landing")
        received_at = epoch_seconds("received_at")
        probabilities = [index / num_batches for index in range(1, num_batches)]
        boundaries = deliveries.select(received_at.alias("received")).approxQuantile(
            "received", probabilities, 0.01
        )
        for lower, upper in pairwise(
            [float("-inf"), *sorted(set(boundaries)), float("inf")]
        ):
            deliveries.filter(
                (received_at > lower) & (received_at <= upper)
            ).write.mode("append").parquet(landing_dir)
            # Every state store partition is committed in every batch, so more than one per core only adds overhead.
            self.catch_up(landing_dir, partitions=core_count(self.spark))
        return self.result()


def unless_outranked(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    winner: Literal["first", "last"],
) -> DataFrame:
    """Return the `incoming` rows that have a new key or take precedence over the `existing` rows for their key.

    `winner` selects whether the first or last arrival takes precedence. Ties go to the existing row.
    """
    existing_arrivals = existing.select(
        F.struct(*keys).alias("_key"), F.struct(*ARRIVAL).alias("_arrival")
    )
    keys_equal = " AND ".join(f"{key} = _key.{key}" for key in keys)
    existing_has_precedence = (
        f"_arrival {'<=' if winner == 'first' else '>='} struct({', '.join(ARRIVAL)})"
    )
    return incoming.join(
        existing_arrivals,
        F.expr(f"{keys_equal} AND {existing_has_precedence}"),
        "left_anti",
    )
