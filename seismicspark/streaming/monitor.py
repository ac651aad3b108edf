"""Streaming data quality checks on incoming deliveries."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismicspark.functions.columns import all_not_null
from seismicspark.functions.coordinates import position_columns
from seismicspark.functions.times import utc_time
from seismicspark.quality import rules
from seismicspark.streaming.job import DeliveryJob

_KEYS = ["received_date", "net"]


def _failure_conditions() -> dict[str, Column]:
    return {
        "invalid": ~all_not_null("id", "properties"),
        "no_magnitude": F.col("properties.mag").isNull(),
        "bad_magnitude": rules.bad_magnitude("properties.mag"),
        "bad_significance": rules.bad_significance("properties.sig"),
        "bad_tsunami": rules.bad_tsunami_flag("properties.tsunami"),
        "bad_coordinates": rules.bad_position(),
        "future_events": utc_time("properties.time") > F.col("received_at"),
    }


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, since stateful deduplication has no map-side step."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


class QualityMonitor(DeliveryJob):
    """Counts the deliveries that fail each check by arrival date and network. Duplicates are counted once.

    Seen delivery IDs and running counts are held in Spark's state store, so each micro-batch reads and writes
    only the counts that it changes.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counts_ddl = ", ".join(
            f"{name} bigint" for name in ("deliveries", *_failure_conditions())
        )
        self.counts = self.table(
            "counts", f"received_date date, net string, {counts_ddl}", _KEYS
        )

    def prepare(self, deliveries_df: DataFrame) -> DataFrame:
        failure_conditions = _failure_conditions()
        flagged_df = deliveries_df.select("*", *position_columns()).select(
            "delivery_id",
            F.col("received_at").cast("date").alias("received_date"),
            "properties.net",
            *[condition.alias(name) for name, condition in failure_conditions.items()],
        )
        return (
            flagged_df.mapInArrow(
                _deduplicate_per_batch, flagged_df.schema.toNullable()
            )
            .dropDuplicates(["delivery_id"])
            .groupBy(*_KEYS)
            .agg(
                F.count("*").alias("deliveries"),
                *[F.count_if(name).alias(name) for name in failure_conditions],
            )
        )

    def apply(self, batch_df: DataFrame) -> None:
        self.counts.merge(batch_df)

    def result(self) -> DataFrame:
        return self.counts.read()
