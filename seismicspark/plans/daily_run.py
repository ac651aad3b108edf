"""The daily pipeline from the feed to the marts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismicspark.operators.skew import salted_join
from seismicspark.plans import star_schema
from seismicspark.plans.ingest import PollLog, ingest
from seismicspark.plans.replication import replicate
from seismicspark.sources.feed import FeedRequest
from seismicspark.sources.tables import StoredTable
from seismicspark.sources.warehouse import RAW_TABLE, Warehouse

log = logging.getLogger(__name__)

_PROCESSED_RESPONSES_SCHEMA = (
    "response_id bigint, request_url string, verdict string, extracted bigint"
)


@dataclass(frozen=True)
class RunReport:
    stages: list[str]
    """The stages that had new input to process."""
    rejections: dict[str, int]
    """The number of new responses rejected in this run, by reason."""


def run_daily(
    responses: DataFrame,
    operational_table: StoredTable,
    warehouse: Warehouse,
    run_date: date,
    request: FeedRequest = FeedRequest(),
) -> RunReport:
    """Ingest `responses` into `operational_table`, replicate it to the warehouse and rebuild the models.

    The warehouse tracks the processed responses and the input version that each downstream stage last
    completed. A restarted run therefore resumes where it stopped, and the result does not depend on how
    the responses are split across runs.
    """
    spark, stages_run = warehouse.spark, []
    processed_responses = warehouse.bookkeeping(
        "seen_responses", _PROCESSED_RESPONSES_SCHEMA, ["response_id"]
    )
    checkpoints = warehouse.bookkeeping(
        "finished_stages", "stage string, input string", ["stage"]
    )
    last_input_by_stage = dict(checkpoints.read().collect())

    def run_once(stage: str, stage_input: str, action: Callable[[], object]) -> None:
        if last_input_by_stage.get(stage) == stage_input:
            log.info(
                "Skipping %s, which has already finished for %s", stage, stage_input
            )
            return
        action()
        checkpoints.merge(
            spark.range(1).select(
                F.lit(stage).alias("stage"), F.lit(stage_input).alias("input")
            )
        )
        stages_run.append(stage)

    if processed_responses.exists():
        responses = salted_join(
            responses, processed_responses.read(), ["response_id"], "left_anti"
        )
    report = ingest(
        responses,
        operational_table,
        request,
        PollLog(spark, f"{warehouse.root}/bookkeeping/polls"),
    )
    if not report.verdicts.isEmpty():
        processed_responses.merge(report.verdicts)
        stages_run.append("ingest")

    source_version = (
        f"version {operational_table.version()} of {operational_table.path}"
    )
    run_once(
        "replicate",
        source_version,
        lambda: replicate(operational_table.read(), warehouse),
    )
    raw_version = f"version {warehouse[RAW_TABLE].version()} on {run_date}"
    run_once("build", raw_version, lambda: star_schema.build(warehouse, run_date))
    return RunReport(stages_run, report.rejections)
