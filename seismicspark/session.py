"""Spark session configuration, and materialization of intermediate results so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seismicspark.paths import folder_for_block, create_temp_folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The recommended settings affect performance only, never results."""
    builder = SparkSession.builder.appName("seismicspark")
    builder = builder.config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a table is the total size of its files."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _shared_checkpoint_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can read and write."
        )
    folder = tempfile.mkdtemp(prefix="seismicspark-")
    spark.conf.set(CHECKPOINT_DIR, folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder under the shared checkpoint folder. It is deleted when the application exits."""
    return create_temp_folder(spark, _shared_checkpoint_folder(spark), purpose)


@contextmanager
def short_lived_intermediates(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete data materialized within this context on exit, so that a stream or loop does not exhaust storage.

    Yields a variant of `materialize` for results that must outlive the context.
    """
    with folder_for_block(spark, _shared_checkpoint_folder(spark), "steps") as folder:
        materialize_result = partial(copy_context().run, materialize)
        token = _block_folder.set(folder)
        try:
            yield materialize_result
        finally:
            _block_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage as Parquet and read them back, so that they are computed only once.

    This truncates the lineage like a checkpoint, and also gives downstream steps column pruning and
    accurate size statistics for join planning.
    """
    path = _new_step_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, num_buckets: int, key: str) -> DataFrame:
    """Materialize wide rows bucketed by `key`, so that joins on that key do not shuffle them again.

    `rows` should already be partitioned by `key` into `num_buckets` partitions.
    """
    spark = rows.sparkSession
    table_name = f"default.step_{uuid.uuid4().hex}"
    writer = rows.write.format("parquet").options(
        path=_new_step_path(spark), compression="zstd"
    )
    writer.bucketBy(num_buckets, key).saveAsTable(table_name)
    # Spark reads bucketing metadata only from the catalog. After the table is dropped, the DataFrame retains that
    # metadata and the files remain.
    materialized = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return materialized


def _new_step_path(spark: SparkSession) -> str:
    return f"{_block_folder.get() or create_scratch_folder(spark, 'step')}/{uuid.uuid4().hex}"


def materialize_measured(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Materialize `rows` and return them with the value of the aggregate `measure`, computed in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, measure.alias("measure")))
    return materialized, observation.get["measure"]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return them with the row count."""
    return materialize_measured(rows, F.count("*"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, waiting for all of them to finish before raising the first failure."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
