"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from seismicspark import catalog, schemas
from seismicspark.functions.times import utc_now
from seismicspark.plans import backfill, ingest, replication, star_schema
from seismicspark.plans.daily_run import run_daily
from seismicspark.quality import checks, quarantine
from seismicspark.session import build_session, materialize
from seismicspark.sources import deliveries, feed
from seismicspark.sources.database import Database, DatabaseTable
from seismicspark.sources.feed import FeedRequest
from seismicspark.sources.tables import StoredTable
from seismicspark.sources.warehouse import RAW_TABLE, TABLES, Warehouse, raw_table
from seismicspark.streaming.activity import RegionWindows, SwarmSessions
from seismicspark.streaming.alerts import MagnitudeNotices, OverdueReviews, SiteAlerts
from seismicspark.streaming.loading import MartRefresher, RawTableLoader
from seismicspark.streaming.monitor import QualityMonitor

Options = argparse.Namespace

# Job name -> (job class, name of its additional required option, if any).
_STREAMING_JOBS = {
    "ingest": (RawTableLoader, "raw"),
    "refresh-marts": (MartRefresher, "warehouse"),
    "site-alerts": (SiteAlerts, "sites"),
    "region-windows": (RegionWindows, None),
    "swarm-sessions": (SwarmSessions, None),
    "magnitude-notices": (MagnitudeNotices, None),
    "overdue-reviews": (OverdueReviews, None),
    "quality-monitor": (QualityMonitor, None),
}

_PATH_HELP = {
    "raw": "folder of the operational raw table",
    "warehouse": "root folder of the warehouse",
    "snapshots": "folder of the snapshot table",
    "clean": "folder of the table of clean rows",
    "faulty": "folder of the table of faulty rows",
    "deliveries": "Parquet table of feed deliveries",
    "sites": "Parquet table of building sites",
    "landing": "folder in which Parquet files of deliveries land",
    "folder": "folder for the job's tables and checkpoint",
    "data": "folder that holds the five input tables",
}


def _build_feed_request(options: Options) -> FeedRequest:
    return FeedRequest(options.min_magnitude, options.limit or None, options.timeout)


def _fetch_responses(spark: SparkSession, options: Options) -> DataFrame:
    if options.responses:
        return spark.read.schema(schemas.RESPONSES).parquet(options.responses)
    urls = enumerate(
        map(_build_feed_request(options).url, options.endpoint), start=time.time_ns()
    )
    requests = spark.createDataFrame(
        list(urls), "response_id bigint, request_url string"
    )
    return materialize(feed.fetch(requests, options.timeout))


def _get_database_table(spark: SparkSession, options: Options) -> DatabaseTable:
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    database = Database(options.url, properties, options.connections)
    return DatabaseTable(spark, database, options.table, schemas.RAW_EVENTS, ["id"])


def _read_existing_table(table: StoredTable) -> DataFrame:
    """Read `table`, exiting if it is missing so that a mistyped path is not treated as an empty table."""
    if not table.exists():
        raise SystemExit(f"There is no table at {table.path}")
    return table.read()


def _ingest(spark: SparkSession, options: Options) -> int:
    """Upsert the feed into a database or folder. Exits with 1 if any response is rejected; valid ones still load."""
    table = (
        _get_database_table(spark, options)
        if options.url
        else raw_table(spark, options.raw)
    )
    report = ingest.ingest(
        _fetch_responses(spark, options), table, _build_feed_request(options)
    )
    print(
        f"extracted {report.rows_extracted}, affected {report.rows_affected}, rejected {report.rejections}"
    )
    return 1 if report.rejections else 0


def _backfill(spark: SparkSession, options: Options) -> int:
    """Fetch and upsert a time range in slices that fit the feed's limit. Exits with 1 if a 1 ms slice hits it."""
    request = _build_feed_request(options)

    def fetch_slices(slices: DataFrame) -> DataFrame:
        return feed.fetch(
            backfill.build_slice_requests(slices, options.endpoint, request),
            options.timeout,
            options.tasks,
        )

    report = backfill.run_backfill(
        raw_table(spark, options.raw), fetch_slices, request, options.start, options.end
    )
    print(f"affected {report.rows_affected} in {report.requests} requests")
    for (timestamp_ms,) in report.crowded.toLocalIterator():
        print(f"the answer for millisecond {timestamp_ms} was full")
    return 0 if report.crowded.isEmpty() else 1


def _reload(spark: SparkSession, options: Options) -> None:
    """Overwrite each feed's rows in a snapshot table with its latest valid response."""
    table = StoredTable(
        spark, options.snapshots, schemas.FEED_SNAPSHOTS, ["request_url"]
    )
    print(f"loaded {ingest.reload_snapshots(_fetch_responses(spark, options), table)}")


def _load_database(spark: SparkSession, options: Options) -> None:
    """Upsert each event's latest delivery into a database table in a single transaction."""
    batch = deliveries.latest_rows(
        spark.read.schema(schemas.DELIVERIES).parquet(options.deliveries)
    )
    print(f"affected {_get_database_table(spark, options).upsert(batch)}")


def _replicate(spark: SparkSession, options: Options) -> None:
    """Replicate the raw table from a database or folder into the warehouse."""
    source = (
        _get_database_table(spark, options)
        if options.url
        else _read_existing_table(raw_table(spark, options.raw))
    )
    warehouse = Warehouse(spark, options.warehouse)
    if options.new_rows_only:
        rows_copied = replication.sync_new_rows(source, warehouse)
    else:
        rows_copied = replication.replicate(
            source.read() if options.url else source, warehouse
        )
    print(f"copied {rows_copied}")


def _build(spark: SparkSession, options: Options) -> None:
    """Rebuild staging and the five marts."""
    star_schema.build(
        Warehouse(spark, options.warehouse), options.run_date, options.raw_name
    )


def _check(spark: SparkSession, options: Options) -> int:
    """Run the 29 data quality checks on the warehouse tables. Exits with 1 if any check fails."""
    warehouse = Warehouse(spark, options.warehouse)
    results = checks.report(
        {table: _read_existing_table(warehouse[table]) for table in TABLES},
        options.as_of,
    ).collect()
    for table, check, column, failures, passed in results:
        print(f"{'pass' if passed else 'FAIL'} {check} {table}.{column}: {failures}")
    return 0 if all(result.passed for result in results) else 1


def _quarantine(spark: SparkSession, options: Options) -> None:
    """Split the warehouse's raw table into deduplicated valid events and quarantined rows with failure reasons."""
    quarantine.quarantine_invalid_rows(
        _read_existing_table(Warehouse(spark, options.warehouse)[RAW_TABLE]),
        StoredTable(spark, options.clean, quarantine.CLEAN_EVENTS_SCHEMA),
        StoredTable(spark, options.faulty, quarantine.QUARANTINED_EVENTS_SCHEMA),
        options.as_of,
    )


def _refresh(spark: SparkSession, options: Options) -> int:
    """Run or resume the daily pipeline: ingest, replicate and build. Exits with 1 if any response is rejected."""
    operational_table = raw_table(spark, options.raw)
    warehouse = Warehouse(spark, options.warehouse)
    report = run_daily(
        _fetch_responses(spark, options),
        operational_table,
        warehouse,
        options.run_date,
        _build_feed_request(options),
    )
    print(f"ran {', '.join(report.stages) or 'nothing'}, rejected {report.rejections}")
    return 1 if report.rejections else 0


def _list_superseded(spark: SparkSession, options: Options) -> None:
    """List superseded warehouse table folders, which new readers no longer need, for a cleanup job to remove."""
    warehouse = Warehouse(spark, options.warehouse)
    for table in TABLES:
        for folder in warehouse[table].superseded_folders():
            print(folder)


def _run_stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job from its checkpoint."""
    job_class, required_option = _STREAMING_JOBS[options.job]
    loaders = {
        "raw": raw_table,
        "warehouse": Warehouse,
        "sites": lambda spark, path: spark.read.parquet(path),
    }
    extra_args = (
        [loaders[required_option](spark, getattr(options, required_option))]
        if required_option
        else []
    )
    job_class(spark, options.folder, *extra_args).start(
        options.landing, options.interval
    ).awaitTermination()


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a named query over a data directory."""
    result = catalog.queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _add_path_args(command: argparse.ArgumentParser, *names: str) -> None:
    for name in names:
        command.add_argument(
            f"--{name}", required=True, metavar="PATH", help=_PATH_HELP[name]
        )


def _add_request_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--min-magnitude", type=float, default=FeedRequest.min_magnitude
    )
    command.add_argument(
        "--limit",
        type=int,
        default=FeedRequest.limit,
        help="events per response; 0 for all",
    )
    command.add_argument(
        "--timeout", type=float, default=FeedRequest.timeout_seconds, metavar="SECONDS"
    )


def _add_feed_args(command: argparse.ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--endpoint",
        action="append",
        metavar="URL",
        help="an event service to poll; repeatable",
    )
    source_group.add_argument(
        "--responses",
        metavar="PATH",
        help="Parquet table of polls that were already made",
    )
    _add_request_args(command)


def _add_connection_args(command: argparse.ArgumentParser) -> None:
    command.add_argument("--table", default=RAW_TABLE)
    command.add_argument(
        "--properties",
        type=Path,
        metavar="FILE",
        help="JSON file of JDBC options, such as the login",
    )
    command.add_argument("--connections", type=int, default=Database.connections)


def _add_operational_table_args(command: argparse.ArgumentParser) -> None:
    storage_group = command.add_mutually_exclusive_group(required=True)
    storage_group.add_argument("--url", help="JDBC URL")
    storage_group.add_argument("--raw", metavar="PATH", help=_PATH_HELP["raw"])
    _add_connection_args(command)


def _add_run_date_arg(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=utc_now().date(),
        help="default: today in UTC",
    )


def _add_as_of_arg(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="default: now in UTC",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seismicspark", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master URL; by default that of the environment"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        action: Callable[[SparkSession, Options], int | None],
        *path_options: str,
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        _add_path_args(command, *path_options)
        return command

    command = add_command("refresh", _refresh, "raw", "warehouse")
    _add_feed_args(command)
    _add_run_date_arg(command)

    command = add_command("ingest", _ingest)
    _add_feed_args(command)
    _add_operational_table_args(command)

    _add_feed_args(add_command("reload", _reload, "snapshots"))

    command = add_command("backfill", _backfill, "raw")
    command.add_argument(
        "--endpoint", required=True, metavar="URL", help="the event service to ask"
    )
    command.add_argument(
        "--tasks", type=int, default=4, help="how many tasks may ask it at once"
    )
    command.add_argument(
        "--start",
        type=datetime.fromisoformat,
        default=datetime.min,
        help="default: the earliest",
    )
    command.add_argument(
        "--end",
        type=datetime.fromisoformat,
        default=datetime.max,
        help="default: the latest",
    )
    _add_request_args(command)

    command = add_command("load-database", _load_database, "deliveries")
    command.add_argument("--url", required=True, help="JDBC URL")
    _add_connection_args(command)

    command = add_command("replicate", _replicate, "warehouse")
    command.add_argument(
        "--new-rows-only", action="store_true", help="sync from the stored cursor"
    )
    _add_operational_table_args(command)

    command = add_command("build", _build, "warehouse")
    command.add_argument(
        "--raw-name",
        help="a catalog table to read instead of the warehouse's raw table",
    )
    _add_run_date_arg(command)

    _add_as_of_arg(add_command("check", _check, "warehouse"))
    _add_as_of_arg(
        add_command("quarantine", _quarantine, "warehouse", "clean", "faulty")
    )
    add_command("superseded", _list_superseded, "warehouse")

    jobs = add_command("stream", _run_stream).add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, (job_class, required_option) in _STREAMING_JOBS.items():
        command = jobs.add_parser(name, help=inspect.getdoc(job_class).splitlines()[0])
        command.add_argument(
            "--interval",
            help='such as "1 minute"; without it the job stops once it has caught up',
        )
        _add_path_args(command, "landing", "folder", *filter(None, [required_option]))

    command = add_command("query", _run_query, "data")
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}: {query.__doc__}" for name, query in catalog.queries().items()
    )
    command.add_argument(
        "name",
        choices=catalog.queries(),
        metavar="NAME",
        help="one of the queries below",
    )
    command.add_argument(
        "--output",
        metavar="PATH",
        help="a new folder for the result; without it a few rows show",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return (
        options.action(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
        or 0
    )
