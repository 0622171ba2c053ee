"""Measure how punctual a transit network is, from its GTFS-Realtime feed and its timetable."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial, reduce
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stopclock.analytics import aggregation
from stopclock.analytics.summaries import compute_route_performance
from stopclock.ingest.archive import FeedArchive
from stopclock.ingest.cycle import ingest
from stopclock.ingest.health import import_poll_log
from stopclock.ingest.upsert import import_facts
from stopclock.operators.constraints import ConstraintViolation, build_constraint_report
from stopclock.plans.catalog import discover_queries
from stopclock.plans.options import BadOption, parse_options
from stopclock.schedule.downloads import DEFAULT_AGENCY, Downloads
from stopclock.schedule.refresh import refresh_schedule
from stopclock.schedule.timetable import Timetable
from stopclock.schemas import SNAPSHOTS
from stopclock.session import get_spark_session
from stopclock.settings import (
    ARCHIVE_RETENTION_DAYS,
    DEFAULT_INGEST,
    DEFAULT_WINDOW,
    POLL_INTERVAL_SECONDS,
    IngestSettings,
    OnTimeWindow,
)
from stopclock.sources.feed_codec import decode_snapshots
from stopclock.sources.files import Location
from stopclock.sources.layers import WriteConflict
from stopclock.sources.snapshot_files import read_snapshot_files, stream_snapshot_files
from stopclock.sources.warehouse import Warehouse
from stopclock.streaming.alerts import DelayAlerts
from stopclock.streaming.facts import LatestState, LiveHourlySummary, LiveIngest
from stopclock.streaming.job import StreamJob, run_until_signalled, read_table_stream
from stopclock.streaming.monitors import FeedHealth, UnscheduledTrips
from stopclock.streaming.sessions import VehicleSessions
from stopclock.workspace import checkpoint

logger = logging.getLogger(__name__)

STREAMING_JOBS = {
    job.name: job
    for job in (
        LatestState,
        LiveHourlySummary,
        FeedHealth,
        DelayAlerts,
        VehicleSessions,
        UnscheduledTrips,
    )
}


class JobFailedError(Exception):
    """Raised when a job runs to completion but detects a problem that needs attention."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stopclock").setLevel(logging.INFO)
    try:
        args.run(args)
    except (
        FileNotFoundError,
        BadOption,
        ConstraintViolation,
        WriteConflict,
        JobFailedError,
    ) as error:
        logger.error("%s: %s", type(error).__name__, error)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = ArgumentParser(prog="stopclock", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    subparser = add_command(
        "ingest",
        run_ingest,
        _add_warehouse_option,
        _add_poll_options,
        _add_archive_option,
    )
    subparser.add_argument(
        "--keep-newer", action="store_true", help="keep rows written by later polls"
    )
    subparser.add_argument(
        "--aggregate", action="store_true", help="refresh touched dates' summaries"
    )

    add_command(
        "stream",
        run_stream,
        _add_warehouse_option,
        _add_poll_options,
        _add_archive_option,
        _add_trigger_options,
    )

    subparser = add_command(
        "watch",
        run_watch,
        _add_warehouse_option,
        _add_poll_options,
        _add_trigger_options,
        _add_output_options,
    )
    subparser.add_argument("job", choices=STREAMING_JOBS)
    subparser.add_argument(
        "--agency", default=DEFAULT_AGENCY, help="whose timetable trips are held to"
    )

    subparser = add_command(
        "aggregate",
        run_aggregate,
        _add_warehouse_option,
        _add_punctuality_options,
        _add_output_options,
    )
    _add_date_option(
        subparser, "--date", "the service date to rebuild; default: yesterday"
    )
    _add_date_option(
        subparser, "--start", "the first date of a backfill; overrides --date"
    )
    _add_date_option(
        subparser, "--end", "the last date of a backfill; default: yesterday"
    )
    _add_date_option(subparser, "--today", "default: today in the time zone")

    subparser = add_command(
        "route-otp", run_route_otp, _add_warehouse_option, _add_output_options
    )
    subparser.add_argument("routes", nargs="+", metavar="ROUTE_ID")
    _add_date_option(subparser, "--start", "the first service date", required=True)
    _add_date_option(subparser, "--end", "the last service date", required=True)

    subparser = add_command(
        "load-schedule", run_load_schedule, _add_warehouse_option, _add_output_options
    )
    subparser.add_argument(
        "location", help="a zip, a folder of zips or an unpacked timetable"
    )
    subparser.add_argument(
        "--roll-back", action="store_true", help="replace even a later download"
    )
    agency_group = subparser.add_mutually_exclusive_group()
    agency_group.add_argument(
        "--agency", default=DEFAULT_AGENCY, help="whose timetable this is"
    )
    agency_group.add_argument(
        "--agency-per-folder",
        action="store_true",
        help="name each zip's agency after its folder",
    )

    subparser = add_command("import", run_import, _add_warehouse_option)
    subparser.add_argument("--facts", metavar="PARQUET")
    subparser.add_argument("--poll-log", metavar="PARQUET")

    add_command("check", run_check, _add_warehouse_option, _add_output_options)

    subparser = add_command(
        "maintain",
        run_maintain,
        _add_warehouse_option,
        _add_time_zone_option,
        _add_output_options,
    )
    subparser.add_argument("--retention-days", type=int, default=ARCHIVE_RETENTION_DAYS)
    _add_date_option(subparser, "--today", "default: today in the time zone")

    subparser = add_command("query", run_query, _add_output_options)
    subparser.add_argument("name", choices=discover_queries(), metavar="NAME")
    subparser.add_argument("data_dir", help="a warehouse, or a folder of input tables")
    subparser.add_argument(
        "options", nargs="*", metavar="OPTION=VALUE", help="see docs/queries.md"
    )

    add_command("list", run_list)
    return parser


def run_ingest(args: Namespace) -> None:
    """Upsert the landed snapshots into the fact table and log each poll."""
    warehouse = _warehouse(args)
    snapshots = _read_snapshots(args, streaming=False)
    if archive := _open_archive(args):
        archive.add(snapshots)
    dates = ingest(warehouse, snapshots, _settings(args), args.keep_newer).service_dates
    if args.aggregate:
        facts = warehouse.facts.read_partitions(dates)
        aggregation.overwrite_summaries(
            warehouse, facts, dates, _build_on_time_window(args)
        )


def run_stream(args: Namespace) -> None:
    """Continuously ingest snapshots as they land."""
    job = LiveIngest(_warehouse(args), _settings(args), _open_archive(args))
    _run_streaming_job(job, _read_snapshots(args, streaming=True), args)


def run_watch(args: Namespace) -> None:
    """Keep a live view of the feed up to date as snapshots land."""
    warehouse = _warehouse(args)
    job_factory = STREAMING_JOBS[args.job]
    if job_factory is UnscheduledTrips:
        job_factory = partial(
            job_factory, timetable=Timetable.stored(warehouse, args.agency)
        )
    job = job_factory(warehouse, _settings(args))
    _run_streaming_job(
        job, decode_snapshots(_read_snapshots(args, streaming=True)), args
    )
    _write_or_show(job.result(), args)


def run_aggregate(args: Namespace) -> None:
    """Rebuild the daily and hourly summaries for a single date or a date range."""
    warehouse = _open_existing_warehouse(args)
    dates = aggregation.resolve_service_dates(
        _resolve_today(args), args.date, args.start, args.end
    )
    facts = warehouse.facts.read_partitions(dates)
    _write_or_show(
        aggregation.aggregate(warehouse, facts, dates, _build_on_time_window(args)),
        args,
    )


def run_route_otp(args: Namespace) -> None:
    """Report the on-time performance of routes over a date range."""
    facts = _open_existing_warehouse(args).facts.read()
    _write_or_show(
        compute_route_performance(facts, args.routes, args.start, args.end), args
    )


def run_load_schedule(args: Namespace) -> None:
    """Validate timetable files and overwrite the corresponding tables."""
    warehouse = _warehouse(args)
    agency_id = None if args.agency_per_folder else args.agency
    downloads = Downloads.from_location(warehouse.spark, args.location, agency_id)
    report = refresh_schedule(warehouse, downloads, args.roll_back)
    _write_or_show(report, args)
    if report.isEmpty():
        raise JobFailedError(f"{args.location} holds no timetable")
    if rejected_count := report.where(
        col("status").isin("unreadable", "failed")
    ).count():
        raise JobFailedError(
            f"{rejected_count} files were refused; their tables are unchanged"
        )


def run_import(args: Namespace) -> None:
    """Import externally collected facts and poll logs."""
    warehouse = _warehouse(args)
    if args.facts:
        import_facts(warehouse.facts, warehouse.spark.read.parquet(args.facts))
    if args.poll_log:
        import_poll_log(warehouse.poll_log, warehouse.spark.read.parquet(args.poll_log))


def run_check(args: Namespace) -> None:
    """Create any missing tables and validate each table's key and required columns."""
    reports = (
        build_constraint_report(table.read(), table.spec)
        for table in _warehouse(args).core_tables()
    )
    report = checkpoint(reduce(DataFrame.unionByName, reports))
    _write_or_show(report, args)
    if failed_count := report.where(~col("passes")).count():
        raise JobFailedError(f"{failed_count} tables break their constraints")


def run_maintain(args: Namespace) -> None:
    """Compact recent fact, poll log and archive partitions, and list deletable folders."""
    warehouse = _open_existing_warehouse(args)
    today = _resolve_today(args)
    warehouse.poll_log.compact([today - timedelta(days=today.weekday(), weeks=1)])
    warehouse.facts.compact(
        [today - timedelta(days=days_ago) for days_ago in range(1, 8)]
    )
    for folder in (
        warehouse.facts.unused_folders() + warehouse.poll_log.unused_folders()
    ):
        logger.warning(
            "%s is unused and can be deleted once running jobs have ended", folder
        )
    archive = FeedArchive(warehouse.spark, warehouse.root, args.time_zone)
    archive.compact(today - timedelta(days=1))
    _write_or_show(
        archive.expire(today, args.retention_days).orderBy("archive_date"), args
    )


def run_query(args: Namespace) -> None:
    """Run a built-in query on a warehouse or a folder of input tables."""
    query = discover_queries()[args.name]
    options = parse_options(
        query, dict(option.partition("=")[::2] for option in args.options)
    )
    _write_or_show(query(get_spark_session(), args.data_dir, **options), args)


def run_list(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name:27}{inspect.getdoc(query).splitlines()[0]}")


def _add_warehouse_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )


def _add_archive_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--archive", action="store_true", help="also keep the raw payloads"
    )


def _add_punctuality_options(parser: ArgumentParser) -> None:
    _add_seconds_option(
        parser, "--early", DEFAULT_WINDOW.early, "the least delay that is on time"
    )
    _add_seconds_option(
        parser, "--late", DEFAULT_WINDOW.late, "the greatest delay that is on time"
    )
    _add_time_zone_option(parser)


def _add_time_zone_option(parser: ArgumentParser) -> None:
    zone = DEFAULT_INGEST.time_zone
    parser.add_argument(
        "--time-zone", default=zone, help=f"the network's clock; default: {zone}"
    )


def _add_poll_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--snapshots", required=True, help="the folder in which polls land"
    )
    parser.add_argument(
        "--format",
        choices=("parquet", "files"),
        default="parquet",
        help="rows of a snapshot table (the default), or one gzip file per poll",
    )
    parser.add_argument(
        "--collector",
        default=DEFAULT_INGEST.collector,
        help="tells apart writers of one warehouse",
    )
    _add_seconds_option(
        parser, "--max-feed-age", DEFAULT_INGEST.max_feed_age, "older feeds are stale"
    )
    _add_punctuality_options(parser)


def _add_trigger_options(parser: ArgumentParser) -> None:
    _add_seconds_option(
        parser, "--interval", POLL_INTERVAL_SECONDS, "the time between batches"
    )
    parser.add_argument(
        "--until-done", action="store_true", help="stop when no snapshot is left"
    )


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many rows to print otherwise"
    )


def _add_seconds_option(
    parser: ArgumentParser, flag: str, default: int, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=int,
        default=default,
        metavar="SECONDS",
        help=f"{help_text}; default: {default}",
    )


def _add_date_option(
    parser: ArgumentParser, flag: str, help_text: str, required: bool = False
) -> None:
    parser.add_argument(
        flag,
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        required=required,
        help=help_text,
    )


def _warehouse(args: Namespace) -> Warehouse:
    return Warehouse(get_spark_session(), args.warehouse)


def _open_existing_warehouse(args: Namespace) -> Warehouse:
    Location(get_spark_session(), args.warehouse).require()
    return _warehouse(args)


def _resolve_today(args: Namespace) -> date:
    return args.today or datetime.now(ZoneInfo(args.time_zone)).date()


def _open_archive(args: Namespace) -> FeedArchive | None:
    return (
        FeedArchive(get_spark_session(), args.warehouse, args.time_zone)
        if args.archive
        else None
    )


def _build_on_time_window(args: Namespace) -> OnTimeWindow:
    return OnTimeWindow(args.early, args.late)


def _settings(args: Namespace) -> IngestSettings:
    return IngestSettings(
        _build_on_time_window(args), args.max_feed_age, args.time_zone, args.collector
    )


def _read_snapshots(args: Namespace, streaming: bool) -> DataFrame:
    spark = get_spark_session()
    Location(spark, args.snapshots).require()
    if args.format == "files":
        reader = stream_snapshot_files if streaming else read_snapshot_files
        return reader(spark, args.snapshots, args.time_zone)
    if streaming:
        return read_table_stream(spark, args.snapshots, SNAPSHOTS)
    return (
        spark.read.schema(SNAPSHOTS.ddl)
        .parquet(args.snapshots)
        .select(*SNAPSHOTS.columns)
    )


def _run_streaming_job(job: StreamJob, polls: DataFrame, args: Namespace) -> None:
    run_until_signalled(job.start(polls, None if args.until_done else args.interval))


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
