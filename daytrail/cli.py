"""Run the jobs for one environment. Each command is designed as one scheduler task and exits with 1 on failure."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from daytrail.days import ALL_DAYS, DayRange
from daytrail.plans.code.bronze import store_daily_events, store_repository_statistics
from daytrail.plans.code.checks import check_events, check_statistics
from daytrail.plans.console.bronze import store_console_bronze
from daytrail.plans.jobs import LANDING_JOBS, SILVER_JOBS
from daytrail.plans.location.address_backfill import backfill_addresses
from daytrail.plans.location.addresses import valid_entries
from daytrail.plans.location.cache import (
    compute_cache_statistics,
    export_cache_misses,
    purge_expired,
    get_or_create_cache,
    with_stored_cache,
)
from daytrail.plans.location.features import features
from daytrail.plans.location.resolvers import make_table_resolver
from daytrail.plans.music.bronze import store_artist_details
from daytrail.plans.operations.bronze_steps import ARCHIVE_STEPS, COLLECTOR_STEPS
from daytrail.plans.operations.environment import Environment
from daytrail.plans.operations.gold import GOLD_TABLES, publish
from daytrail.plans.operations.maintenance import (
    ALL_LAYERS,
    DEFAULT_RETENTION_HOURS,
    compact_lake,
    vacuum_lake,
)
from daytrail.plans.operations.refresh import SUCCESS, refresh
from daytrail.plans.overview.data_catalog import (
    create_views,
    list_lake_entries,
    list_raw_entries,
)
from daytrail.plans.overview.monitoring import count_stored_rejections
from daytrail.plans.request_files import load_request_files
from daytrail.plans.usage.backfill import backfill
from daytrail.plans.usage.collector import collect_desktop_usage
from daytrail.session import build_session
from daytrail.sources.catalog import Catalog, read_path
from daytrail.sources.feeds import CODE_EVENTS, CODE_LOOKUPS
from daytrail.streaming.jobs import STREAMS
from daytrail.streaming.runner import TriggerConfig, await_streams

MAX_DISPLAY_ROWS = 100
BRONZE_SOURCES = {"archive": ARCHIVE_STEPS, "collected": COLLECTOR_STEPS}

# A command handler returns True on success.
Command = Callable[[Environment, Namespace], bool]


def _run_land(environment: Environment, args: Namespace) -> bool:
    """Land pushed requests in their bronze folders."""
    for job in LANDING_JOBS:
        report = job.run(environment.feeds, environment.lake, _days(args))
        print(f"{job.name}: {report.stored} stored, {report.rejected} rejected")
    return True


def _run_bronze(environment: Environment, args: Namespace) -> bool:
    """Write the daily artist, console and code API responses to bronze."""
    feeds = environment.feeds
    lake = environment.lake
    arrival_days = _days(args)
    store_artist_details(feeds, lake, arrival_days)
    store_console_bronze(feeds, lake, arrival_days)
    store_daily_events(feeds, lake, arrival_days.shifted(-1))
    failed_days = store_repository_statistics(feeds, lake, arrival_days.shifted(-1))
    return not failed_days


def _run_refresh(environment: Environment, args: Namespace) -> bool:
    """Ingest raw rows into bronze and refresh the silver tables from them, resuming any unfinished run."""
    jobs = [job for job in SILVER_JOBS if not args.jobs or job.name in args.jobs]
    outcomes = refresh(
        environment,
        _days(args),
        jobs,
        resume=not args.afresh,
        bronze=BRONZE_SOURCES[args.source],
    )
    for outcome in outcomes:
        print(f"{outcome.job}: {outcome.error or f'{outcome.row_count} rows written'}")
    return all(outcome.status == SUCCESS for outcome in outcomes)


def _files(environment: Environment, args: Namespace) -> bool:
    """Load individual request files from daily folders and quarantine unreadable ones."""
    for report in load_request_files(
        args.folder, environment.feeds, environment.lake, _days(args)
    ):
        print(f"{report.job}: {report.write.row_count} rows written")
    return True


def _run_rejections(environment: Environment, args: Namespace) -> bool:
    """Count the records quarantined by the silver jobs, by day and reason."""
    counts_df = count_stored_rejections(environment.lake)
    days = _days(args)
    _show(
        counts_df.filter(counts_df.arrival_date.between(days.first, days.last)).orderBy(
            "records", ascending=False
        )
    )
    return True


def _run_check(environment: Environment, args: Namespace) -> bool:
    """Run data quality checks on raw code events and repository statistics."""
    check_results = [
        check(environment.feeds.read_as_stored(feed, _days(args)), environment.lake)
        for check, feed in (
            (check_events, CODE_EVENTS),
            (check_statistics, CODE_LOOKUPS),
        )
    ]
    return all(
        [_show(result_df).filter("not passed").isEmpty() for result_df in check_results]
    )


def _run_backfill(environment: Environment, args: Namespace) -> bool:
    """Backfill missing desktop reports for the last 30 days."""
    job = collect_desktop_usage if args.load else backfill
    _show(job(environment.feeds, environment.lake).groupBy("status").count())
    return True


def _run_addresses(environment: Environment, args: Namespace) -> bool:
    """Purge expired address cache entries, load resolver results, and export remaining cache misses to the outbox."""
    feeds, lake = environment.feeds, environment.lake
    cache = get_or_create_cache(feeds, lake)
    print(f"{purge_expired(cache, feeds.as_of)} expired entries removed")
    if args.answers:
        resolver = make_table_resolver(
            read_path(lake.spark, args.answers), feeds.cache.grid
        )
        print(f"{backfill_addresses(feeds, lake, resolver)} points got an address")
    _show(compute_cache_statistics(cache.read(), feeds.as_of, feeds.cache))
    points = features(feeds, _days(args))
    _show(
        export_cache_misses(
            points,
            valid_entries(with_stored_cache(feeds, lake), points),
            lake,
            feeds.cache.grid,
        )
    )
    return True


def _run_gold(environment: Environment, args: Namespace) -> bool:
    """Refresh gold tables from the silver rows that arrived in the given date range."""
    tables = [
        table for table in GOLD_TABLES if not args.tables or table.name in args.tables
    ]
    for name, write_result in publish(
        environment.lake, tables, ALL_DAYS if args.rebuild else _days(args)
    ).items():
        print(f"{name}: {write_result.row_count} rows written")
    return True


def _run_maintain(environment: Environment, args: Namespace) -> bool:
    """Compact all tables and list their expired files for deletion."""
    lake = environment.lake
    reports = [
        compact_lake(lake, layers=ALL_LAYERS),
        vacuum_lake(lake, args.retention_hours, layers=ALL_LAYERS),
    ]
    return all(
        [_show(report_df).filter("status = 'error'").isEmpty() for report_df in reports]
    )


def _run_stream(environment: Environment, args: Namespace) -> bool:
    """Run streams until all available data is processed, or indefinitely with --every."""
    trigger = TriggerConfig(every=args.every, max_files=args.max_files)
    await_streams(
        *(
            STREAMS[name](environment.feeds, environment.lake, trigger)
            for name in args.streams
        )
    )
    return True


def _run_sql(environment: Environment, args: Namespace) -> bool:
    """Run a SQL query over the feeds and lake tables."""
    create_views(
        [*list_raw_entries(environment.feeds), *list_lake_entries(environment.lake)]
    )
    result_df = environment.lake.spark.sql(args.query)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)
    return True


def _show(df: DataFrame) -> DataFrame:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
    return df


def _days(args: Namespace) -> DayRange:
    end_date = args.last or args.as_of.date() - timedelta(days=1)
    return DayRange(args.first or end_date, end_date)


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="daytrail", description=__doc__)
    parser.add_argument(
        "--config",
        required=True,
        help="JSON or YAML file with the paths of all environments",
    )
    parser.add_argument(
        "--environment", help="default: $DAYTRAIL_ENVIRONMENT, or else local"
    )
    parser.add_argument(
        "--as-of",
        type=_parse_utc_timestamp,
        default=datetime.now(UTC),
        help="the moment that counts as now",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, by_day: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if by_day:
            subparser.add_argument(
                "--first",
                type=date.fromisoformat,
                help="first arrival day (default: the last)",
            )
            subparser.add_argument(
                "--last",
                type=date.fromisoformat,
                help="last arrival day (default: yesterday)",
            )
        return subparser

    add_command("land", _run_land, by_day=True)
    add_command("bronze", _run_bronze, by_day=True)
    refresh_parser = add_command("refresh", _run_refresh, by_day=True)
    refresh_parser.add_argument(
        "--jobs",
        nargs="+",
        choices=[job.name for job in SILVER_JOBS],
        help="default: all",
    )
    refresh_parser.add_argument(
        "--afresh",
        action="store_true",
        help="also run jobs that the unfinished run has done",
    )
    refresh_parser.add_argument(
        "--source",
        choices=list(BRONZE_SOURCES),
        default="archive",
        help="build on all raw rows, or only on what the landing and bronze jobs accept (default: archive)",
    )
    add_command("files", _files, by_day=True).add_argument(
        "folder", help="holds the folders location, screen and health"
    )
    add_command("rejections", _run_rejections, by_day=True)
    add_command("check", _run_check, by_day=True)
    add_command("backfill", _run_backfill).add_argument(
        "--load", action="store_true", help="land and load the reports"
    )
    addresses_parser = add_command("addresses", _run_addresses, by_day=True)
    addresses_parser.add_argument(
        "--answers", help="a table of latitude, longitude and geocoding_data"
    )
    gold_parser = add_command("gold", _run_gold, by_day=True)
    gold_parser.add_argument(
        "--rebuild", action="store_true", help="recompute all days"
    )
    gold_parser.add_argument(
        "--tables",
        nargs="+",
        choices=[table.name for table in GOLD_TABLES],
        help="default: all",
    )
    add_command("maintain", _run_maintain).add_argument(
        "--retention-hours", type=int, default=DEFAULT_RETENTION_HOURS
    )
    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("streams", nargs="+", choices=list(STREAMS))
    stream_parser.add_argument(
        "--every", help='the time between batches, such as "5 minutes"'
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most files in one batch"
    )
    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--output",
        help=f"a new folder for all rows as Parquet (default: show {MAX_DISPLAY_ROWS})",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daytrail").setLevel(logging.INFO)
    catalog = Catalog.from_file(build_session(), args.config, args.environment)
    return 0 if args.run(Environment.from_catalog(catalog, args.as_of), args) else 1
