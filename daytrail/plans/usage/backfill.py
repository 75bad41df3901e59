"""Backfill the daily reports that desktops missed, for example because they were switched off."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.days import DayRange
from daytrail.functions.times import SECONDS_PER_DAY, iso_date
from daytrail.operators.lookup import semi_join
from daytrail.operators.merge import insert_missing
from daytrail.plans.screen.reports import DESKTOP
from daytrail.plans.usage.rollup import aggregate_daily_app_usage
from daytrail.plans.usage.sessions import LOG_EPOCH
from daytrail.session import materialize
from daytrail.sources.day_folders import DayPartitionedStore
from daytrail.sources.feeds import USAGE_HOSTS, USAGE_SESSIONS, Feeds
from daytrail.sources.lake import Lake
from daytrail.sources.table import Table

LOOK_BACK_DAYS = 30
MANIFEST_KEY = "silver/usage/processed_days"

_HOST_DAY_KEY = ["host_id", "usage_date"]
_REPORT_SCHEMA = """
    host_id bigint, user_id bigint, device_type string, device_id string, device_name string,
    usage_date date, updated_at timestamp,
    data array<struct<
        bundle_id string, device_model string, usage_date_local date,
        total_usage_seconds double, total_usage_minutes double>>"""


def get_sent_reports_store(lake: Lake) -> DayPartitionedStore:
    """Return the outbox of backfilled reports, which use the same format as reports pushed by desktops."""
    return lake.folders("outbox/usage/desktop_reports", _REPORT_SCHEMA)


def missing_days(
    hosts_df: DataFrame, date_range: DayRange, manifest: Table
) -> DataFrame:
    """Return one row per host and day in ``date_range`` absent from both ``processed_dates`` and the manifest."""
    all_dates = F.sequence(F.lit(date_range.first), F.lit(date_range.last)).cast(
        "array<string>"
    )
    missing_dates = F.array_except(
        all_dates, F.coalesce("processed_dates", F.array())
    ).cast("array<date>")
    host_days_df = hosts_df.select(
        "host_id",
        "user_id",
        "device_id",
        "device_name",
        F.explode(missing_dates).alias("usage_date"),
    )
    if not manifest.exists():
        return host_days_df
    processed_df = manifest.read().filter(
        F.col("usage_date").between(date_range.first, date_range.last)
    )
    return host_days_df.join(processed_df, _HOST_DAY_KEY, "left_anti")


def build_reports(
    host_days_df: DataFrame, usage_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Build one report per host and day with an array of app usage; ``status`` is ``empty`` if there is none.

    ``usage_df`` is pre-aggregated, so the array size scales with a desktop's app count, not its session count.
    """
    app_usage = F.struct(
        "bundle_id",
        "device_model",
        F.col("usage_date").alias("usage_date_local"),
        "total_usage_seconds",
        "total_usage_minutes",
    )
    has_usage = F.isnotnull("total_usage_seconds")
    grouped_usage = host_days_df.join(usage_df, _HOST_DAY_KEY, "left").groupBy(
        *host_days_df.columns
    )
    return grouped_usage.agg(
        F.sort_array(F.collect_list(F.when(has_usage, app_usage))).alias("data"),
        F.count_if(has_usage).alias("app_rows"),
        F.zeroifnull(F.sum("total_usage_seconds")).alias("total_seconds"),
        F.when(F.bool_or(has_usage), "sent").otherwise("empty").alias("status"),
        F.lit(DESKTOP).alias("device_type"),
        F.lit(as_of).alias("updated_at"),
    )


def filter_sessions_for_missing_days(
    missing_df: DataFrame, hosts_df: DataFrame, sessions_df: DataFrame
) -> DataFrame:
    """Filter sessions to the hosts and overall time range of the missing days, pushing the range down to the scan."""
    days_since_log_epoch = F.datediff("usage_date", F.lit(LOG_EPOCH.date())).cast(
        "bigint"
    )
    day_start = (
        days_since_log_epoch * SECONDS_PER_DAY
        - F.zeroifnull("utc_offset_minutes").cast("bigint") * 60
    )
    offsets_df = hosts_df.select("host_id", "utc_offset_minutes")
    min_start, max_start = (
        missing_df.join(offsets_df, "host_id")
        .agg(F.min(day_start), F.max(day_start))
        .first()
    )
    if min_start is None:
        return sessions_df.limit(0)
    in_range = (F.col("start_s") >= float(min_start)) & (
        F.col("start_s") < float(max_start + SECONDS_PER_DAY)
    )
    return semi_join(
        sessions_df.filter(in_range), missing_df.select("host_id").distinct()
    )


def backfill(
    feeds: Feeds,
    lake: Lake,
    look_back_days: int = LOOK_BACK_DAYS,
    deliver: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Build the missing reports in the lookback window, mark those days as processed, and return a summary.

    Reports are passed to ``deliver``, or written to the outbox by default. The manifest is updated only after delivery,
    so the next run retries any interrupted days. Days without usage are also marked, to avoid reprocessing them.
    """
    hosts_df = feeds.read(USAGE_HOSTS)
    manifest = lake.register(MANIFEST_KEY)
    missing_df = materialize(
        missing_days(
            hosts_df, DayRange.before(feeds.as_of.date(), look_back_days), manifest
        )
    )
    usage_df = aggregate_daily_app_usage(
        filter_sessions_for_missing_days(
            missing_df, hosts_df, feeds.read(USAGE_SESSIONS)
        ),
        feeds.read_lookup(USAGE_HOSTS),
    )
    reports_df = materialize(build_reports(missing_df, usage_df, feeds.as_of))

    outgoing_df = reports_df.filter(F.col("status") == "sent")
    if deliver:
        deliver(outgoing_df)
    else:
        get_sent_reports_store(lake).store(outgoing_df, ["host_id"], "usage_date")
    processed_df = reports_df.select(*_HOST_DAY_KEY, "status").unionByName(
        _explode_listed_days(hosts_df)
    )
    insert_missing(manifest, processed_df, _HOST_DAY_KEY, ["usage_date"])
    return reports_df.select(*_HOST_DAY_KEY, "status", "app_rows", "total_seconds")


def _explode_listed_days(hosts_df: DataFrame) -> DataFrame:
    parsed_dates = F.array_compact(
        F.array_distinct(F.transform("processed_dates", iso_date))
    )
    return hosts_df.select(
        "host_id",
        F.explode(parsed_dates).alias("usage_date"),
        F.lit("listed_by_host").alias("status"),
    )


def usage_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the last 30 days for every desktop, and return each missing day with its status."""
    return backfill(Feeds(spark, data_dir), Lake.scratch(spark, "usage_backfill"))
