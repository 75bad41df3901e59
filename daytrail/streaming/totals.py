"""Live aggregates that remain correct with duplicate, updated or arbitrarily late rows.

A streaming aggregation would need either a watermark, which drops late rows, or unbounded state. These streams
instead store the detail rows partitioned by day and recompute the groups affected by each micro-batch. A batch
replayed after a crash recomputes the same groups, even if its rows have already been stored.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daytrail.operators.lookup import semi_join
from daytrail.operators.merge import insert_missing, replace_groups
from daytrail.plans.health.readings import daily_summary
from daytrail.plans.health.silver import ReadingsJob
from daytrail.plans.silver import StoreReport
from daytrail.plans.usage.sessions import (
    filter_valid_app_sessions,
    log_time_to_timestamp,
)
from daytrail.session import cached
from daytrail.sources.feeds import USAGE_SESSIONS, Feeds
from daytrail.sources.lake import Lake
from daytrail.sources.table import count_rows_by_partition
from daytrail.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    await_streams,
    start_foreach_batch,
)
from daytrail.streaming.silver import start_silver

HEALTH_TOTALS_KEY = "gold/health/live_daily_totals"
APP_SESSIONS_KEY = "silver/usage/app_sessions"
HOURLY_USAGE_KEY = "gold/usage/live_hourly_app_usage"


class ReadingsWithTotalsJob(ReadingsJob):
    """Stores health readings, then recomputes the totals for the affected users and days."""

    def store(self, valid_df: DataFrame, feeds: Feeds, lake: Lake) -> StoreReport:
        report = super().store(valid_df, feeds, lake)
        totals_table = lake.register(HEALTH_TOTALS_KEY)
        readings_snapshot = lake.table(self.table_key).snapshot()
        if totals_table.exists():
            day_partitions = report.merge.partitions
            affected_keys_df = valid_df.select("user_id", self.day_column).distinct()
            groups_df = affected_keys_df.select(
                "user_id", F.to_date(self.day_column).alias("day")
            )
            totals_df = daily_summary(
                semi_join(readings_snapshot.read(day_partitions), affected_keys_df)
            )
            replace_groups(
                totals_table,
                groups_df,
                totals_df,
                groups_df.columns,
                ["day"],
                day_partitions,
            )
        else:
            totals_table.overwrite(daily_summary(readings_snapshot.read()), ["day"])
        return report


def start_health_totals(
    feeds: Feeds, lake: Lake, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start the stream that updates the readings table and each user's daily totals."""
    return start_silver([ReadingsWithTotalsJob()], feeds, lake, trigger)


def aggregate_hourly_usage(sessions_df: DataFrame) -> DataFrame:
    """Aggregate session counts and durations by app and session start hour."""
    return sessions_df.groupBy("day", "hour_start", "bundle_id").agg(
        F.count("*").alias("sessions"),
        F.sum("seconds").alias("seconds"),
        F.max("seconds").alias("longest_seconds"),
    )


def add_sessions(batch: DataFrame, lake: Lake) -> None:
    """Insert new sessions and recompute the totals for the affected hours and apps.

    Duplicates of a session share its start time, so deduplication only scans that day's partition.
    """
    started_at = log_time_to_timestamp(F.col("start_s"))
    sessions_df = filter_valid_app_sessions(batch).filter("value_string is not null")
    sessions_df = sessions_df.select(
        "session_id",
        F.to_date(started_at).alias("day"),
        F.date_trunc("hour", started_at).alias("hour_start"),
        F.col("value_string").alias("bundle_id"),
        "seconds",
    )
    table = lake.register(APP_SESSIONS_KEY)
    with cached(sessions_df.distinct(), fill=False) as distinct_sessions_df:
        insert_missing(table, distinct_sessions_df, ["session_id"], ["day"])
        day_partitions = count_rows_by_partition(distinct_sessions_df, ["day"])
        affected_keys_df = distinct_sessions_df.select(
            "hour_start", "bundle_id"
        ).distinct()
        totals_df = aggregate_hourly_usage(
            semi_join(table.snapshot().read(day_partitions), affected_keys_df)
        )
        replace_groups(
            lake.register(HOURLY_USAGE_KEY),
            affected_keys_df,
            totals_df,
            affected_keys_df.columns,
            ["day"],
            day_partitions,
        )


def start_hourly_app_usage(
    feeds: Feeds, lake: Lake, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start the stream that updates the hourly usage of each desktop app."""
    return start_foreach_batch(
        "hourly_app_usage",
        feeds,
        USAGE_SESSIONS,
        partial(add_sessions, lake=lake),
        lake,
        trigger,
    )


def stream_health_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream health uploads and return each user's daily totals."""
    lake = Lake.scratch(spark, "stream_health_totals")
    await_streams(start_health_totals(Feeds(spark, data_dir), lake))
    totals_df = lake.table(HEALTH_TOTALS_KEY).read()
    return totals_df.select(
        "user_id", "day", "readings", "steps", "active_kcal", "max_heart_rate"
    )


def stream_hourly_app_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream desktop sessions and return the usage per hour and app."""
    lake = Lake.scratch(spark, "stream_hourly_app_usage")
    await_streams(start_hourly_app_usage(Feeds(spark, data_dir), lake))
    return lake.table(HOURLY_USAGE_KEY).read().drop("day")
