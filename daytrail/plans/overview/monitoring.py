"""Pipeline monitoring reports: source freshness, duplicates, late-arriving data and rejected records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytrail.days import DayRange
from daytrail.operators.columns import union_all
from daytrail.plans.code.silver import CODE_EVENTS_JOB
from daytrail.plans.console.silver import GAME_PROFILES_JOB, GAME_TOTALS_JOB
from daytrail.plans.health.silver import READINGS_JOB, WORKOUTS_JOB
from daytrail.plans.jobs import SILVER_JOBS
from daytrail.plans.location.silver import POINTS_JOB
from daytrail.plans.music.plays import PLAYS_JOB
from daytrail.plans.screen.silver import (
    DESKTOP_SCREEN_JOB,
    PHONE_SCREEN_JOB,
    ScreenTimeJob,
)
from daytrail.plans.silver import ARRIVED_AT_COLUMN, SilverJob
from daytrail.sources.feeds import (
    CODE_EVENTS,
    CONSOLE_FETCHES,
    HEALTH_UPLOADS,
    LOCATION_BATCHES,
    PLAY_FETCHES,
    SCREEN_REPORTS,
    USAGE_SESSIONS,
    Feeds,
)
from daytrail.sources.lake import Lake

# Days are tracked in a bigint bitmask, so the window cannot exceed 63 days.
FRESHNESS_WINDOW_DAYS = 30

USER_FEEDS = (
    LOCATION_BATCHES,
    PLAY_FETCHES,
    CONSOLE_FETCHES,
    CODE_EVENTS,
    SCREEN_REPORTS,
    HEALTH_UPLOADS,
    USAGE_SESSIONS,
)


def compute_freshness(feeds: Feeds) -> DataFrame:
    """Compute the last arrival before today and the missing days in the freshness window, per source and user."""
    today = feeds.as_of.date()
    before_today = DayRange(last=today - timedelta(days=1))
    arrivals = union_all(
        feeds.read(feed, before_today).selectExpr(
            f"'{feed.name}' as source", "user_id", f"{feed.arrival} as arrival"
        )
        for feed in USER_FEEDS
    )
    days_ago = F.datediff(F.lit(today), F.to_date("arrival"))
    day_bit = F.when(
        days_ago <= FRESHNESS_WINDOW_DAYS, F.pow(F.lit(2), days_ago - 1).cast("bigint")
    ).otherwise(0)
    gaps = F.split(F.lpad(F.bin("days_seen"), FRESHNESS_WINDOW_DAYS, "0"), "1")
    return (
        arrivals.groupBy("source", "user_id")
        .agg(
            F.max("arrival").alias("last_arrival"),
            F.min(days_ago).alias("days_behind"),
            F.bit_or(day_bit).alias("days_seen"),
        )
        .withColumn("missing_days", FRESHNESS_WINDOW_DAYS - F.bit_count("days_seen"))
        .withColumn("longest_gap_days", F.length(F.array_max(gaps)))
        .drop("days_seen")
    )


def count_duplicates_per_day(job: SilverJob, feeds: Feeds) -> DataFrame:
    """Count a job's valid input rows, distinct keys and duplicates for each date in its day column."""
    key_counts = (
        job.valid_rows(feeds)
        .groupBy(F.to_date(job.day_column).alias("day"), *job.key)
        .count()
    )
    return key_counts.groupBy(F.lit(job.name).alias("table_name"), "day").agg(
        F.sum("count").alias("rows_in"),
        F.count("*").alias("rows_out"),
        F.sum(F.col("count") - 1).alias("duplicates_removed"),
        F.max("count").alias("max_copies"),
    )


def count_rejections_per_day(job: SilverJob, rejected_df: DataFrame) -> DataFrame:
    """Count a job's rejected records (stored or computed) and their distinct raw rows by arrival date and reason."""
    rejected_df = rejected_df.withColumn("reason", F.explode("reasons"))
    return rejected_df.groupBy(
        F.lit(job.name).alias("table_name"), "arrival_date", "reason"
    ).agg(
        F.count("*").alias("records"), F.count_distinct("record_id").alias("raw_rows")
    )


def count_stored_rejections(
    lake: Lake, jobs: Sequence[SilverJob] = SILVER_JOBS
) -> DataFrame:
    """Apply ``count_rejections_per_day`` to each job's quarantine table, without reparsing the raw data."""
    return union_all(
        count_rejections_per_day(job, job.quarantined(lake)) for job in jobs
    )


def compute_arrival_delays(jobs: Sequence[SilverJob], feeds: Feeds) -> DataFrame:
    """Count each job's records by days from event date to arrival, with the cumulative share arrived.

    The delay is measured to a record's first arrival, ignoring redeliveries. Screen time reports supersede earlier
    ones for the same day, so their delay is measured to the report kept after deduplication.
    """

    def compute_record_delays(job: SilverJob) -> DataFrame:
        df = (
            job.winners(feeds)
            if isinstance(job, ScreenTimeJob)
            else job.valid_rows(feeds)
        )
        days_late = F.min(
            F.datediff(ARRIVED_AT_COLUMN, F.to_date(job.day_column))
        ).alias("days_late")
        return (
            df.groupBy(*job.key)
            .agg(days_late)
            .select(F.lit(job.name).alias("table_name"), "days_late")
        )

    table_window = Window.partitionBy("table_name")
    cumulative_share = F.sum("records").over(table_window.orderBy("days_late")) / F.sum(
        "records"
    ).over(table_window)
    delay_counts = (
        union_all(map(compute_record_delays, jobs))
        .groupBy("table_name", "days_late")
        .agg(F.count("*").alias("records"))
    )
    return delay_counts.withColumn("share_arrived", cumulative_share)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each user's data last arrived from each source and how many of the last 30 days are missing."""
    return compute_freshness(Feeds(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of duplicates removed by the points, plays, game totals and game profiles jobs."""
    feeds = Feeds(spark, data_dir)
    return union_all(
        count_duplicates_per_day(job, feeds)
        for job in (POINTS_JOB, PLAYS_JOB, GAME_TOTALS_JOB, GAME_PROFILES_JOB)
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each silver job's rejection reasons by arrival date, to detect upstream data quality regressions."""
    feeds = Feeds(spark, data_dir)
    return union_all(
        count_rejections_per_day(job, job.rejections(feeds)) for job in SILVER_JOBS
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays for tables dated by event time, to show when a day's data can be considered complete."""
    jobs = (
        POINTS_JOB,
        PLAYS_JOB,
        CODE_EVENTS_JOB,
        PHONE_SCREEN_JOB,
        DESKTOP_SCREEN_JOB,
        READINGS_JOB,
        WORKOUTS_JOB,
    )
    return compute_arrival_delays(jobs, Feeds(spark, data_dir))
