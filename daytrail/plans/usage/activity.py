"""Desktop activity metrics: active time per user and active users per app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.functions.sketches import distinct_sketch, estimate_union_count
from daytrail.functions.times import SECONDS_PER_DAY
from daytrail.operators.intervals import merge_overlaps
from daytrail.plans.usage.sessions import (
    app_sessions,
    filter_valid_app_sessions,
    log_time_to_timestamp,
)
from daytrail.sources.feeds import USAGE_SESSIONS, Feeds

TRAILING_DAYS = 7
_SLICE_S = 900


def compute_daily_active_time(sessions_df: DataFrame) -> DataFrame:
    """Compute logged and active seconds per user and UTC day. Active time counts session overlaps only once."""
    day_start = F.col("day_no") * SECONDS_PER_DAY
    days_spanned = F.sequence(
        F.floor(F.col("start_s") / SECONDS_PER_DAY),
        F.floor(F.col("end_s") / SECONDS_PER_DAY),
    )
    daily_intervals_df = (
        filter_valid_app_sessions(sessions_df)
        .select("session_id", "user_id", "start_s", "end_s")
        .distinct()
        .withColumn("day_no", F.explode(days_spanned))
        .select(
            "user_id",
            F.to_date(log_time_to_timestamp(day_start)).alias("day"),
            F.greatest("start_s", day_start).alias("start_s"),
            F.least("end_s", day_start + SECONDS_PER_DAY).alias("end_s"),
        )
        .filter("start_s < end_s")
    )
    duration = F.col("end_s") - F.col("start_s")
    return (
        merge_overlaps(
            daily_intervals_df, ["user_id", "day"], "start_s", "end_s", _SLICE_S
        )
        .groupBy("user_id", "day")
        .agg(
            F.sum("summed_length").alias("logged_seconds"),
            F.sum(duration).alias("active_seconds"),
            F.count("*").alias("stretches"),
            F.max(duration).alias("longest_seconds"),
        )
    )


def estimate_active_users(
    sessions_df: DataFrame, trailing_days: int = TRAILING_DAYS
) -> DataFrame:
    """Estimate daily and trailing-window active users per app, using one HLL sketch per app and day."""
    daily_sketches_df = (
        app_sessions(sessions_df)
        .filter("value_string is not null")
        .groupBy(
            F.col("value_string").alias("bundle_id"),
            F.to_date(log_time_to_timestamp(F.col("start_s"))).alias("used_on"),
        )
        .agg(distinct_sketch("user_id").alias("users"))
    )
    daily_users = F.when(
        F.col("used_on") == F.col("day"), F.hll_sketch_estimate("users")
    )
    return (
        daily_sketches_df.withColumn(
            "day",
            F.explode(F.sequence("used_on", F.date_add("used_on", trailing_days - 1))),
        )
        .groupBy("bundle_id", "day")
        .agg(
            F.max(daily_users).alias("daily_users"),
            estimate_union_count("users").alias("weekly_users"),
        )
        .filter("daily_users is not null")
    )


def desktop_active_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active desktop time per user and day."""
    return compute_daily_active_time(Feeds(spark, data_dir).read(USAGE_SESSIONS))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily and trailing seven-day active users for each desktop app."""
    return estimate_active_users(Feeds(spark, data_dir).read(USAGE_SESSIONS))
