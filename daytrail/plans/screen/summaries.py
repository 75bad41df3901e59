"""Summaries of screen time per user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytrail.functions.times import week_start
from daytrail.operators.ranking import top_n_per_key
from daytrail.plans.screen.reports import DESKTOP, PHONE
from daytrail.plans.screen.silver import DESKTOP_SCREEN_JOB, PHONE_SCREEN_JOB
from daytrail.session import materialize
from daytrail.sources.feeds import Feeds

TOP_APPS = 5
MOVING_AVERAGE_DAYS = 7


def screen_time_per_day(phone_days: DataFrame, desktop_apps: DataFrame) -> DataFrame:
    """Aggregate screen time and device counts per user and day, with a seven-day moving average over reported days."""

    def sum_usage_seconds(device_type: str) -> Column:
        return F.sum(
            F.when(
                F.col("device_type") == device_type, F.col("total_usage_seconds")
            ).otherwise(0)
        )

    columns = [
        "user_id",
        F.to_date("usage_date").alias("day"),
        "device_type",
        "device_id",
        "total_usage_seconds",
    ]
    rolling_window = (
        Window.partitionBy("user_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - MOVING_AVERAGE_DAYS, 0)
    )
    return (
        phone_days.select(*columns)
        .union(desktop_apps.select(*columns))
        .groupBy("user_id", "day")
        .agg(
            sum_usage_seconds(PHONE).alias("phone_seconds"),
            sum_usage_seconds(DESKTOP).alias("desktop_seconds"),
            F.sum("total_usage_seconds").alias("total_seconds"),
            F.count_distinct("device_type", "device_id").alias("devices"),
        )
        .withColumn("week_avg_seconds", F.avg("total_seconds").over(rolling_window))
    )


def top_apps(desktop_apps: DataFrame, count: int = TOP_APPS) -> DataFrame:
    """Return each user's most used apps per week, with each app's share of that week's total usage."""
    week_keys = ["user_id", "week_start"]
    weekly_usage = materialize(
        desktop_apps.withColumn("week_start", week_start("usage_date"))
        .groupBy(*week_keys, "bundle_id", "app_name")
        .agg(
            F.sum("total_usage_seconds").alias("seconds"),
            F.count_distinct("usage_date").alias("days"),
        )
        .filter("seconds > 0")
    )
    totals = weekly_usage.groupBy(*week_keys).agg(
        F.sum("seconds").alias("week_seconds")
    )
    ranked_df = top_n_per_key(
        weekly_usage, week_keys, [F.desc("seconds"), "bundle_id"], count
    )
    share = (F.col("seconds") / F.col("week_seconds")).alias("share")
    return ranked_df.join(totals, week_keys).select(
        *week_keys, "rank", "bundle_id", "app_name", "seconds", "days", share
    )


def screen_time_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily screen time across all phones and desktops, with a seven-day moving average."""
    feeds = Feeds(spark, data_dir)
    return screen_time_per_day(
        PHONE_SCREEN_JOB.compute(feeds), DESKTOP_SCREEN_JOB.compute(feeds)
    )


def top_apps_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five most used desktop apps per week."""
    return top_apps(DESKTOP_SCREEN_JOB.compute(Feeds(spark, data_dir)))
