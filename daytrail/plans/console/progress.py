"""Deltas between daily snapshots. There is at most one snapshot per key and day, so window partitions stay small."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytrail.functions.times import week_start
from daytrail.plans.console.silver import (
    GAME_PROFILES_JOB,
    GAME_TOTALS_JOB,
    TROPHY_COLUMNS,
)
from daytrail.sources.feeds import Feeds


def playtime_between_snapshots(totals: DataFrame) -> DataFrame:
    """Compute seconds played since a title's previous snapshot. A decrease is treated as a counter reset to zero."""
    total = F.col("play_duration_in_seconds")
    previous_total = F.col("previous_total")
    snapshot_window = Window.partitionBy("user_id", "title_id").orderBy(
        "processed_date"
    )
    was_reset = total < previous_total
    return (
        totals.filter((total >= 0) & (total < math.inf))
        .withColumn("previous_total", F.lag(total).over(snapshot_window))
        .select(
            "user_id",
            "title_id",
            "processed_date",
            "title_name",
            "publisher",
            F.when(was_reset, total)
            .otherwise(total - previous_total)
            .alias("seconds_played"),
            F.datediff(
                "processed_date", F.lag("processed_date").over(snapshot_window)
            ).alias("days_covered"),
            was_reset.alias("was_reset"),
        )
        .filter("seconds_played > 0")
    )


def trophy_gains(profiles: DataFrame) -> DataFrame:
    """Compute each account's end-of-week level and trophies, and its gains since the last snapshot before that week."""
    total_trophies = sum(F.col(column) for column in TROPHY_COLUMNS.values())
    trophy_stats = F.struct(
        F.col("trophy_level").alias("level"), total_trophies.alias("trophies")
    )
    weekly_window = Window.partitionBy("account_id").orderBy("week_start")
    return (
        profiles.dropna(subset=["trophy_level", *TROPHY_COLUMNS.values()])
        .groupBy("account_id", week_start("processed_date").alias("week_start"))
        .agg(
            F.count("*").alias("snapshots"),
            F.min_by(trophy_stats, "processed_date").alias("opening"),
            F.max_by(trophy_stats, "processed_date").alias("closing"),
        )
        .withColumn(
            "baseline", F.coalesce(F.lag("closing").over(weekly_window), "opening")
        )
        .select(
            "account_id",
            "week_start",
            "snapshots",
            F.col("closing.level").alias("trophy_level"),
            F.col("closing.trophies").alias("total_trophies"),
            (F.col("closing.level") - F.col("baseline.level")).alias("levels_gained"),
            (F.col("closing.trophies") - F.col("baseline.trophies")).alias(
                "trophies_gained"
            ),
        )
    )


def console_daily_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incremental playtime per user and game, derived from lifetime totals."""
    return playtime_between_snapshots(GAME_TOTALS_JOB.compute(Feeds(spark, data_dir)))


def trophy_gains_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trophies and levels gained per game account and week."""
    return trophy_gains(GAME_PROFILES_JOB.compute(Feeds(spark, data_dir)))
