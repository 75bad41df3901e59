"""Daily user activity across all domains. Each source uses its own day boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytrail.operators.columns import union_all
from daytrail.plans.code.silver import CODE_EVENTS_JOB
from daytrail.plans.console.progress import playtime_between_snapshots
from daytrail.plans.console.silver import GAME_TOTALS_JOB
from daytrail.plans.health.readings import daily_summary
from daytrail.plans.health.silver import READINGS_JOB, WORKOUTS_JOB
from daytrail.plans.location.movement import movement_per_day
from daytrail.plans.location.silver import POINTS_JOB
from daytrail.plans.music.plays import PLAYS_JOB
from daytrail.plans.screen.silver import DESKTOP_SCREEN_JOB, PHONE_SCREEN_JOB
from daytrail.plans.screen.summaries import screen_time_per_day
from daytrail.sources.feeds import Feeds
from daytrail.sources.lake import Lake


def life_summary(
    points: DataFrame,
    readings: DataFrame,
    workouts: DataFrame,
    plays: DataFrame,
    game_totals: DataFrame,
    code_events: DataFrame,
    phone_days: DataFrame,
    desktop_apps: DataFrame,
) -> DataFrame:
    """Return one row per user and day with metrics from every source, null where a source has no data.

    Each source is aggregated by user and day. A union followed by a single aggregation takes one
    shuffle, whereas a chain of outer joins would take six.
    """

    def aggregate_daily(
        df: DataFrame, day_column: Column | str, **metrics: Column
    ) -> DataFrame:
        grouped = df.groupBy("user_id", F.to_date(day_column).alias("day"))
        return grouped.agg(*(metric.alias(name) for name, metric in metrics.items()))

    # Game totals are fetched overnight, so attribute the playtime to the previous day.
    day_played = F.date_sub("processed_date", 1)
    unioned_df = union_all(
        [
            aggregate_daily(
                movement_per_day(points), "date", distance_m=F.sum("distance_m")
            ),
            daily_summary(readings).select("user_id", "day", "steps"),
            aggregate_daily(workouts, "activity_date", workouts=F.count("*")),
            aggregate_daily(
                plays,
                "played_date",
                plays=F.count("*"),
                listening_seconds=F.sum("duration_seconds"),
            ),
            aggregate_daily(
                playtime_between_snapshots(game_totals),
                day_played,
                gaming_seconds=F.sum("seconds_played"),
            ),
            aggregate_daily(
                code_events, "date", code_events=F.count_distinct("event_id")
            ),
            aggregate_daily(
                screen_time_per_day(phone_days, desktop_apps),
                "day",
                screen_seconds=F.sum("total_seconds"),
            ),
        ]
    )
    metric_columns = unioned_df.drop("user_id", "day").columns
    return unioned_df.groupBy("user_id", "day").agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )


def streaks(workouts: DataFrame, code_events: DataFrame, plays: DataFrame) -> DataFrame:
    """Find streaks of consecutive active days and flag the longest for each user and activity.

    Records are aggregated by day first, so each window partition has at most one row per calendar day.
    """
    sources = {
        "workout": (workouts, "activity_date"),
        "code": (code_events, "date"),
        "music": (plays, "played_date"),
    }
    records = union_all(
        df.select(
            "user_id",
            F.lit(activity).alias("activity"),
            F.to_date(day_column).alias("day"),
        )
        for activity, (df, day_column) in sources.items()
    )
    activity_window = Window.partitionBy("user_id", "activity")
    return (
        records.groupBy("user_id", "activity", "day")
        .agg(F.count("*").alias("records"))
        .withColumn(
            "streak",
            F.unix_date("day") - F.row_number().over(activity_window.orderBy("day")),
        )
        .groupBy("user_id", "activity", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.sum("records").alias("records"),
        )
        .withColumn(
            "is_longest",
            F.row_number().over(
                activity_window.orderBy(F.desc("days"), F.desc("first_day"))
            )
            == 1,
        )
        .drop("streak")
    )


def daily_life_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of movement, health, music, gaming, code and screen time metrics per user and day."""
    feeds = Feeds(spark, data_dir)
    other_jobs = (
        READINGS_JOB,
        WORKOUTS_JOB,
        PLAYS_JOB,
        GAME_TOTALS_JOB,
        CODE_EVENTS_JOB,
        PHONE_SCREEN_JOB,
        DESKTOP_SCREEN_JOB,
    )
    table = Lake.scratch(spark, "daily_life_summary").register(
        "gold/overview/daily_life_summary"
    )
    table.overwrite(
        life_summary(
            POINTS_JOB.winners(feeds), *(job.compute(feeds) for job in other_jobs)
        ),
        ["day"],
    )
    return table.read()


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily workout, coding and music streaks."""
    feeds = Feeds(spark, data_dir)
    return streaks(
        WORKOUTS_JOB.compute(feeds),
        CODE_EVENTS_JOB.compute(feeds),
        PLAYS_JOB.compute(feeds),
    )
