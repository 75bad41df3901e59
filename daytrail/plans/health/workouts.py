"""Workout reports, including joins with health readings, GPS points and music plays."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytrail.functions.times import seconds_between, time_bucket, week_start
from daytrail.operators.intervals import range_join
from daytrail.operators.ranking import keep_first
from daytrail.plans.health.silver import READINGS_JOB, WORKOUTS_JOB
from daytrail.plans.location.silver import POINTS_JOB
from daytrail.plans.music.plays import PLAYS_JOB
from daytrail.session import materialize
from daytrail.sources.feeds import Feeds

# Exports use this fixed UTC offset all year, ignoring daylight saving time.
EXPORT_TIMEZONE = "-08:00"

MODERATE_FROM_BPM = 110
HARD_FROM_BPM = 140
LOCATION_MATCH_TOLERANCE = timedelta(minutes=30)

_WORKOUT_KEY = ["user_id", "workout_activity_id"]


def export_time_to_timestamp(time_column: str) -> Column:
    """Convert an export's local time column to a UTC timestamp."""
    return F.to_utc_timestamp(F.col(time_column).cast("timestamp"), EXPORT_TIMEZONE)


def workout_duration_minutes() -> Column:
    """Compute the minutes between a workout's start and end. The export's own duration string is not trusted."""
    return F.timestamp_diff("MINUTE", "start_pst", "end_pst")


def _spans(workouts: DataFrame) -> DataFrame:
    """Return each workout's interval as UTC timestamps, materialized because it is reused downstream."""
    bounds = (
        export_time_to_timestamp("start_pst").alias("started_at"),
        export_time_to_timestamp("end_pst").alias("ended_at"),
    )
    return materialize(workouts.select(*_WORKOUT_KEY, "type", *bounds))


def weekly_trend(workouts: DataFrame) -> DataFrame:
    """Aggregate duration, distance and speed per user, type and week, with the prior week's duration and speed."""
    has_distance = F.col("distance_km") > 0
    moving_hours = F.sum(F.when(has_distance, workout_duration_minutes())) / 60
    prior_week_window = (
        Window.partitionBy("user_id", "type")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        workouts.filter("end_pst > start_pst")
        .groupBy("user_id", "type", week_start("start_pst").alias("week_start"))
        .agg(
            F.count("*").alias("workouts"),
            F.sum(workout_duration_minutes()).alias("minutes"),
            F.sum("distance_km").alias("distance_km"),
            F.sum("active_energy_kcal").alias("active_kcal"),
            (F.sum(F.when(has_distance, F.col("distance_km"))) / moving_hours).alias(
                "speed_km_hr"
            ),
        )
        .withColumns(
            {
                f"previous_{name}": F.max(name).over(prior_week_window)
                for name in ("minutes", "speed_km_hr")
            }
        )
    )


def intensity(workouts: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute heart rate statistics and readings per zone for each workout. Overlapping workouts share readings."""
    intervals = _spans(workouts)
    bpm = F.col("heart_rate_avg_bpm")
    heart_rates = readings.filter(bpm.isNotNull()).select(
        "user_id", export_time_to_timestamp("date_time_pst").alias("read_at"), bpm
    )
    workout_readings = range_join(
        heart_rates, intervals, ["user_id"], "read_at", "started_at", "ended_at"
    )
    stats = workout_readings.groupBy(*_WORKOUT_KEY).agg(
        F.count("*").alias("readings"),
        F.avg(bpm).alias("mean_bpm"),
        F.max(bpm).alias("peak_bpm"),
        F.count_if(bpm < MODERATE_FROM_BPM).alias("easy_readings"),
        F.count_if((bpm >= MODERATE_FROM_BPM) & (bpm < HARD_FROM_BPM)).alias(
            "moderate_readings"
        ),
        F.count_if(bpm >= HARD_FROM_BPM).alias("hard_readings"),
    )
    count_columns = ["readings", "easy_readings", "moderate_readings", "hard_readings"]
    return (
        intervals.select(*_WORKOUT_KEY, "type")
        .join(stats, _WORKOUT_KEY, "left")
        .fillna(0, subset=count_columns)
    )


def starting_places(workouts: DataFrame, points: DataFrame) -> DataFrame:
    """Join each workout to the user's GPS point closest in time to its start, if one is within 30 minutes.

    Workouts start on whole minutes, so only a minute's first or last point can be the nearest. Downsampling to
    those two bounds the join candidates per workout, regardless of how many devices an account has.
    """
    point_columns = [
        "point_time",
        "device_id",
        "latitude",
        "longitude",
        "city",
        "formatted_address",
    ]
    point = F.struct(*point_columns)
    epoch_micros = F.unix_micros("point_time")
    first_and_last = [
        F.min_by(point, F.struct(sort_key, "device_id"))
        for sort_key in (epoch_micros, -epoch_micros)
    ]
    downsampled = (
        points.withColumnRenamed("timestamp", "point_time")
        .groupBy("user_id", time_bucket("point_time", 60))
        .agg(F.array_distinct(F.array(*first_and_last)).alias("ends"))
        .select("user_id", F.inline("ends"))
    )

    workout_starts = _spans(workouts).drop("ended_at")
    start = F.col("started_at")
    bounds = {
        "from": start - LOCATION_MATCH_TOLERANCE,
        "until": start + (LOCATION_MATCH_TOLERANCE + timedelta(microseconds=1)),
    }
    candidates = range_join(
        downsampled,
        workout_starts.withColumns(bounds),
        ["user_id"],
        "point_time",
        "from",
        "until",
    )
    nearest = keep_first(
        candidates,
        _WORKOUT_KEY,
        [F.abs(seconds_between(start, "point_time")), "point_time", "device_id"],
    )
    return workout_starts.join(
        nearest.select(*_WORKOUT_KEY, *point_columns), _WORKOUT_KEY, "left"
    )


def soundtrack(workouts: DataFrame, plays: DataFrame) -> DataFrame:
    """Count distinct plays, workouts and users per workout type and song, for songs played during workouts."""
    song_plays = plays.select(
        "user_id", "play_history_id", "played_at", "song_id", "song_name"
    )
    workout_plays = range_join(
        song_plays, _spans(workouts), ["user_id"], "played_at", "started_at", "ended_at"
    )
    return workout_plays.groupBy("type", "song_id").agg(
        F.min("song_name").alias("song_name"),
        F.count_distinct("user_id", "play_history_id").alias("plays"),
        F.count_distinct(*_WORKOUT_KEY).alias("workouts"),
        F.count_distinct("user_id").alias("users"),
    )


def workout_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-over-week training statistics per user and workout type."""
    return weekly_trend(WORKOUTS_JOB.compute(Feeds(spark, data_dir)))


def workout_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workout's intensity, based on the heart rate readings taken during it."""
    feeds = Feeds(spark, data_dir)
    return intensity(WORKOUTS_JOB.compute(feeds), READINGS_JOB.compute(feeds))


def workout_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start location of each workout."""
    feeds = Feeds(spark, data_dir)
    return starting_places(WORKOUTS_JOB.compute(feeds), POINTS_JOB.compute(feeds))


def workout_soundtrack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs played during each type of workout."""
    feeds = Feeds(spark, data_dir)
    return soundtrack(WORKOUTS_JOB.compute(feeds), PLAYS_JOB.compute(feeds))
