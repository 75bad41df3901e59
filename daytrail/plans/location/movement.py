"""Reports on each device's GPS track, computed from consecutive points in the silver table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.functions.geo import haversine_distance_m
from daytrail.functions.sketches import estimate_quantiles
from daytrail.functions.text import null_if_empty
from daytrail.functions.times import SECONDS_PER_HOUR, seconds_between, week_start
from daytrail.operators.sequences import with_next, with_previous, with_run_start
from daytrail.plans.location.silver import POINTS_JOB
from daytrail.sources.feeds import Feeds

DEVICE_KEY = ("user_id", "device_id")

MAX_LEG_S = SECONDS_PER_HOUR
MAX_SPEED_M_S = 100
MOVING_SPEED_M_S = 0.5
MAX_GAP_S = 4 * SECONDS_PER_HOUR
MAX_STAY_STEP_M = 100
MIN_STAY_S = 600


def metres_from_previous() -> Column:
    """Return the haversine distance in metres from the point in the ``previous`` struct to the current point."""
    return haversine_distance_m(
        *map(
            F.col, ("previous.latitude", "previous.longitude", "latitude", "longitude")
        )
    )


def _motion_or_unknown() -> Column:
    return F.coalesce(null_if_empty(F.col("motion")), F.lit("unknown")).alias("motion")


def movement_per_day(points: DataFrame) -> DataFrame:
    """Aggregate leg count, distance and duration by device, day and motion type, excluding long gaps and GPS jumps."""
    legs = (
        with_previous(
            points, DEVICE_KEY, "timestamp", ["latitude", "longitude"], MAX_LEG_S
        )
        .withColumns(
            {
                "metres": metres_from_previous(),
                "seconds": seconds_between("previous.timestamp", "timestamp"),
            }
        )
        .filter(F.col("metres") <= F.col("seconds") * MAX_SPEED_M_S)
    )
    return legs.groupBy(*DEVICE_KEY, "date", _motion_or_unknown()).agg(
        F.count("*").alias("legs"),
        F.sum("metres").alias("distance_m"),
        F.sum("seconds").alias("seconds"),
    )


def stays(points: DataFrame) -> DataFrame:
    """Sessionize nearby points into stays of at least ten minutes, each located at its most accurate point."""
    track = points.select(
        *DEVICE_KEY, "timestamp", "latitude", "longitude", "horizontal_accuracy"
    )
    has_moved = metres_from_previous() > MAX_STAY_STEP_M
    sessionized = with_run_start(
        track, DEVICE_KEY, "timestamp", MAX_GAP_S, ["latitude", "longitude"], has_moved
    )
    accuracy_order = F.struct(
        F.isnull("horizontal_accuracy"), "horizontal_accuracy", "timestamp"
    )
    return (
        sessionized.groupBy(*DEVICE_KEY, F.col("run_start").alias("arrived_at"))
        .agg(
            F.max("timestamp").alias("left_at"),
            F.count("*").alias("points"),
            F.min_by(F.struct("latitude", "longitude"), accuracy_order).alias("spot"),
        )
        .withColumn("seconds", seconds_between("arrived_at", "left_at"))
        .filter(F.col("seconds") >= MIN_STAY_S)
        .select(*DEVICE_KEY, "arrived_at", "left_at", "seconds", "points", "spot.*")
    )


def city_time_per_week(points: DataFrame) -> DataFrame:
    """Sum the seconds from each point to its device's next by user, week and city, ignoring gaps over ``MAX_GAP_S``."""
    pairs = with_next(points, DEVICE_KEY, "timestamp", [], MAX_GAP_S)
    return pairs.groupBy(
        "user_id", week_start("date").alias("week_start"), "country", "state", "city"
    ).agg(
        F.count("*").alias("points"),
        F.count_distinct("date").alias("days"),
        F.sum(
            F.coalesce(seconds_between("timestamp", "next.timestamp"), F.lit(0.0))
        ).alias("seconds"),
    )


def drain_rates(points: DataFrame) -> DataFrame:
    """Compute hourly battery drain between consecutive unplugged points, per device, when stationary and moving."""
    pairs = with_previous(
        points, DEVICE_KEY, "timestamp", ["battery_state", "battery_level"], MAX_LEG_S
    )
    level_drop = F.col("previous.battery_level") - F.col("battery_level")
    is_unplugged = (F.col("battery_state") == "unplugged") & (
        F.col("previous.battery_state") == "unplugged"
    )
    is_moving = F.coalesce(F.col("speed") > MOVING_SPEED_M_S, F.lit(False))
    return (
        pairs.filter(is_unplugged & (level_drop >= 0))
        .groupBy(*DEVICE_KEY, is_moving.alias("moving"))
        .agg(
            F.count("*").alias("pairs"),
            (
                F.sum(seconds_between("previous.timestamp", "timestamp"))
                / SECONDS_PER_HOUR
            ).alias("hours"),
            F.sum(level_drop).alias("level_lost"),
        )
        .withColumn("drain_per_hour", F.col("level_lost") / F.col("hours"))
    )


def accuracy_quantiles(points: DataFrame) -> DataFrame:
    """Estimate percentiles of horizontal accuracy per day and motion type using mergeable sketches."""
    return (
        points.filter(F.col("horizontal_accuracy") >= 0)
        .groupBy("date", _motion_or_unknown())
        .agg(
            F.count("*").alias("points"),
            F.max("horizontal_accuracy").alias("worst"),
            *estimate_quantiles("horizontal_accuracy", p50=0.5, p90=0.9, p99=0.99),
        )
    )


def daily_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return travel distance and duration per device, day and motion type."""
    return movement_per_day(POINTS_JOB.winners(Feeds(spark, data_dir)))


def location_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and duration of each device's stays."""
    return stays(POINTS_JOB.winners(Feeds(spark, data_dir)))


def time_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time spent per user, city and week. Points without an address are grouped separately."""
    return city_time_per_week(POINTS_JOB.compute(Feeds(spark, data_dir)))


def battery_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's battery drain rate when stationary and when moving."""
    return drain_rates(POINTS_JOB.winners(Feeds(spark, data_dir)))


def gps_accuracy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GPS accuracy percentiles and the worst value per day and motion type, across all users."""
    return accuracy_quantiles(POINTS_JOB.winners(Feeds(spark, data_dir)))
