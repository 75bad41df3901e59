"""Reports on health readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytrail.functions.sketches import estimate_quantiles
from daytrail.operators.correlation import pairwise_correlations
from daytrail.plans.health.silver import HEALTH_METRICS, READINGS_JOB
from daytrail.sources.feeds import Feeds

BASELINE_DAYS = 7
MIN_BASELINE_DAYS = 3
ELEVATED_BY_BPM = 5
MIN_CORRELATED_READINGS = 3


def daily_summary(readings: DataFrame) -> DataFrame:
    """Aggregate activity totals and heart rate statistics per user and day. Metrics with no values are null."""
    return readings.groupBy("user_id", F.to_date("activity_date").alias("day")).agg(
        F.count("*").alias("readings"),
        F.sum("step_count_steps").alias("steps"),
        F.sum("active_energy_kcal").alias("active_kcal"),
        F.sum("apple_exercise_time_min").alias("exercise_minutes"),
        F.min("heart_rate_min_bpm").alias("min_heart_rate"),
        F.max("heart_rate_max_bpm").alias("max_heart_rate"),
        F.avg("heart_rate_avg_bpm").alias("avg_heart_rate"),
        F.avg("resting_heart_rate_bpm").alias("resting_heart_rate"),
        F.avg("heart_rate_variability_ms").alias("hrv_ms"),
    )


def resting_trend(readings: DataFrame) -> DataFrame:
    """Compare each day's resting heart rate with the rolling median of the preceding week and flag elevated days."""
    baseline_window = (
        Window.partitionBy("user_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    rate = F.col("resting_heart_rate")
    day_count = F.size("earlier")
    middle_sum = F.get("earlier", F.shiftright(day_count - 1, 1)) + F.get(
        "earlier", F.shiftright(day_count, 1)
    )
    return (
        daily_summary(readings)
        .filter(rate.isNotNull())
        .select(
            "user_id",
            "day",
            rate,
            F.sort_array(F.collect_list(rate).over(baseline_window)).alias("earlier"),
        )
        .withColumns(
            {
                "baseline_days": day_count,
                "baseline": F.when(day_count >= MIN_BASELINE_DAYS, middle_sum / 2),
            }
        )
        .withColumn(
            "elevated",
            F.coalesce(
                F.round(rate - F.col("baseline"), 9) >= ELEVATED_BY_BPM, F.lit(False)
            ),
        )
        .drop("earlier")
    )


def metric_ranges(readings: DataFrame) -> DataFrame:
    """Compute the exact min and max per user and metric, plus approximate percentiles from mergeable sketches."""
    return (
        readings.unpivot("user_id", list(HEALTH_METRICS), "metric", "value")
        .filter("value is not null")
        .groupBy("user_id", "metric")
        .agg(
            F.count("*").alias("readings"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            *estimate_quantiles("value", p05=0.05, p50=0.5, p95=0.95),
        )
    )


def metric_correlations(readings: DataFrame) -> DataFrame:
    """Compute the correlation of each pair of metrics over the readings where both are present."""
    correlations = pairwise_correlations(
        readings, sorted(HEALTH_METRICS), MIN_CORRELATED_READINGS
    )
    return correlations.select(
        F.col("column_a").alias("metric_a"),
        F.col("column_b").alias("metric_b"),
        F.col("rows").alias("readings"),
        F.round("correlation", 6).alias("correlation"),
    )


def health_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily steps, energy, exercise and heart rate statistics."""
    return daily_summary(READINGS_JOB.compute(Feeds(spark, data_dir)))


def resting_heart_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily resting heart rate, flagging days well above their rolling baseline."""
    return resting_trend(READINGS_JOB.compute(Feeds(spark, data_dir)))


def health_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's range and percentiles for every health metric."""
    return metric_ranges(READINGS_JOB.compute(Feeds(spark, data_dir)))


def health_metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations between health metrics across all users' readings."""
    return metric_correlations(READINGS_JOB.compute(Feeds(spark, data_dir)))
