"""Session filters and timestamp conversion for desktop usage logs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytrail.functions.times import SECONDS_PER_DAY

APP_USAGE_STREAM = "/app/usage"

# Log times are seconds since this epoch. Values outside 0 to 4e9 (the year 2127) are corrupt.
LOG_EPOCH = datetime(2001, 1, 1, tzinfo=UTC)
MAX_LOG_SECONDS = 4e9


def is_valid_log_time(column: str) -> Column:
    """Check whether a column's value is within the valid range of log times."""
    return F.col(column).between(0, MAX_LOG_SECONDS)


def log_time_to_timestamp(seconds: Column) -> Column:
    """Convert seconds since ``LOG_EPOCH`` to a timestamp, rounded down to the second."""
    return F.timestamp_seconds(F.floor(seconds) + int(LOG_EPOCH.timestamp()))


def app_sessions(sessions_df: DataFrame) -> DataFrame:
    """Return app usage sessions with a valid start time, including duplicates."""
    return sessions_df.filter(
        (F.col("stream_name") == APP_USAGE_STREAM) & is_valid_log_time("start_s")
    )


def filter_valid_app_sessions(sessions_df: DataFrame) -> DataFrame:
    """Return app usage sessions with a positive duration of at most one day, adding the duration as ``seconds``."""
    with_duration_df = app_sessions(sessions_df).withColumn(
        "seconds", F.col("end_s") - F.col("start_s")
    )
    return with_duration_df.filter(
        (F.col("seconds") > 0) & (F.col("seconds") <= SECONDS_PER_DAY)
    )
