"""Stream feeds into silver tables. Micro-batches use the same load logic as daily runs, so late rows are never dropped."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daytrail.operators.columns import union_all
from daytrail.plans.code.silver import CODE_EVENTS_JOB
from daytrail.plans.location.silver import POINTS_JOB
from daytrail.plans.music.artists import ARTIST_HISTORY_JOB
from daytrail.plans.screen.silver import DESKTOP_SCREEN_JOB, PHONE_SCREEN_JOB
from daytrail.plans.silver import SilverJob
from daytrail.session import run_concurrently
from daytrail.sources.feeds import Feeds
from daytrail.sources.lake import Lake
from daytrail.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    await_streams,
    start_foreach_batch,
)


def start_silver(
    jobs: Sequence[SilverJob],
    feeds: Feeds,
    lake: Lake,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start one stream that fans out to the given jobs, which must all read the same feed."""
    if len({job.feed for job in jobs}) != 1:
        raise ValueError("The jobs of one stream must share one feed.")

    def load_batch(batch_df: DataFrame) -> None:
        run_concurrently(
            lake.spark, [partial(job.load, batch_df, feeds, lake) for job in jobs]
        )

    return start_foreach_batch(
        "-".join(job.name for job in jobs),
        feeds,
        jobs[0].feed,
        load_batch,
        lake,
        trigger,
    )


def _run_streaming_jobs(
    spark: SparkSession, data_dir: str, *jobs: SilverJob
) -> DataFrame:
    lake = Lake.scratch(spark, f"stream_{jobs[0].name}")
    await_streams(start_silver(jobs, Feeds(spark, data_dir), lake))
    return union_all(job.read(lake) for job in jobs)


def stream_location_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream GPS batches into the points table and return its main columns."""
    sensor_columns = ("speed", "battery_level", "altitude", "horizontal_accuracy")
    points_df = _run_streaming_jobs(spark, data_dir, POINTS_JOB)
    return points_df.select(
        *POINTS_JOB.key,
        "date",
        "latitude",
        "longitude",
        *sensor_columns,
        "formatted_address",
        "city",
    )


def stream_screen_time_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream screen time reports into the phone and desktop tables and return their union."""
    return _run_streaming_jobs(
        spark, data_dir, PHONE_SCREEN_JOB, DESKTOP_SCREEN_JOB
    ).select(
        "device_type",
        "user_id",
        "device_id",
        "usage_date",
        "bundle_id",
        "id",
        "total_usage_seconds",
        "updated_at",
    )


def stream_artist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream music API responses into the artist history table and return it."""
    return _run_streaming_jobs(spark, data_dir, ARTIST_HISTORY_JOB)


def stream_code_event_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw code events into their silver table and return it without the surrogate key."""
    return _run_streaming_jobs(spark, data_dir, CODE_EVENTS_JOB).drop("primary_key")
