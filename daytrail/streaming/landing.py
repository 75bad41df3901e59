"""Continuously ingest pushed requests into the landing zone."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daytrail.operators.columns import union_all
from daytrail.plans.jobs import LANDING_JOBS
from daytrail.plans.landing import LandingJob
from daytrail.sources.feeds import Feeds
from daytrail.sources.lake import Lake
from daytrail.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    await_streams,
    start_foreach_batch,
)


def start_landing(
    landing: LandingJob,
    feeds: Feeds,
    lake: Lake,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start the landing stream for one request type."""
    # The landing job repartitions each micro-batch itself, so skip repartitioning at the source.
    feed = replace(landing.feed, packed=False)
    return start_foreach_batch(
        landing.name, feeds, feed, partial(landing.land, lake=lake), lake, trigger
    )


def count_requests_by_folder(lake: Lake) -> DataFrame:
    """Summarize requests, users and arrival time range per source and folder. Rejected requests count as one folder."""
    receipts_df = union_all(
        landing.receipts(lake).select(
            F.lit(landing.feed.name).alias("source"),
            F.coalesce("folder", "status").alias("folder"),
            "user_id",
            "received_at",
        )
        for landing in LANDING_JOBS
    )
    return receipts_df.groupBy("source", "folder").agg(
        F.count("*").alias("requests"),
        F.count_distinct("user_id").alias("users"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream GPS batches, screen time reports and health uploads into the landing zone and return counts per folder."""
    feeds = Feeds(spark, data_dir)
    lake = Lake.scratch(spark, "stream_landing")
    await_streams(*(start_landing(landing, feeds, lake) for landing in LANDING_JOBS))
    return count_requests_by_folder(lake)
