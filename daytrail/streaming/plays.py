"""An append-only log that records every music play exactly once, for consumers that cannot handle updates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daytrail.plans.music.plays import flatten_plays
from daytrail.plans.silver import ARRIVED_AT_COLUMN
from daytrail.sources.feeds import PLAY_FETCHES, Feeds
from daytrail.sources.lake import Lake
from daytrail.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    await_streams,
    create_stream_writer,
)

MAX_PLAY_AGE = timedelta(days=7)
PLAY_LOG_KEY = "outbox/music/play_log"

_PLAY_LOG_SCHEMA = (
    "user_id bigint, play_history_id string, played_at timestamp, song_id string"
)


def deduplicate_plays(fetches_df: DataFrame) -> DataFrame:
    """Keep the first occurrence of each play in a stream of API responses, which must arrive in fetch order.

    A play is valid only if it occurred within the week before its fetch. The watermark delay is just over a week,
    so a key is evicted from state only once no valid duplicate can arrive, and no valid play is dropped as late.
    """
    fetched_at = F.col(ARRIVED_AT_COLUMN)
    return (
        flatten_plays(fetches_df)
        .filter(
            F.isnotnull("song_id")
            & F.col("played_at").between(fetched_at - MAX_PLAY_AGE, fetched_at)
        )
        .select("user_id", "play_history_id", "played_at", "song_id")
        .withWatermark("played_at", f"{int(MAX_PLAY_AGE.total_seconds()) + 1} seconds")
        .dropDuplicates(["user_id", "play_history_id", "played_at"])
    )


def start_play_log(
    feeds: Feeds, lake: Lake, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start the stream that appends new plays to the log."""
    plays_df = deduplicate_plays(feeds.stream(PLAY_FETCHES, trigger.source_options))
    return (
        create_stream_writer(plays_df, "play_log", lake, trigger)
        .format("parquet")
        .start(str(lake.path(PLAY_LOG_KEY)))
    )


def play_log(lake: Lake) -> DataFrame:
    """Read the plays from all committed micro-batches."""
    return lake.spark.read.schema(_PLAY_LOG_SCHEMA).parquet(
        str(lake.path(PLAY_LOG_KEY))
    )


def stream_play_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream overlapping API responses into the play log and return the deduplicated plays."""
    lake = Lake.scratch(spark, "stream_play_dedupe")
    await_streams(start_play_log(Feeds(spark, data_dir), lake))
    return play_log(lake)
