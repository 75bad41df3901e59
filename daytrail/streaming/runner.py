"""Start streaming queries and await their termination."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from daytrail.sources.feeds import Feed, Feeds
from daytrail.sources.lake import Lake


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limit for a stream.

    If ``every`` is set, e.g. ``"5 minutes"``, the stream runs until stopped; otherwise it processes the available
    data and terminates. A backlog forms one micro-batch unless ``max_files`` splits it, oldest files first.
    """

    every: str | None = None
    max_files: int | None = None

    @property
    def source_options(self) -> dict[str, str]:
        """File source options that limit the micro-batch size."""
        return {"maxFilesPerTrigger": str(self.max_files)} if self.max_files else {}


AVAILABLE_NOW = TriggerConfig()


def create_stream_writer(
    df: DataFrame, name: str, lake: Lake, trigger: TriggerConfig
) -> DataStreamWriter:
    """Create a writer that checkpoints to the lake, so a restarted stream resumes where it stopped."""
    writer = df.writeStream.option(
        "checkpointLocation", str(lake.path(f"_streams/{name}"))
    )
    return (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    name: str,
    feeds: Feeds,
    feed: Feed,
    handler: Callable[[DataFrame], object],
    lake: Lake,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start a stream that passes each micro-batch of a feed to ``handler``.

    Spark replays an interrupted micro-batch on restart. All handlers in this package are idempotent,
    which gives the streams exactly-once semantics.
    """

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        handler(batch_df)

    return (
        create_stream_writer(
            feeds.stream(feed, trigger.source_options), name, lake, trigger
        )
        .foreachBatch(handle_batch)
        .start()
    )


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. Stop all of them if one fails or the wait is interrupted."""
    try:
        while any(query.isActive for query in queries):
            for query in queries:
                query.awaitTermination(timeout=1)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
