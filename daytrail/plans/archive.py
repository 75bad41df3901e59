"""Archive unfiltered raw feed rows in daily bronze partitions, and read feeds back from the archive."""

from __future__ import annotations

from daytrail.days import ALL_DAYS, DayRange
from daytrail.sources.day_folders import DayPartitionedStore
from daytrail.sources.feeds import Feed, Feeds
from daytrail.sources.lake import Lake


def get_bronze_archive(lake: Lake, feed: Feed) -> DayPartitionedStore:
    """Return the bronze store for a feed's raw rows."""
    return lake.folders(f"bronze/{feed.domain}/{feed.name}", feed.schema)


def archive(feeds: Feeds, feed: Feed, lake: Lake, days: DayRange = ALL_DAYS) -> int:
    """Archive the rows that arrived on ``days`` as JSON partitioned by arrival date, and return the new row count."""
    return get_bronze_archive(lake, feed).store(
        feeds.read(feed, days), [feed.id_column], feed.arrival
    )


def with_archived_feed(feeds: Feeds, feed: Feed, lake: Lake) -> Feeds:
    """Return ``feeds`` with ``feed`` read from its bronze archive."""
    return feeds.reading(
        feed, lambda days: get_bronze_archive(lake, feed).read(days).drop("folder")
    )
