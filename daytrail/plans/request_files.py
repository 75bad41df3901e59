"""Build the silver tables for pushed feeds from individual request files, quarantining unreadable files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytrail.days import ALL_DAYS, DayRange
from daytrail.operators.columns import union_all
from daytrail.operators.merge import insert_missing
from daytrail.plans.jobs import SILVER_JOBS
from daytrail.plans.silver import LoadReport
from daytrail.session import cached, run_concurrently
from daytrail.sources.feeds import (
    HEALTH_UPLOADS,
    LOCATION_BATCHES,
    SCREEN_REPORTS,
    Feed,
    Feeds,
)
from daytrail.sources.lake import Lake
from daytrail.sources.request_files import RequestFileSource

PUSHED_FEEDS = (LOCATION_BATCHES, SCREEN_REPORTS, HEALTH_UPLOADS)
PUSHED_JOBS = tuple(job for job in SILVER_JOBS if job.feed in PUSHED_FEEDS)


def get_request_files(feed: Feed, feeds: Feeds, root: str) -> RequestFileSource:
    """Return the file source for a feed's domain directory: ``location``, ``screen`` or ``health``."""
    return RequestFileSource(feeds.spark, f"{root.rstrip('/')}/{feed.domain}")


def load_request_files(
    root: str, feeds: Feeds, lake: Lake, days: DayRange = ALL_DAYS
) -> list[LoadReport]:
    """Load a date range of files into all five tables and quarantine unreadable ones. Each file is read once."""

    def load_feed(feed: Feed) -> list[LoadReport]:
        source = get_request_files(feed, feeds, root)
        with cached(
            source.csv(days) if feed == HEALTH_UPLOADS else source.json(days)
        ) as requests:
            arrival_date = F.to_date("received_at").alias("arrival_date")
            unreadable_df = requests.filter("reason is not null").select(
                arrival_date, "path", "length", "reason"
            )
            insert_missing(
                lake.register(_quarantine_key(feed)),
                unreadable_df,
                ["path"],
                ["arrival_date"],
            )
            readable_df = requests.filter("reason is null").drop(
                "path", "length", "reason"
            )
            tasks = [
                partial(job.load, readable_df, feeds, lake)
                for job in PUSHED_JOBS
                if job.feed == feed
            ]
            return run_concurrently(lake.spark, tasks)

    return sum(
        run_concurrently(
            lake.spark, [partial(load_feed, feed) for feed in PUSHED_FEEDS]
        ),
        [],
    )


def read_file_quarantine(lake: Lake) -> DataFrame:
    """Return the ``arrival_date``, ``path``, ``length`` and ``reason`` of every quarantined file."""
    return union_all(lake.table(_quarantine_key(feed)).read() for feed in PUSHED_FEEDS)


def _quarantine_key(feed: Feed) -> str:
    return f"quarantine/{feed.domain}_files"
