"""Ingestion steps that load raw rows into bronze, from which a refresh builds the silver tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from daytrail.days import DayRange
from daytrail.plans.archive import archive, with_archived_feed
from daytrail.plans.code.bronze import from_daily_events, store_daily_events
from daytrail.plans.console.bronze import from_console_bronze, store_console_bronze
from daytrail.plans.jobs import LANDING_JOBS, SILVER_JOBS
from daytrail.plans.landing import LandingJob
from daytrail.plans.music.bronze import from_artist_details, store_artist_details
from daytrail.sources.feeds import (
    ARTIST_FETCHES,
    CODE_EVENTS,
    CONSOLE_FETCHES,
    PLAY_FETCHES,
    Feed,
    Feeds,
)
from daytrail.sources.lake import Lake


@dataclass(frozen=True)
class BronzeStep:
    """The bronze ingestion step for one feed.

    ``store`` ingests a range of arrival days and returns the new record count. ``feeding`` redirects reads of the
    feed to bronze. A step with a ``name`` is recorded as a separate job of the refresh.
    """

    name: str | None
    store: Callable[[Feeds, Lake, DayRange], int]
    feeding: Callable[[Feeds, Lake], Feeds]


def _make_archive_step(feed: Feed, name: str | None = None) -> BronzeStep:
    return BronzeStep(
        name,
        store=lambda feeds, lake, days: archive(feeds, feed, lake, days),
        feeding=lambda feeds, lake: with_archived_feed(feeds, feed, lake),
    )


def _make_landing_step(job: LandingJob) -> BronzeStep:
    return BronzeStep(
        job.name,
        lambda feeds, lake, days: job.run(feeds, lake, days).stored,
        job.feeding,
    )


def _store_events_listed_on(feeds: Feeds, lake: Lake, days: DayRange) -> int:
    return store_daily_events(feeds, lake, days.shifted(-1))


# Archive all raw rows without filtering.
ARCHIVE_STEPS = {job.feed: _make_archive_step(job.feed) for job in SILVER_JOBS}

# Ingest only what the collector jobs accept: no rejected requests, unplayed artists or events listed on another night.
COLLECTOR_STEPS = {
    **{job.feed: _make_landing_step(job) for job in LANDING_JOBS},
    PLAY_FETCHES: _make_archive_step(PLAY_FETCHES, "plays_bronze"),
    ARTIST_FETCHES: BronzeStep(
        "artist_bronze", store_artist_details, from_artist_details
    ),
    CONSOLE_FETCHES: BronzeStep(
        "console_bronze", store_console_bronze, from_console_bronze
    ),
    CODE_EVENTS: BronzeStep(
        "code_events_bronze", _store_events_listed_on, from_daily_events
    ),
}
