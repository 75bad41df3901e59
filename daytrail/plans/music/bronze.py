"""Bronze layer for the music service: raw play responses and details of the played artists."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.days import ALL_DAYS, DayRange
from daytrail.functions.times import SECONDS_PER_HOUR
from daytrail.operators.ranking import keep_latest
from daytrail.plans.archive import archive, get_bronze_archive
from daytrail.session import cached, run_concurrently
from daytrail.sources.day_folders import DayPartitionedStore
from daytrail.sources.feeds import ARTIST_FETCHES, PLAY_FETCHES, Feeds
from daytrail.sources.lake import Lake

logger = logging.getLogger(__name__)

# Each API call requests the last six hours of plays.
LOOK_BACK_MS = 6 * SECONDS_PER_HOUR * 1000

_DAILY_ARTIST_KEY = ["fetch_date", "artist_id"]


def artist_details(lake: Lake) -> DayPartitionedStore:
    """Return the store of API responses for the artists played each day. Reruns append newly arrived responses."""
    return lake.folders(
        "bronze/music/artist_details", f"fetch_date date, {ARTIST_FETCHES.schema}"
    )


def read_latest_artist_details(lake: Lake, days: DayRange = ALL_DAYS) -> DataFrame:
    """Read the latest stored response per day and artist."""
    return keep_latest(
        artist_details(lake).read(days), _DAILY_ARTIST_KEY, ["fetched_at", "fetch_id"]
    )


def get_missing_artists_store(lake: Lake) -> DayPartitionedStore:
    """Return the quarantine store for artists with no API response on a day they were played."""
    return lake.folders("quarantine/artist_bronze", "fetch_date date, artist_id string")


def extract_played_artists(fetches_df: DataFrame) -> DataFrame:
    """Return the distinct artist IDs in each day's play responses."""
    return (
        fetches_df.select(
            "fetched_at", F.explode("played_items.track.artists").alias("artists")
        )
        .select(
            F.to_date("fetched_at").alias("fetch_date"),
            F.explode("artists.id").alias("artist_id"),
        )
        .filter(F.col("artist_id") != "")
        .distinct()
    )


def store_artist_details(feeds: Feeds, lake: Lake, days: DayRange = ALL_DAYS) -> int:
    """Store each played artist's latest daily response, quarantine unmatched artists, and count the new responses."""
    responses_df = feeds.read(ARTIST_FETCHES, days).withColumn(
        "fetch_date", F.to_date("fetched_at")
    )
    latest_df = keep_latest(responses_df, _DAILY_ARTIST_KEY, ["fetched_at", "fetch_id"])
    with cached(
        extract_played_artists(feeds.read(PLAY_FETCHES, days)).join(
            latest_df, _DAILY_ARTIST_KEY, "left"
        )
    ) as played_artists_df:
        writes = [
            lambda: artist_details(lake).store(
                played_artists_df.filter("fetch_id is not null"),
                ["fetch_id"],
                "fetch_date",
            ),
            lambda: get_missing_artists_store(lake).store(
                played_artists_df.filter("fetch_id is null"),
                ["artist_id"],
                "fetch_date",
            ),
        ]
        stored_count, missing_count = run_concurrently(lake.spark, writes)
    if missing_count:
        logger.warning(
            "%d artist lookups had no answer; see %s",
            missing_count,
            get_missing_artists_store(lake).path,
        )
    return stored_count


def from_artist_details(feeds: Feeds, lake: Lake) -> Feeds:
    """Return feeds that read artist responses from bronze, which limits the history to played artists."""
    return feeds.reading(
        ARTIST_FETCHES,
        lambda days: read_latest_artist_details(lake, days).drop(
            "fetch_date", "folder"
        ),
    )


def plays_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all play responses as JSON partitioned by day, then read them back and summarize each one."""
    lake = Lake.scratch(spark, "plays_bronze")
    archive(Feeds(spark, data_dir), PLAY_FETCHES, lake)
    song_names = F.coalesce(F.col("played_items.track.name"), F.array())
    bronze_df = get_bronze_archive(lake, PLAY_FETCHES).read()
    return bronze_df.select(
        "fetch_id",
        "user_id",
        "fetched_at",
        "folder",
        (F.unix_millis("fetched_at") - LOOK_BACK_MS).alias("after_ms"),
        F.size(song_names).cast("bigint").alias("item_count"),
        song_names.alias("song_names"),
    )


def artist_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the details of the artists played on each day, and return the stored rows."""
    lake = Lake.scratch(spark, "artist_bronze")
    store_artist_details(Feeds(spark, data_dir), lake)
    return read_latest_artist_details(lake).select(
        *_DAILY_ARTIST_KEY, "artist_name", "genres", "popularity"
    )
