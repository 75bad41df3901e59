"""Raw input feeds: requests pushed by devices, responses fetched from APIs, and lookup tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytrail.days import ALL_DAYS, DEFAULT_AS_OF, DayRange
from daytrail.functions.geo import GeohashGrid
from daytrail.operators.lookup import semi_join
from daytrail.session import configure_session
from daytrail.sources.paths import StoragePath

# Spark's minimum split size is 4 MiB, but 64 KiB of compressed payloads or arrays is enough work for one task.
_MIN_SCAN_BYTES = 4 * 1024 * 1024
_PACKED_BYTES_PER_TASK = 64 * 1024

# A lookup of this size is still only tens of MiB after decompression and exploding each address into nine cells.
BROADCAST_LOOKUP_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class Feed:
    """A raw input feed and its declared schema.

    ``arrival`` names the ingestion timestamp column. A ``packed`` feed contains multiple records per row.
    """

    name: str
    domain: str
    id_column: str
    arrival: str | None
    schema: str
    packed: bool = False

    def fields(self, *names: str) -> StructType:
        """Return the declared schema of the named columns."""
        declared_schema = StructType.fromDDL(self.schema)
        return StructType([declared_schema[name] for name in names])

    def arrived_on(self, df: DataFrame, days: DayRange) -> DataFrame:
        """Filter to rows that arrived within ``days``. Feeds without an arrival column are not filtered."""
        return (
            df
            if self.arrival is None or days == ALL_DAYS
            else df.filter(days.covers(F.col(self.arrival)))
        )


LOCATION_BATCHES = Feed(
    name="location_batches",
    domain="location",
    id_column="request_id",
    arrival="received_at",
    schema="request_id bigint, user_id bigint, received_at timestamp, body string",
    packed=True,
)

GEOCODE_CACHE = Feed(
    name="geocode_cache",
    domain="location",
    id_column="geohash",
    arrival=None,
    schema="""
        geohash string,
        coordinates struct<lat double, lng double>,
        geocoding_data struct<
            formatted_address string, place_id string,
            address_components array<struct<long_name string, short_name string, types array<string>>>>,
        cached_at timestamp, expires_at timestamp""",
)

PLAY_FETCHES = Feed(
    name="play_fetches",
    domain="music",
    id_column="fetch_id",
    arrival="fetched_at",
    schema="""
        fetch_id bigint, user_id bigint, fetched_at timestamp,
        played_items array<struct<
            played_at string,
            track struct<
                id string, name string, duration_ms bigint, popularity bigint, explicit boolean,
                artists array<struct<id string, name string>>,
                album struct<
                    name string, release_date string, available_markets array<string>,
                    album_type string, total_tracks bigint>>>>""",
    packed=True,
)

ARTIST_FETCHES = Feed(
    name="artist_fetches",
    domain="music",
    id_column="fetch_id",
    arrival="fetched_at",
    schema="""
        fetch_id bigint, fetched_at timestamp,
        artist_id string, artist_name string, genres array<string>, popularity bigint""",
)

CONSOLE_FETCHES = Feed(
    name="console_fetches",
    domain="console",
    id_column="fetch_id",
    arrival="fetched_at",
    schema="""
        fetch_id bigint, user_id bigint, fetched_at timestamp,
        profile struct<
            account_id string, online_id string,
            trophy_summary struct<
                level bigint, progress bigint,
                earned_trophies struct<platinum bigint, gold bigint, silver bigint, bronze bigint>>>,
        title_stats array<struct<
            title_id string, name string, play_count bigint,
            first_played_date_time string, last_played_date_time string, play_duration double>>""",
    packed=True,
)

TITLE_DETAILS = Feed(
    name="title_details",
    domain="console",
    id_column="title_id",
    arrival=None,
    schema="""
        title_id string,
        details array<struct<
            country string,
            default_product struct<
                minimum_age bigint, content_rating struct<name string>, is_best_selling boolean,
                genres array<string>, release_date string, lead_publisher_name string>,
            star_rating struct<score double>>>""",
)

CODE_EVENTS = Feed(
    name="code_events",
    domain="code",
    id_column="record_id",
    arrival="fetched_at",
    schema="""
        record_id bigint, user_id bigint, fetched_at timestamp,
        event_id string, event_type string, created_at string,
        actor struct<id bigint, login string>,
        repo struct<id bigint, name string, url string>,
        payload struct<
            ref string, head string, action string, number bigint, ref_type string,
            commits array<struct<sha string, message string>>,
            pull_request struct<head struct<ref string, sha string>>>""",
)

CODE_LOOKUPS = Feed(
    name="code_lookups",
    domain="code",
    id_column="lookup_id",
    arrival="fetched_at",
    schema="""
        lookup_id bigint, fetched_at timestamp, kind string, repository string, sha string, http_status int,
        commit_stats struct<total bigint, additions bigint, deletions bigint>,
        commit_files array<struct<filename string>>,
        repo_stats struct<
            stargazers_count bigint, forks_count bigint, open_issues_count bigint, watchers_count bigint,
            created_at string, updated_at string>""",
)

SCREEN_REPORTS = Feed(
    name="screen_reports",
    domain="screen",
    id_column="request_id",
    arrival="received_at",
    schema="request_id bigint, user_id bigint, received_at timestamp, body string",
    packed=True,
)

HEALTH_UPLOADS = Feed(
    name="health_uploads",
    domain="health",
    id_column="request_id",
    arrival="received_at",
    schema="request_id bigint, user_id bigint, received_at timestamp, data_type string, body string",
    packed=True,
)

USAGE_SESSIONS = Feed(
    name="usage_sessions",
    domain="usage",
    id_column="session_id",
    arrival="synced_at",
    schema="""
        session_id bigint, user_id bigint, host_id bigint, synced_at timestamp,
        stream_name string, value_string string, source_no int, start_s double, end_s double""",
)

USAGE_HOSTS = Feed(
    name="usage_hosts",
    domain="usage",
    id_column="host_id",
    arrival=None,
    schema="""
        host_id bigint, user_id bigint, device_id string, device_name string, utc_offset_minutes int,
        sources array<struct<source_no int, device_id string>>,
        peers array<struct<device_id string, model string>>,
        processed_dates array<string>""",
)

ALL_FEEDS = (
    LOCATION_BATCHES,
    GEOCODE_CACHE,
    PLAY_FETCHES,
    ARTIST_FETCHES,
    CONSOLE_FETCHES,
    TITLE_DETAILS,
    CODE_EVENTS,
    CODE_LOOKUPS,
    SCREEN_REPORTS,
    HEALTH_UPLOADS,
    USAGE_SESSIONS,
    USAGE_HOSTS,
)

FeedReader = Callable[[DayRange], DataFrame]


@dataclass(frozen=True)
class CacheSettings:
    """Geocode cache settings: geohash precision in characters and entry TTL in days."""

    precision: int = 6
    ttl_days: int = 30

    def __post_init__(self) -> None:
        if not 1 <= self.precision <= 12 or self.ttl_days < 1:
            raise ValueError(
                "The address cache needs a precision from 1 to 12 and a life of at least a day."
            )

    @property
    def grid(self) -> GeohashGrid:
        """The geohash grid that cache entries are keyed by."""
        return GeohashGrid(self.precision)


@dataclass(frozen=True)
class Feeds:
    """Job inputs: a directory with one ``<feed>.parquet`` per feed, and the as-of timestamp used as the current time.

    Use ``reading`` to override the source of a feed, for example with bronze partitions or raw request files.
    """

    spark: SparkSession
    directory: str
    as_of: datetime = DEFAULT_AS_OF
    cache: CacheSettings = CacheSettings()
    readers: Mapping[Feed, FeedReader] = field(default_factory=dict)

    def __post_init__(self) -> None:
        configure_session(self.spark)

    def reading(self, feed: Feed, reader: FeedReader) -> Feeds:
        """Return a copy that reads ``feed`` from ``reader``."""
        return replace(self, readers={**self.readers, feed: reader})

    def path(self, feed: Feed) -> StoragePath:
        """Return the path of a feed's Parquet file or folder."""
        return StoragePath(self.spark, self.directory) / f"{feed.name}.parquet"

    def read(self, feed: Feed, days: DayRange = ALL_DAYS) -> DataFrame:
        """Read the rows of a feed that arrived within ``days``, using its declared schema."""
        if feed in self.readers:
            return self.readers[feed](days)
        return feed.arrived_on(
            self.spark.read.schema(feed.schema).parquet(str(self.path(feed))), days
        )

    def read_for_parsing(self, feed: Feed, days: DayRange = ALL_DAYS) -> DataFrame:
        """Like ``read``, but repartition a small packed feed to parallelize parsing across cores."""
        df = self.read(feed, days)
        return (
            self._spread(df, feed, _get_scan_bytes(df))
            if feed.packed and feed not in self.readers
            else df
        )

    def read_lookup(self, feed: Feed, keys_df: DataFrame | None = None) -> DataFrame:
        """Read a feed as a lookup table, with a broadcast hint if its files are small.

        Broadcasting avoids shuffling the other side of the join. A larger feed is prefiltered to the join keys in
        ``keys_df``, if given, and then goes through a shuffle join, with skewed keys split.
        """
        lookup_df = self.read(feed)
        if (
            feed not in self.readers
            and _get_scan_bytes(lookup_df) <= BROADCAST_LOOKUP_BYTES
        ):
            return F.broadcast(lookup_df)
        return lookup_df if keys_df is None else semi_join(lookup_df, keys_df)

    def read_as_stored(self, feed: Feed, days: DayRange = ALL_DAYS) -> DataFrame:
        """Like ``read``, but infer the schema from the feed's files, for jobs that validate it."""
        return feed.arrived_on(self.spark.read.parquet(str(self.path(feed))), days)

    def stream(self, feed: Feed, options: Mapping[str, str] | None = None) -> DataFrame:
        """Read a feed as a streaming file source."""
        # The braces make a glob, which the file source accepts for a single file as well as for a folder.
        pattern = StoragePath(self.spark, self.directory) / f"{{{feed.name}}}.parquet"
        stream_df = (
            self.spark.readStream.schema(feed.schema)
            .options(**(options or {}))
            .parquet(str(pattern))
        )
        return (
            self._spread(stream_df, feed, self.path(feed).size())
            if feed.packed
            else stream_df
        )

    def _spread(self, df: DataFrame, feed: Feed, size: int) -> DataFrame:
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = min(num_cores, size // _PACKED_BYTES_PER_TASK)
        has_enough_splits = size >= num_cores * _MIN_SCAN_BYTES
        return (
            df
            if has_enough_splits or num_partitions < 2
            else df.repartition(num_partitions, feed.id_column)
        )


def _get_scan_bytes(scan_df: DataFrame) -> int:
    """Return the input size of a plain file scan in bytes, using the statistics from Spark's file listing."""
    return int(
        scan_df._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .stats()
        .sizeInBytes()
    )
