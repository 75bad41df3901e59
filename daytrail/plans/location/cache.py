"""Geocode cache maintenance: statistics, cache misses, refresh and expiry."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.days import DayRange
from daytrail.functions.geo import GeohashGrid
from daytrail.operators.grid import greedy_independent_set
from daytrail.operators.merge import insert_missing, upsert
from daytrail.operators.ranking import keep_first, keep_latest
from daytrail.plans.location.addresses import (
    CACHE_GRID,
    build_cell_coverage,
    find_nearby_entries,
    is_expired,
    join_cache_entries,
    valid_entries,
    with_cell,
)
from daytrail.plans.location.features import features
from daytrail.plans.location.resolvers import Resolver, label_with_coordinates
from daytrail.session import materialize
from daytrail.sources.feeds import GEOCODE_CACHE, CacheSettings, Feeds
from daytrail.sources.lake import Lake
from daytrail.sources.table import Table

logger = logging.getLogger(__name__)

CACHE_KEY = "silver/location/geocode_cache"
MISSES_KEY = "outbox/location/missed_points"

_ARRIVAL_ORDER = ("received_at", "request_id", "position")


def get_or_create_cache(feeds: Feeds, lake: Lake) -> Table:
    """Return the lake's cache table, seeding it from the feed on first use."""
    table = lake.register(CACHE_KEY)
    if not table.exists():
        table.overwrite(feeds.read(GEOCODE_CACHE))
    return table


def with_stored_cache(feeds: Feeds, lake: Lake) -> Feeds:
    """Return ``feeds`` with the lake's cache entries merged in, keeping the latest-expiring entry per cell."""
    table = lake.table(CACHE_KEY)

    def read_merged_entries(_days: DayRange) -> DataFrame:
        return keep_latest(
            feeds.read(GEOCODE_CACHE).unionByName(table.read()),
            ["geohash"],
            ["expires_at"],
        )

    return (
        feeds.reading(GEOCODE_CACHE, read_merged_entries) if table.exists() else feeds
    )


def compute_cache_statistics(
    cache: DataFrame, as_of: datetime, settings: CacheSettings = CacheSettings()
) -> DataFrame:
    """Return one row with the total, valid and expired entry counts and the cache settings."""
    return cache.agg(
        F.count("*").alias("total_entries"),
        F.count_if(~is_expired(as_of)).alias("valid_entries"),
        F.count_if(is_expired(as_of)).alias("expired_entries"),
        F.lit(settings.precision).alias("cache_precision"),
        F.lit(settings.ttl_days).alias("ttl_days"),
    )


def purge_expired(cache: Table, as_of: datetime) -> int:
    """Delete expired entries and return their count. The write is skipped if none have expired."""
    entries = cache.read()
    expired_count = entries.filter(is_expired(as_of)).count()
    if expired_count:
        cache.overwrite(entries.filter(~is_expired(as_of)))
    logger.info("Removed %d expired addresses from %s", expired_count, cache.path)
    return expired_count


def refresh_cache(
    cache: Table,
    points: DataFrame,
    resolver: Resolver,
    as_of: datetime,
    settings: CacheSettings = CacheSettings(),
) -> DataFrame:
    """Resolve the latest point in each uncovered cell, upsert the results, and return the new entries.

    Each cell is resolved once. Expired entries are deleted in the same write.
    """
    entries, grid = cache.read(), settings.grid
    latest_points = materialize(
        keep_latest(_select_points_with_cell(points, grid), ["cell"], _ARRIVAL_ORDER)
    )
    active_entries = find_nearby_entries(latest_points, entries, grid).filter(
        ~is_expired(as_of)
    )
    resolved = resolver(
        _filter_uncovered_cells(latest_points, active_entries, grid).select(
            "latitude", "longitude"
        )
    )
    new_entries = with_cell(resolved.filter("geocoding_data is not null"), grid).select(
        grid.geohash(F.col("cell")).alias("geohash"),
        F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lng")).alias(
            "coordinates"
        ),
        F.col("geocoding_data").cast(entries.schema["geocoding_data"].dataType),
        F.lit(as_of).alias("cached_at"),
        F.lit(as_of + timedelta(days=settings.ttl_days)).alias("expires_at"),
    )
    new_entries = materialize(new_entries)
    upsert(cache, new_entries, ["geohash"], withdrawn=entries.filter(is_expired(as_of)))
    return new_entries


def export_cache_misses(
    points: DataFrame, entries: DataFrame, lake: Lake, grid: GeohashGrid = CACHE_GRID
) -> DataFrame:
    """Export deduplicated cache-miss coordinates for an external resolver and return hit metrics per arrival date."""
    coordinates = points.select(
        F.to_date("received_at").alias("arrival_date"), "latitude", "longitude"
    ).distinct()
    joined = materialize(
        join_cache_entries(coordinates, entries.select("geohash"), grid)
    )
    is_miss = F.isnull("match_rank")
    key_columns = ["latitude", "longitude"]
    insert_missing(
        lake.register(MISSES_KEY),
        joined.filter(is_miss).select(*key_columns).distinct(),
        key_columns,
        (),
    )
    return joined.groupBy("arrival_date").agg(
        F.count("*").alias("unique_points"),
        F.count_if(F.col("match_rank") == 0).alias("own_cell_hits"),
        F.count_if(F.col("match_rank") > 0).alias("neighbour_hits"),
        F.count_if(is_miss).alias("misses"),
        F.count_distinct(F.when(is_miss, F.col("cell"))).alias("missed_cells"),
        (F.count("match_rank") / F.count("*")).alias("hit_rate"),
    )


def find_billable_requests(
    points: DataFrame, entries: DataFrame, grid: GeohashGrid = CACHE_GRID
) -> DataFrame:
    """Return the points that trigger a geocoding request, assuming lookup on arrival and immediate caching.

    Only the first point in an uncovered cell triggers a request, and only if no neighbouring cell did so earlier.
    """
    first_points = keep_first(
        _select_points_with_cell(points, grid), ["cell"], _ARRIVAL_ORDER
    )
    requests = greedy_independent_set(
        _filter_uncovered_cells(first_points, entries, grid), grid, _ARRIVAL_ORDER
    )
    geohash = grid.geohash(F.col("cell")).alias("geohash")
    return requests.select(
        geohash, "request_id", "position", "received_at", "latitude", "longitude"
    )


def _select_points_with_cell(points: DataFrame, grid: GeohashGrid) -> DataFrame:
    return with_cell(points.select(*_ARRIVAL_ORDER, "latitude", "longitude"), grid)


def _filter_uncovered_cells(
    cells: DataFrame, entries: DataFrame, grid: GeohashGrid
) -> DataFrame:
    return cells.join(
        build_cell_coverage(entries.select("geohash"), grid), "cell", "left_anti"
    )


def geocode_cache_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and expired entries in the geocode cache."""
    feeds = Feeds(spark, data_dir)
    return compute_cache_statistics(feeds.read(GEOCODE_CACHE), feeds.as_of)


def geocode_cache_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge expired entries from a scratch copy of the cache and return the remaining entries."""
    feeds = Feeds(spark, data_dir)
    cache = get_or_create_cache(feeds, Lake.scratch(spark, "geocode_cache_purge"))
    purge_expired(cache, feeds.as_of)
    address_columns = ("geocoding_data.formatted_address", "geocoding_data.place_id")
    return cache.read().select(
        "geohash",
        "coordinates.lat",
        "coordinates.lng",
        *address_columns,
        "cached_at",
        "expires_at",
    )


def geocode_cache_refresh(
    spark: SparkSession, data_dir: str, resolver: Resolver = label_with_coordinates
) -> DataFrame:
    """Refresh a scratch copy of the cache to cover every point and return it with new entries flagged."""
    feeds = Feeds(spark, data_dir)
    cache = get_or_create_cache(feeds, Lake.scratch(spark, "geocode_cache_refresh"))
    new_entries = refresh_cache(cache, features(feeds), resolver, feeds.as_of)
    return (
        cache.read()
        .join(
            new_entries.select("geohash", F.lit(True).alias("is_new")),
            "geohash",
            "left",
        )
        .select(
            "geohash",
            "coordinates.lat",
            "coordinates.lng",
            "cached_at",
            "expires_at",
            "is_new",
        )
        .fillna({"is_new": False})
    )


def geocode_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cache misses for a resolver and return the cache hit rate per arrival date."""
    feeds = Feeds(spark, data_dir)
    lake = Lake.scratch(spark, "geocode_misses")
    return export_cache_misses(features(feeds), valid_entries(feeds), lake)


def geocode_on_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billable geocoding requests, assuming each result immediately covers its cell and neighbours."""
    feeds = Feeds(spark, data_dir)
    return find_billable_requests(features(feeds), valid_entries(feeds))
