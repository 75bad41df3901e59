"""Backfill addresses for stored points that were cache misses at load time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.plans.location.addresses import (
    ADDRESS_COLUMNS,
    find_nearby_entries,
    is_expired,
    with_addresses,
)
from daytrail.plans.location.cache import refresh_cache, get_or_create_cache
from daytrail.plans.location.resolvers import Resolver, make_district_resolver
from daytrail.plans.location.silver import (
    ADDRESS_SOURCE_COLUMN,
    ADDRESSED_AT_COLUMN,
    POINTS_JOB,
)
from daytrail.plans.silver import ARRIVED_AT_COLUMN, POSITION_COLUMN, RECORD_ID_COLUMN
from daytrail.session import cached
from daytrail.sources.feeds import GEOCODE_CACHE, Feeds
from daytrail.sources.lake import Lake


def backfill_addresses(feeds: Feeds, lake: Lake, resolver: Resolver) -> int:
    """Resolve cache misses, cache the results, update the points that now match, and return the updated row count.

    A point stays marked as a miss until it is updated, so if a run fails between the two writes, the next run
    backfills it from the cache without resolving it again. A backfilled point is marked as changed at ``as_of``,
    so that day's gold run propagates its address to the reports regardless of the point's age.
    """
    points_table = lake.table(POINTS_JOB.table_key)
    cache = get_or_create_cache(feeds, lake)
    grid = feeds.cache.grid
    with cached(
        points_table.read()
        .filter(F.isnull(ADDRESS_SOURCE_COLUMN))
        .drop(*ADDRESS_COLUMNS),
        fill=False,
    ) as misses:
        to_resolve = misses.withColumnsRenamed(
            {
                ARRIVED_AT_COLUMN: "received_at",
                RECORD_ID_COLUMN: "request_id",
                POSITION_COLUMN: "position",
            }
        )
        refresh_cache(cache, to_resolve, resolver, feeds.as_of, feeds.cache)
        entries = find_nearby_entries(misses, cache.read(), grid).filter(
            ~is_expired(feeds.as_of)
        )
        matched = with_addresses(misses, entries, grid=grid, rank="_match_rank").filter(
            "_match_rank is not null"
        )
        source = F.when(F.col("_match_rank") == 0, "resolver").otherwise("neighbour")
        backfilled = matched.withColumns(
            {ADDRESS_SOURCE_COLUMN: source, ADDRESSED_AT_COLUMN: F.lit(feeds.as_of)}
        )
        return POINTS_JOB.merge(
            points_table, backfilled.drop("_match_rank")
        ).write.row_count


def location_address_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all points, backfill cache misses from district-level data, and return each address with its source."""
    feeds = Feeds(spark, data_dir)
    lake = Lake.scratch(spark, "location_address_backfill")
    POINTS_JOB.run(feeds, lake)
    backfill_addresses(
        feeds, lake, make_district_resolver(feeds.read_lookup(GEOCODE_CACHE))
    )
    source = F.coalesce(ADDRESS_SOURCE_COLUMN, F.lit("none")).alias("address_source")
    return (
        lake.table(POINTS_JOB.table_key)
        .read()
        .select(*POINTS_JOB.key, "latitude", "longitude", source, *ADDRESS_COLUMNS)
    )
