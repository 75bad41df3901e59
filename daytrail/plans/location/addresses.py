"""Match points to cached addresses.

Geocoding requests are billable, so each result is cached by geohash cell and also covers the eight
neighbouring cells until it expires.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.functions.geo import NEIGHBOUR_OFFSETS, GeohashGrid
from daytrail.operators.columns import compute_once
from daytrail.operators.lookup import (
    broadcast_if_small,
    lookup,
    require_unique,
    semi_join,
)
from daytrail.operators.ranking import keep_first
from daytrail.plans.location.features import features
from daytrail.session import materialize
from daytrail.sources.feeds import GEOCODE_CACHE, CacheSettings, Feeds

CACHE_GRID = CacheSettings().grid

# Maps each address level's column name to the geocoding service's component type.
ADDRESS_LEVELS = {
    "country": "country",
    "state": "administrative_area_level_1",
    "county": "administrative_area_level_2",
    "city": "locality",
    "postal_code": "postal_code",
}
ADDRESS_COLUMNS = ("formatted_address", "place_id", *ADDRESS_LEVELS)

# Offsets of the cells to search for a cache entry, in priority order.
SEARCH_OFFSETS = ((0, 0), *NEIGHBOUR_OFFSETS)


def is_expired(as_of: datetime) -> Column:
    """Return a predicate that is true for cache entries that have expired by ``as_of``."""
    return F.col("expires_at") <= as_of


def valid_entries(feeds: Feeds, points: DataFrame | None = None) -> DataFrame:
    """Return unexpired cache entries. If ``points`` is given, a large cache is pruned to the entries covering them.

    Raises an error if the cache has duplicate entries for a cell.
    """
    require_unique(feeds.read(GEOCODE_CACHE), ["geohash"], "The address cache")
    lookup_keys = (
        None
        if points is None
        else _get_neighbourhood_geohashes(points, feeds.cache.grid)
    )
    return feeds.read_lookup(GEOCODE_CACHE, lookup_keys).filter(
        ~is_expired(feeds.as_of)
    )


def find_nearby_entries(
    points: DataFrame, cache: DataFrame, grid: GeohashGrid = CACHE_GRID
) -> DataFrame:
    """Filter the cache to the entries a batch needs: those in the points' cells and neighbouring cells.

    The cache is scanned once and is only shuffled if the points span a very large number of cells. Raises an error
    if any selected cell has duplicate entries.
    """
    nearby = materialize(semi_join(cache, _get_neighbourhood_geohashes(points, grid)))
    require_unique(nearby, ["geohash"], "The address cache")
    return broadcast_if_small(nearby)


def _get_neighbourhood_geohashes(points: DataFrame, grid: GeohashGrid) -> DataFrame:
    cells = with_cell(points, grid).select("cell").distinct()
    search_cells = cells.select(
        F.explode(grid.steps(F.col("cell"), SEARCH_OFFSETS)).alias("cell")
    ).dropna()
    return search_cells.select(grid.geohash(F.col("cell")).alias("geohash"))


def flatten_addresses(
    cache: DataFrame, levels: Mapping[str, str] = ADDRESS_LEVELS
) -> DataFrame:
    """Flatten each entry into a long-name and a ``_short`` column per level, using the last component of each type."""

    def get_last_component(component_type: str) -> Column:
        components = F.col("geocoding_data.address_components")
        matching = F.filter(
            components,
            lambda component: F.array_contains(component["types"], component_type),
        )
        return F.try_element_at(matching, F.lit(-1))

    level_components = {
        level: get_last_component(component_type)
        for level, component_type in levels.items()
    }
    return cache.select(
        "geohash",
        "geocoding_data.formatted_address",
        "geocoding_data.place_id",
        *(
            component["long_name"].alias(level)
            for level, component in level_components.items()
        ),
        *(
            component["short_name"].alias(f"{level}_short")
            for level, component in level_components.items()
        ),
    )


def build_cell_coverage(
    entries: DataFrame, grid: GeohashGrid = CACHE_GRID
) -> DataFrame:
    """Return the highest-priority cache entry and its ``match_rank`` for every covered ``cell``.

    Exploding the entries to their neighbouring cells avoids exploding the much larger points table,
    which then only needs a many-to-one join.
    """
    inverse_offsets = tuple((-north, -east) for north, east in SEARCH_OFFSETS)
    entry_cells = compute_once(entries, ["*"], entry_cell=grid.parse(F.col("geohash")))
    covered = F.posexplode(grid.steps(F.col("entry_cell"), inverse_offsets)).alias(
        "match_rank", "cell"
    )
    return keep_first(
        entry_cells.select(*entries.columns, covered).filter("cell is not null"),
        ["cell"],
        ["match_rank"],
    )


def with_cell(points: DataFrame, grid: GeohashGrid = CACHE_GRID) -> DataFrame:
    """Add a ``cell`` column derived from ``latitude`` and ``longitude``."""
    return points.withColumn("cell", grid.cell(F.col("latitude"), F.col("longitude")))


def join_cache_entries(
    points: DataFrame, entries: DataFrame, grid: GeohashGrid = CACHE_GRID
) -> DataFrame:
    """Add each point's ``cell``, plus the matching entry's columns and ``match_rank`` (null on a cache miss)."""
    return lookup(with_cell(points, grid), build_cell_coverage(entries, grid), ["cell"])


def with_addresses(
    df: DataFrame,
    entries: DataFrame,
    coordinate_columns: tuple[str, str] = ("latitude", "longitude"),
    levels: Mapping[str, str] = ADDRESS_LEVELS,
    grid: GeohashGrid = CACHE_GRID,
    rank: str | None = None,
) -> DataFrame:
    """Add the address, place ID and ``levels`` columns to a DataFrame with coordinates. No row is added or dropped.

    If set, ``rank`` names an output column holding the match's index in ``SEARCH_OFFSETS``, or null on a cache miss.
    """
    addresses = flatten_addresses(entries, levels).select(
        "geohash", "formatted_address", "place_id", *levels
    )
    coverage = (
        build_cell_coverage(addresses, grid)
        .withColumnRenamed("cell", "_cell")
        .drop("geohash")
    )
    coverage = (
        coverage.withColumnRenamed("match_rank", rank)
        if rank
        else coverage.drop("match_rank")
    )
    return lookup(
        df.withColumn("_cell", grid.cell(*map(F.col, coordinate_columns))),
        coverage,
        ["_cell"],
    ).drop("_cell")


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every cached address, including expired ones, into country, state, county, city and postal code."""
    return flatten_addresses(Feeds(spark, data_dir).read(GEOCODE_CACHE))


def geocode_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the cached address and matched cell for each distinct coordinate pair."""
    feeds = Feeds(spark, data_dir)
    coordinates = features(feeds).select("latitude", "longitude")
    address_columns = ("geocoding_data.formatted_address", "geocoding_data.place_id")
    entries = valid_entries(feeds, coordinates).select("geohash", *address_columns)
    return join_cache_entries(coordinates.distinct(), entries).select(
        "latitude",
        "longitude",
        CACHE_GRID.geohash(F.col("cell")).alias("geohash"),
        F.col("geohash").alias("matched_geohash"),
        "match_rank",
        "formatted_address",
        "place_id",
    )
