from __future__ import annotations

import random
from dataclasses import replace
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from daytrail.plans.location import cache_sizing
from daytrail.plans.location.address_backfill import backfill_addresses
from daytrail.plans.location.addresses import find_nearby_entries
from daytrail.plans.location.cache import CACHE_KEY
from daytrail.plans.location.resolvers import label_with_coordinates
from daytrail.plans.location.silver import ADDRESS_SOURCE_COLUMN, POINTS_JOB
from daytrail.plans.operations.environment import Environment
from daytrail.sources.catalog import Catalog
from daytrail.sources.feeds import GEOCODE_CACHE, CacheSettings
from tests.builders import at, batch, make_cache_entry, create_df, point, values

# A point in geohash cell u4pruy, and the cell height in degrees of latitude at that precision.
LAT = 57.64911
LNG = 10.40744
CELL_HEIGHT = 180 / 2**15


def test_finds_only_cache_entries_near_batch_points(spark, feeds_of):
    feeds = feeds_of(
        geocode_cache=[
            make_cache_entry(cell, "A")
            for cell in ("u4pruy", "u4pruz", "u4pru0", "s00000")
        ]
    )
    points_df = create_df(spark, [(LAT, LNG)], "latitude double, longitude double")
    assert values(
        find_nearby_entries(points_df, feeds.read(GEOCODE_CACHE)), "geohash"
    ) == [("u4pruy",), ("u4pruz",)]


def test_backfill_recovers_from_failure_between_writes_and_is_idempotent(
    feeds_of, lake, monkeypatch
):
    def resolve_one_cell(points_df):
        return label_with_coordinates(
            points_df.filter(F.col("latitude") == LAT + 2 * CELL_HEIGHT)
        )

    def resolve_no_cells(points_df):
        return label_with_coordinates(points_df.limit(0))

    points = [
        point(f"2026-02-03T10:0{cell_offset}:00Z", LAT + cell_offset * CELL_HEIGHT, LNG)
        for cell_offset in (1, 2, 3, 4)
    ]
    feeds = feeds_of(
        location_batches=[batch(1, *points)],
        geocode_cache=[make_cache_entry("u4pruy", None)],
    )
    POINTS_JOB.run(feeds, lake)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(POINTS_JOB, "merge", lambda *_args: 1 / 0)
        backfill_addresses(feeds, lake, resolve_one_cell)
    assert backfill_addresses(feeds, lake, resolve_no_cells) == 2

    points_table = lake.table(POINTS_JOB.table_key)
    cache_table = lake.table(CACHE_KEY)
    rows = [
        row[1:]
        for row in values(
            points_table.read(), "timestamp", ADDRESS_SOURCE_COLUMN, "formatted_address"
        )
    ]
    address = "57.66010, 10.40744"
    assert rows == [
        ("cache", None),
        ("resolver", address),
        ("neighbour", address),
        (None, None),
    ]
    snapshots_before = points_table.snapshot(), cache_table.snapshot()
    assert backfill_addresses(feeds, lake, resolve_one_cell) == 0
    assert (points_table.snapshot(), cache_table.snapshot()) == snapshots_before


def test_cache_precision_and_ttl_are_read_from_config(spark, feeds_of, lake):
    feeds = feeds_of(location_batches=[batch(1, point(lat=LAT, lng=LNG))])
    paths = {
        "platform": {
            "feeds": {"prod": feeds.directory},
            "lake": {"prod": str(lake.root)},
        }
    }
    config = {
        "paths": paths,
        "settings": {"prod": {"address_cache": {"precision": 7, "ttl_days": 2}}},
    }
    configured_feeds = Environment.from_catalog(
        Catalog(spark, config, "prod"), feeds.as_of
    ).feeds
    assert configured_feeds == replace(feeds, cache=CacheSettings(7, 2))
    POINTS_JOB.run(configured_feeds, lake)
    assert backfill_addresses(configured_feeds, lake, label_with_coordinates) == 1
    assert values(lake.table(CACHE_KEY).read(), "geohash", "expires_at") == [
        ("u4pruyd", at("2026-03-04"))
    ]


def replay_sequentially(points, cache_settings):
    grid = cache_settings.grid
    expiry_by_cell = {}
    rows = []
    for day in sorted({time for time, _, _ in points}):
        coords = {(lat, lng) for time, lat, lng in points if time == day}
        cells = [
            (int((lat + 90) / 180 * grid.height), int((lng + 180) / 360 * grid.width))
            for lat, lng in coords
        ]
        cached_cells = {
            cell for cell, expires_at in expiry_by_cell.items() if expires_at > day
        }
        offsets = list(product((-1, 0, 1), repeat=2))
        misses = [
            (y, x)
            for y, x in cells
            if cached_cells.isdisjoint(
                (y + dy, (x + dx) % grid.width) for dy, dx in offsets
            )
        ]
        expiry_by_cell.update(
            dict.fromkeys(misses, day + timedelta(cache_settings.ttl_days))
        )
        counts = (
            len(coords),
            len(coords) - len(misses),
            len(misses),
            len(set(misses)),
            len(cached_cells.union(misses)),
        )
        rows.append(
            (cache_settings.precision, cache_settings.ttl_days, day.date(), *counts)
        )
    return rows


def test_cache_costs_match_sequential_replay_across_tiles_passes_antimeridian_and_pole(
    spark, monkeypatch
):
    monkeypatch.setattr(cache_sizing, "TILE_CELLS", 16)
    monkeypatch.setattr(cache_sizing, "DAYS_PER_PASS", 9)
    rng = random.Random(1)
    days = [
        at("2026-02-01") + timedelta(day_offset)
        for day_offset in rng.sample(range(30), 22)
    ]
    points = [
        (day, rng.uniform(85, 90), rng.uniform(-6, 6) % 360 - 180)
        for day in days
        for _ in range(40)
    ]
    candidate_settings = [
        CacheSettings(1, 2),
        CacheSettings(4, 1),
        CacheSettings(4, 4),
        CacheSettings(4, 12),
    ]
    points_df = create_df(
        spark, points * 2, "received_at timestamp, latitude double, longitude double"
    )
    expected = [
        row
        for cache_settings in candidate_settings
        for row in replay_sequentially(points, cache_settings)
    ]
    assert (
        values(cache_sizing.estimate_cache_costs(points_df, candidate_settings))
        == expected
    )
