"""The invalid points in this file are synthetic test data."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from daytrail.expected import compose_sql, build_expected_sql
from daytrail.operators.lookup import DuplicateKeyError
from daytrail.plans.location import cache, maps, movement
from daytrail.plans.location.addresses import (
    flatten_addresses,
    geocode_lookup,
    valid_entries,
    with_addresses,
)
from daytrail.plans.location.features import features
from daytrail.plans.location.resolvers import (
    label_with_coordinates,
    make_service_resolver,
)
from daytrail.plans.location.silver import POINTS_JOB, store_failure_cases
from daytrail.sources.feeds import GEOCODE_CACHE, LOCATION_BATCHES, CacheSettings
from tests.builders import (
    ABSENT,
    at,
    batch,
    make_cache_entry,
    create_df,
    point,
    make_request,
    values,
)
from tests.comparison import run_sql
from tests.plain_geohash import geohash, neighbours


def test_defaults_apply_only_to_missing_keys(feeds_of):
    points = [
        point(motion=["walking", "running"]),
        point(speed=None, wifi=None, motion=[]),
        point(speed="3", wifi=5, motion="driving", device_id=7),
        point("2026-02-03T23:30:00-08:00", speed=2, wifi="home", motion=1),
        {"geometry": {"coordinates": [180, -90, 12]}, "properties": None},
    ]
    features_df = features(feeds_of(location_batches=[batch(1, *points)]))
    assert values(
        features_df, "position", "speed", "wifi", "motion", "device_id", "date"
    ) == [
        (0, -1.0, "", "walking,running", "phone", date(2026, 2, 3)),
        (1, None, None, "", "phone", date(2026, 2, 3)),
        (2, None, None, "driving", None, date(2026, 2, 3)),
        (3, 2.0, "home", None, "phone", date(2026, 2, 4)),
        (4, -1.0, "", None, None, None),
    ]


def test_each_failure_is_stored_once_with_reason(feeds_of, lake):
    bad_coordinate_points = [
        None,
        3,
        {"geometry": "x"},
        {"geometry": {"coordinates": [1]}},
        point(lat="45"),
        point("?", lng=-200),
    ]
    bad_properties_point = point("soon", device_id=ABSENT, speed=-1.5, battery_level=85)
    batches = [
        batch(1, *bad_coordinate_points, bad_properties_point, point()),
        batch(2),
        make_request(3, {}),
        make_request(4, None),
    ]
    raw_df = feeds_of(location_batches=batches).read(LOCATION_BATCHES)

    store_failure_cases(raw_df, lake)
    assert values(
        store_failure_cases(raw_df, lake),
        "request_id",
        "position",
        "reason",
        "failure_value",
    ) == [
        *((1, position, "bad_coordinates", None) for position in range(6)),
        (1, 6, "battery_range", 85.0),
        (1, 6, "null_device_id", None),
        (1, 6, "null_timestamp", None),
        (1, 6, "speed_range", -1.5),
        (3, -1, "bad_batch", None),
        (4, -1, "bad_batch", None),
    ]


def test_deduplication_keeps_latest_valid_point(feeds_of, lake):
    batches = [
        batch(9, point(speed=1), received="2026-02-04 05:00"),
        batch(1, point(speed=2), point("2026-02-03T11:00:00+01:00", speed=3)),
        batch(2, point(speed=-9)),
    ]
    report = POINTS_JOB.run(feeds_of(location_batches=batches), lake)
    assert values(POINTS_JOB.read(lake), "speed", "city") == [(3.0, None)]
    assert (report.valid_rows, report.quarantined_rows, report.duplicates_removed) == (
        3,
        1,
        2,
    )


def test_rerun_picks_up_newly_cached_addresses(feeds_of, lake):
    for entries in ([], [make_cache_entry(geohash(45.5, 9.5), "found later")]):
        POINTS_JOB.run(
            feeds_of(location_batches=[batch(1, point())], geocode_cache=entries), lake
        )
    assert values(POINTS_JOB.read(lake), "formatted_address") == [("found later",)]


def test_address_enrichment_supports_custom_columns_and_levels(spark, feeds_of):
    entry = make_cache_entry(
        "u4pruy",
        "1 Dune Way",
        components=[{"long_name": "Dune Way", "types": ["route"]}],
    )
    df = create_df(
        spark,
        [("a", 57.64911, 10.40744), ("b", None, 0.0)],
        "cell string, y double, x double",
    )
    enriched_df = with_addresses(
        df,
        valid_entries(feeds_of(geocode_cache=[entry])),
        ("y", "x"),
        {"street": "route"},
    )
    assert values(enriched_df, "cell", "street") == [("a", "Dune Way"), ("b", None)]


def test_lookup_uses_first_valid_entry_in_own_or_neighbouring_cell(spark, feeds_of):
    locations = {
        "own": (10.0, 10.0),
        "expired": (20.0, 20.0),
        "edge": (89.999, 179.999),
        "miss": (30.0, 30.0),
    }
    entries = [
        make_cache_entry(geohash(*locations["own"]), None),
        make_cache_entry(neighbours(*locations["own"])[0], "north"),
        make_cache_entry(
            geohash(*locations["expired"]), "just expired", expires="2026-03-02"
        ),
        make_cache_entry(neighbours(*locations["expired"])[3], "west"),
        make_cache_entry(neighbours(*locations["expired"])[4], "north-east"),
        make_cache_entry(geohash(89.999, -179.999), "across the date line"),
        make_cache_entry(geohash(*locations["miss"]).upper(), "misspelt"),
    ]
    points = [point(lat=lat, lng=lng) for lat, lng in locations.values()]
    feeds = feeds_of(
        location_batches=[batch(1, *points, *points)], geocode_cache=entries
    )
    assert values(
        geocode_lookup(spark, feeds.directory),
        "latitude",
        "match_rank",
        "formatted_address",
    ) == [
        (10.0, 0, None),
        (20.0, 4, "west"),
        (30.0, None, None),
        (89.999, 3, "across the date line"),
    ]


def test_lookup_raises_on_duplicate_cache_keys(spark, feeds_of):
    feeds = feeds_of(
        geocode_cache=[
            make_cache_entry("u4pruy", "one"),
            make_cache_entry("u4pruy", "two"),
        ]
    )
    with pytest.raises(DuplicateKeyError, match="u4pruy"):
        geocode_lookup(spark, feeds.directory)


def test_flatten_uses_last_component_per_type_even_if_name_is_null(feeds_of):
    components = [
        {"long_name": "Old Town", "short_name": "OT", "types": ["locality", "country"]},
        None,
        {"long_name": "Untyped", "types": None},
        {"long_name": None, "short_name": "NT", "types": [None, "locality"]},
    ]
    feeds = feeds_of(
        geocode_cache=[
            make_cache_entry("a", "x", components=components),
            make_cache_entry("b", "y"),
        ]
    )
    assert values(
        flatten_addresses(feeds.read(GEOCODE_CACHE)),
        "geohash",
        "country",
        "city",
        "city_short",
    ) == [
        ("a", "Old Town", None, "NT"),
        ("b", None, None, None),
    ]


def test_purge_rewrites_cache_only_when_entries_have_expired(feeds_of, lake):
    feeds = feeds_of(
        geocode_cache=[
            make_cache_entry("a", "x", "2026-03-02"),
            make_cache_entry("b", "y", "2026-03-02 00:00:01"),
        ]
    )
    table = cache.get_or_create_cache(feeds, lake)
    assert [cache.purge_expired(table, feeds.as_of) for _ in range(2)] == [1, 0]
    assert (values(table.read(), "geohash"), table.snapshot().version) == ([("b",)], 2)


def test_refresh_caches_resolved_cells_and_retries_only_unresolved(feeds_of, lake):
    def resolve_northern_hemisphere(points_df):
        resolved_df = label_with_coordinates(points_df)
        return resolved_df.withColumn(
            "geocoding_data", F.when(F.col("latitude") > 0, F.col("geocoding_data"))
        )

    feeds = feeds_of(
        location_batches=[
            batch(1, point(lat=10.0), point(lat=10.0001), point(lat=-10.0))
        ]
    )
    table = cache.get_or_create_cache(feeds, lake)
    resolvers = (
        resolve_northern_hemisphere,
        label_with_coordinates,
        label_with_coordinates,
    )
    new_entry_dfs = [
        cache.refresh_cache(table, features(feeds), resolver, feeds.as_of)
        for resolver in resolvers
    ]
    assert [values(df, "coordinates.lat") for df in new_entry_dfs] == [
        [(10.0001,)],
        [(-10.0,)],
        [],
    ]
    assert values(table.read(), "geocoding_data.formatted_address", "expires_at") == [
        ("-10.00000, 9.50000", at("2026-04-01")),
        ("10.00010, 9.50000", at("2026-04-01")),
    ]
    later_feeds = feeds_of(
        geocode_cache=[
            make_cache_entry("u4pruy", "delivered"),
            make_cache_entry(geohash(10.0, 9.5), "older"),
        ]
    )
    addresses = values(
        valid_entries(cache.with_stored_cache(later_feeds, lake)),
        "geocoding_data.formatted_address",
    )
    assert addresses == [
        ("-10.00000, 9.50000",),
        ("10.00010, 9.50000",),
        ("delivered",),
    ]


def test_geocoding_service_is_called_once_per_cell(spark, feeds_of, lake):
    request_count = spark.sparkContext.accumulator(0)

    def fake_geocode(latitude, _longitude):
        request_count.add(1)
        return {"formatted_address": "up north"} if latitude > 0 else None

    feeds = feeds_of(
        location_batches=[
            batch(1, point(lat=10.0), point(lat=10.0001), point(lat=-10.0))
        ]
    )
    table = cache.get_or_create_cache(feeds, lake)
    cache.refresh_cache(
        table,
        features(feeds),
        make_service_resolver(fake_geocode, tasks=2),
        feeds.as_of,
        CacheSettings(ttl_days=1),
    )
    assert request_count.value == 2
    assert values(table.read(), "geocoding_data.formatted_address", "expires_at") == [
        ("up north", at("2026-03-03"))
    ]


def test_cache_misses_are_exported_once_per_coordinate_pair(feeds_of, lake):
    feeds = feeds_of(
        location_batches=[
            batch(1, point(lat=0.0)),
            batch(2, point(lat=-0.0), received="2026-02-05"),
        ]
    )
    for _ in range(2):
        daily_stats_df = cache.export_cache_misses(
            features(feeds), valid_entries(feeds), lake
        )
    assert values(daily_stats_df, "misses", "hit_rate") == [(1, 0.0), (1, 0.0)]
    assert values(lake.table(cache.MISSES_KEY).read()) == [(0.0, 9.5)]


def test_stay_spans_midnight_and_uses_most_accurate_point(feeds_of):
    track = [
        point("2026-02-03T22:00:00Z", lat=45.5, horizontal_accuracy=None),
        point("2026-02-04T02:00:00Z", lat=45.5005, horizontal_accuracy=5),
        point("2026-02-04T06:00:00Z", lat=45.501, horizontal_accuracy=5),
        point("2026-02-04T06:01:00Z", lat=45.51),
        point("2026-02-04T06:10:59Z", lat=45.51),
    ]
    stays_df = movement.stays(
        POINTS_JOB.winners(feeds_of(location_batches=[batch(1, *track)]))
    )
    assert values(stays_df, "arrived_at", "seconds", "points", "latitude") == [
        (at("2026-02-03 22:00"), 28800, 3, 45.5005)
    ]


def test_on_demand_geocoding_requests_match_sequential_lookup(spark, data_dir):
    ordered_query = (
        "SELECT * FROM location_features ORDER BY received_at, request_id, position"
    )
    cached_cells = set(
        run_sql(build_expected_sql("geocode_cache_purge"), data_dir)[
            "geohash"
        ].to_pylist()
    )
    expected = []
    for row in run_sql(
        compose_sql(ordered_query, ["location_features"]), data_dir
    ).to_pylist():
        cell = geohash(row["latitude"], row["longitude"])
        if cell not in cached_cells and cached_cells.isdisjoint(
            neighbours(row["latitude"], row["longitude"])
        ):
            cached_cells.add(cell)
            expected.append((cell, row["request_id"], row["position"]))

    assert expected
    assert values(
        cache.geocode_on_demand(spark, data_dir), "geohash", "request_id", "position"
    ) == sorted(expected)


def test_visited_areas_match_breadth_first_search(spark, data_dir):
    visits = defaultdict(list)
    for row in run_sql(build_expected_sql("location_silver"), data_dir).to_pylist():
        visits[row["user_id"], geohash(row["latitude"], row["longitude"])].append(row)

    expected = []
    while visits:
        user_id, first_cell = min(visits)
        area = [visits.pop((user_id, first_cell))]
        for rows in area:
            adjacent_cells = neighbours(rows[0]["latitude"], rows[0]["longitude"])
            area.extend(
                visits.pop((user_id, cell))
                for cell in adjacent_cells
                if (user_id, cell) in visits
            )
        timestamps = [row["timestamp"] for rows in area for row in rows]
        days = {ts.date() for ts in timestamps}
        expected.append(
            (
                user_id,
                first_cell,
                len(area),
                len(timestamps),
                len(days),
                min(timestamps),
                max(timestamps),
            )
        )

    assert values(maps.visited_areas(spark, data_dir)) == expected
