from __future__ import annotations

from datetime import date

from daytrail.days import DayRange
from daytrail.plans.console.silver import GAME_TOTALS_JOB
from daytrail.plans.location.address_backfill import backfill_addresses
from daytrail.plans.location.resolvers import make_district_resolver
from daytrail.plans.location.silver import POINTS_JOB
from daytrail.plans.music.plays import PLAYS_JOB
from daytrail.plans.operations.gold import GOLD_TABLES, publish
from daytrail.plans.screen.silver import DESKTOP_SCREEN_JOB, PHONE_SCREEN_JOB
from daytrail.sources.feeds import GEOCODE_CACHE
from tests.builders import (
    at,
    batch,
    make_cache_entry,
    make_desktop_report,
    make_game_details,
    make_game_total,
    play,
    make_play_fetch,
    point,
    make_request,
    values,
)
from tests.comparison import assert_same_rows


def get_rewritten_days(table_name, jobs, lake, initial_feeds, late_feeds, arrival_day):
    """Return the February days rewritten by a late load, asserting that the gold table matches a full rebuild."""
    (gold_spec,) = (spec for spec in GOLD_TABLES if spec.name == table_name)
    gold_table = lake.table(gold_spec.key)
    for feeds in (initial_feeds, late_feeds):
        previous_folders = set(gold_table.snapshot().folders)
        for job in jobs:
            job.run(feeds, lake)
        publish(lake, [gold_spec], DayRange.only(arrival_day))
    assert_same_rows(
        gold_table.read(),
        gold_spec.report(*(lake.table(job.table_key).read() for job in jobs)),
    )

    current_snapshot = gold_table.snapshot()
    publish(lake, [gold_spec], DayRange.only(date(2030, 1, 1)))
    assert gold_table.snapshot() == current_snapshot
    return sorted(
        {
            int(folder[-2:])
            for folder in previous_folders.symmetric_difference(
                current_snapshot.folders
            )
        }
    )


def test_emptied_day_is_removed_and_rolling_week_is_recomputed(feeds_of, lake):
    days = [f"2026-02-{day:02d}" for day in range(1, 15)]
    reports = [
        make_request(n, make_desktop_report(9, ("app", 60 * n), usage_date=day), day)
        for n, day in enumerate(days)
    ]
    empty_report = make_request(
        99, make_desktop_report(10, usage_date=days[2]), "2026-02-25"
    )
    loads = feeds_of(screen_reports=reports), feeds_of(screen_reports=[empty_report])
    rewritten_days = get_rewritten_days(
        "screen_time_daily",
        [PHONE_SCREEN_JOB, DESKTOP_SCREEN_JOB],
        lake,
        *loads,
        date(2026, 2, 25),
    )
    assert rewritten_days == list(range(3, 10))


def test_late_point_before_midnight_also_rewrites_next_day(feeds_of, lake):
    points = [
        point(f"2026-02-0{day}T00:{minute}:00Z")
        for day in range(1, 7)
        for minute in (10, 20)
    ]
    late_batch = batch(2, point("2026-02-03T23:50:00Z"), received="2026-02-25")
    loads = feeds_of(location_batches=[batch(1, *points)]), feeds_of(
        location_batches=[late_batch]
    )
    assert get_rewritten_days(
        "daily_movement", [POINTS_JOB], lake, *loads, date(2026, 2, 25)
    ) == [3, 4]


def test_backfilled_snapshot_recomputes_next_snapshot_regardless_of_gap(feeds_of, lake):
    def make_snapshot_feeds(*days):
        totals = {day: [make_game_total(100.0 * day)] for day in days}
        fetches = [
            {
                "fetch_id": day,
                "user_id": 1,
                "fetched_at": at(f"2026-02-{day:02d}"),
                "title_stats": titles,
            }
            for day, titles in totals.items()
        ]
        return feeds_of(console_fetches=fetches, title_details=[make_game_details()])

    loads = make_snapshot_feeds(1, 2, 27), make_snapshot_feeds(12)
    assert get_rewritten_days(
        "console_daily_playtime", [GAME_TOTALS_JOB], lake, *loads, date(2026, 2, 12)
    ) == [12, 27]


def test_late_play_updates_new_artist_flag_without_rewriting_earlier_weeks(
    feeds_of, lake
):
    plays = [
        play("2026-02-03T10:00:00Z", artists=["a"]),
        play("2026-02-18T10:00:00Z", artists=["b"]),
    ]
    late_fetch = make_play_fetch(
        2, "2026-02-25", play("2026-02-15T10:00:00Z", artists=["b"])
    )
    loads = feeds_of(play_fetches=[make_play_fetch(1, "2026-02-19", *plays)]), feeds_of(
        play_fetches=[late_fetch]
    )
    assert get_rewritten_days(
        "top_artists_weekly", [PLAYS_JOB], lake, *loads, date(2026, 2, 25)
    ) == [9, 16]
    weekly_rows = values(
        lake.table("gold/music/top_artists_weekly").read(),
        "week_start",
        "artist_name",
        "is_new",
    )
    assert [row[1:] for row in weekly_rows] == [("A", True), ("B", True), ("B", False)]


def test_address_backfill_updates_week_of_original_point(feeds_of, lake):
    components = [{"long_name": "Town", "types": ["locality"]}]
    expired_entry = make_cache_entry(
        "u4pruy", "A", expires="2026-02-02", components=components
    )
    feeds = feeds_of(
        location_batches=[batch(1, point(lat=57.64911, lng=10.40744))],
        geocode_cache=[expired_entry],
    )
    (gold_spec,) = (spec for spec in GOLD_TABLES if spec.name == "time_per_city")
    POINTS_JOB.run(feeds, lake)
    publish(lake, [gold_spec])
    assert values(lake.table(gold_spec.key).read(), "city") == [(None,)]

    backfill_addresses(feeds, lake, make_district_resolver(feeds.read(GEOCODE_CACHE)))
    publish(lake, [gold_spec], DayRange.only(feeds.as_of.date()))
    assert values(lake.table(gold_spec.key).read(), "city") == [("Town",)]


def test_publish_handles_points_at_min_and_max_dates(feeds_of, lake):
    timestamp_templates = [
        "0001-01-01T00:{}:00+05:00",
        "0001-01-01T00:{}:00Z",
        "9999-12-31T23:{}:00Z",
        "9999-12-31T23:{}:00-05:00",
    ]
    initial_batch, late_batch = (
        batch(
            n,
            *(point(template.format(n)) for template in timestamp_templates),
            received=f"2026-02-{n}",
        )
        for n in (10, 25)
    )
    gold_spec = GOLD_TABLES[0]
    for incoming_batch in (initial_batch, late_batch):
        POINTS_JOB.run(feeds_of(location_batches=[incoming_batch]), lake)
        publish(lake, [gold_spec], DayRange.only(date(2026, 2, 25)))
    assert (
        lake.table(gold_spec.key).read().count()
        == gold_spec.report(lake.table(POINTS_JOB.table_key).read()).count()
        > 0
    )
