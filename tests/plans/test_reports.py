"""Boundary tests for reports, using small inputs with hand-computed results. 2026-02-02 is a Monday."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from daytrail.plans.code.activity import code_activity_weekly, repository_growth
from daytrail.plans.console.progress import trophy_gains_weekly
from daytrail.plans.health.checks import csv_header_drift, health_day_late_read
from daytrail.plans.health.readings import (
    health_daily_summary,
    resting_heart_rate_trend,
)
from daytrail.plans.health.workouts import workout_soundtrack, workout_weekly_trend
from daytrail.plans.location.cache import geocode_cache_stats
from daytrail.plans.location.maps import address_to_coordinates, geohash_cells
from daytrail.plans.location.movement import (
    battery_drain,
    daily_movement,
    time_per_city,
)
from daytrail.plans.music.artists import artist_history_changes
from daytrail.plans.music.listening import listening_sessions, top_artists_weekly
from daytrail.plans.overview.life import activity_streaks, daily_life_summary
from daytrail.plans.overview.monitoring import duplicate_report, quarantine_summary
from daytrail.plans.screen.summaries import screen_time_daily, top_apps_weekly
from daytrail.sources.feeds import LOCATION_BATCHES, USAGE_SESSIONS
from daytrail.streaming import positions, totals
from tests import builders as make
from tests.builders import (
    at,
    batch,
    play,
    make_play_fetch,
    point,
    make_request,
    make_upload,
    values,
    wrap_form_data,
)

METRES_PER_DEGREE = 6_371_000 * math.pi / 180
POINT_IN_U4PRUYD = {"lat": 57.64911, "lng": 10.40744}
WORKOUT_HEADER = "Type,Start,End,Distance (km),Active Energy (kcal)"


@pytest.fixture
def result(spark, feeds_of):
    """Return a function that runs a report on the given feed records and collects the selected columns."""
    return lambda report, columns, **records: values(
        report(spark, feeds_of(**records).directory), *columns.split()
    )


def feb(day):
    return date(2026, 2, day)


def after(seconds, start="2026-02-02"):
    return (datetime.fromisoformat(start) + timedelta(seconds=seconds)).isoformat()


def profile(day, level, bronze_trophies, account="acc"):
    summary = {
        "level": level,
        "earned_trophies": {
            "platinum": 0,
            "gold": 1,
            "silver": 2,
            "bronze": bronze_trophies,
        },
    }
    fetch = {"fetch_id": day, "user_id": 1, "fetched_at": at(f"2026-02-{day:02d}")}
    return fetch | {"profile": {"account_id": account, "trophy_summary": summary}}


def test_daily_movement_keeps_legs_up_to_one_hour_and_100_metres_per_second(result):
    metres_by_second = {
        -600: 0,
        3000: 500,
        6601: 600,
        6611: 1599.9,
        6621: 2600,
        6631: 2610,
    }
    points = [
        point(after(s), metres / METRES_PER_DEGREE, 0, motion="")
        for s, metres in metres_by_second.items()
    ]
    rows = result(
        daily_movement,
        "date motion legs distance_m seconds",
        location_batches=[batch(1, *points)],
    )
    assert rows == [(feb(2), "unknown", 3, pytest.approx(500 + 999.9 + 10), 3620.0)]


def test_dwell_time_up_to_four_hours_is_attributed_to_starting_city_and_week(result):
    points = [
        point(after(-60), **POINT_IN_U4PRUYD),
        point(after(14_340)),
        point(after(28_741), **POINT_IN_U4PRUYD),
    ]
    cache = [
        make.make_cache_entry(
            "u4pruy", "A", components=[{"long_name": "Town", "types": ["locality"]}]
        )
    ]
    columns = "week_start city points days seconds"
    assert result(
        time_per_city,
        columns,
        location_batches=[batch(1, *points)],
        geocode_cache=cache,
    ) == [
        (date(2026, 1, 26), "Town", 1, 1, 14_400.0),
        (feb(2), None, 1, 1, 0.0),
        (feb(2), "Town", 1, 1, 0.0),
    ]


def test_battery_drain_uses_only_consecutive_unplugged_readings(result):
    readings = [
        (0, 1.0, 0),
        (3600, 0.75, 0.5),
        (5400, 0.5, 0.6),
        (9001, 0.5, 0),
        (9100, 0.6, 0),
        (9300, 0.1, 0),
    ]
    points = [
        point(after(s), battery_level=level, speed=v, battery_state="unplugged")
        for s, level, v in readings
    ]
    points.append(point(after(9200), battery_level=0.3, battery_state="charging"))
    rows = result(
        battery_drain,
        "moving pairs hours level_lost drain_per_hour",
        location_batches=[batch(1, *points)],
    )
    assert rows == [(False, 1, 1.0, 0.25, 0.25), (True, 1, 0.5, 0.25, 0.5)]


def test_address_lookup_uses_latest_cache_entry_even_if_expired(result):
    def make_newer_entry(geohash, address, lat):
        entry = make.make_cache_entry(geohash, address, expires="2026-02-20")
        return entry | {
            "cached_at": at("2026-02-05"),
            "coordinates": {"lat": lat, "lng": None},
        }

    cache = [
        make.make_cache_entry("u4pruy", "Mill 1"),
        make_newer_entry("c00000", "Mill 1", 7.0),
        make_newer_entry("b00000", "Mill 1", 8.0),
    ]
    cache.append(make_newer_entry("900000", "mill 1", 9.0))
    records = {
        "location_batches": [batch(1, point(**POINT_IN_U4PRUYD))],
        "geocode_cache": cache,
    }
    assert result(address_to_coordinates, "points candidates lat lng", **records) == [
        (1, 3, 8.0, None)
    ]


def test_geohash_cells_count_duplicates_and_omit_neighbours_beyond_pole(result):
    batches = [
        batch(n, point(lat=90, lng=180), point(lat=0, lng=0), user_id=n // 2)
        for n in (1, 2, 3)
    ]
    assert result(
        geohash_cells,
        "precision geohash points users neighbours",
        location_batches=batches,
    )[:2] == [
        (
            6,
            "s00000",
            3,
            2,
            [
                "s00001",
                "kpbpbp",
                "s00002",
                "ebpbpb",
                "s00003",
                "ebpbpc",
                "kpbpbr",
                "7zzzzz",
            ],
        ),
        (6, "zzzzzz", 3, 2, ["zzzzzy", "bpbpbp", "zzzzzx", "bpbpbn", "zzzzzw"]),
    ]


def test_cache_entry_is_expired_at_exact_expiry_time(result):
    cache = [
        make.make_cache_entry("b00000", None, "2026-03-02"),
        make.make_cache_entry("c", "A", "2026-03-02 00:00:00.000001"),
    ]
    assert result(geocode_cache_stats, "", geocode_cache=cache) == [(2, 1, 1, 6, 30)]


def test_health_daily_summary_ignores_nulls_and_duplicates(result):
    lines = [
        "2026-02-02 00:00:00,10,60",
        "2026-02-02 23:59:59,,90",
        "2026-02-03 00:00:00,,",
    ]
    uploads = [
        make_upload(
            n, wrap_form_data("Date,Step Count (steps),Heart Rate [Avg] (bpm)", *lines)
        )
        for n in (1, 2)
    ]
    rows = result(
        health_daily_summary,
        "day readings steps avg_heart_rate hrv_ms",
        health_uploads=uploads,
    )
    assert rows == [(feb(2), 2, 10.0, 75.0, None), (feb(3), 1, None, None, None)]


def test_heart_rate_baseline_is_median_of_preceding_seven_days(result):
    rates = {1: 50, 2: 60, 3: 70, 4: 64.9, 8: 67.45, 10: 60}
    lines = [f"{feb(day)} 08:00:00,{rate}" for day, rate in rates.items()]
    uploads = [make_upload(1, wrap_form_data("Date,Resting Heart Rate (bpm)", *lines))]
    assert result(
        resting_heart_rate_trend,
        "day baseline_days baseline elevated",
        health_uploads=uploads,
    )[2:] == [
        (feb(3), 2, None, False),
        (feb(4), 3, 60.0, False),
        (feb(8), 4, pytest.approx(62.45), True),
        (feb(10), 3, 67.45, False),
    ]


def test_workout_trend_compares_only_consecutive_weeks(result):
    runs = [
        (2, 30, "5,100"),
        (8, 45, "0,"),
        (9, 20, ","),
        (10, 0, "9,9"),
        (23, 15, "3,"),
    ]
    lines = [
        f"Run,{feb(day)} 07:00,{feb(day)} 07:{minutes:02d},{metrics}"
        for day, minutes, metrics in runs
    ]
    columns = "week_start workouts minutes distance_km speed_km_hr previous_minutes previous_speed_km_hr"
    uploads = [make_upload(1, wrap_form_data(WORKOUT_HEADER, *lines), "workout")]
    assert result(workout_weekly_trend, columns, health_uploads=uploads) == [
        (feb(2), 2, 75, 5.0, 10.0, None, None),
        (feb(9), 1, 20, None, None, 75, 10.0),
        (feb(23), 1, 15, 3.0, 12.0, None, None),
    ]


def test_play_in_overlapping_workouts_counts_once_and_end_time_is_exclusive(result):
    lines = [
        "Run,2026-02-02 23:30,2026-02-03 00:30,,",
        "Run,2026-02-03 00:00,2026-02-03 00:20,,",
    ]
    plays = [
        play(f"2026-02-03T{time}Z")
        for time in ("07:29:59", "07:30:00", "08:10:00", "08:30:00")
    ]
    records = {
        "health_uploads": [
            make_upload(1, wrap_form_data(WORKOUT_HEADER, *lines), "workout")
        ],
        "play_fetches": [make_play_fetch(1, "2026-02-04", *plays)],
    }
    assert result(workout_soundtrack, "type plays workouts users", **records) == [
        ("Run", 2, 2, 1)
    ]


def test_top_artists_breaks_ties_by_duration_then_name_and_flags_first_week_as_new(
    result,
):
    plays = [
        play(after(0), artists="abcdefghijkl", duration_ms=10),
        play(after(60), artists="zz", duration_ms=11),
        play(after(120), "other", artists="k", duration_ms=1),
        play(after(0, "2026-02-09"), artists="lm"),
    ]
    fetches = [make_play_fetch(1, "2026-02-10", *plays)]
    rows = result(
        top_artists_weekly,
        "week_start rank artist_name plays songs is_new",
        play_fetches=fetches,
    )
    assert "".join(row[2] for row in rows[:10]) == "KZABCDEFGH"
    assert rows[:2] == [(feb(2), 1, "K", 2, 2, True), (feb(2), 2, "Z", 1, 1, True)]
    assert rows[10:] == [(feb(9), 1, "L", 1, 1, False), (feb(9), 2, "M", 1, 1, True)]


def test_gap_of_exactly_30_minutes_does_not_split_session(result):
    plays = [
        play(after(-900)),
        play(after(900)),
        play(after(900), "other"),
        play(after(2700.000001)),
    ]
    columns = "first_played_at last_played_at plays songs total_ms"
    assert result(
        listening_sessions,
        columns,
        play_fetches=[make_play_fetch(1, "2026-02-03", *plays)],
    ) == [
        (at(after(-900)), at(after(900)), 3, 2, 540_000),
        (at(after(2700.000001)), at(after(2700.000001)), 1, 1, 180_000),
    ]


def test_trophy_gains_use_previous_snapshot_across_missing_week(result):
    fetches = [
        profile(2, 10, 5),
        profile(8, 11, 9),
        profile(9, None, 50),
        profile(16, 11, 7),
    ]
    columns = (
        "week_start snapshots trophy_level total_trophies levels_gained trophies_gained"
    )
    rows = result(trophy_gains_weekly, columns, console_fetches=fetches)
    assert rows == [(feb(2), 2, 11, 12, 1, 4), (feb(16), 1, 11, 10, 0, -2)]


def test_duplicate_commit_is_attributed_to_first_push(result):
    pull_request = {"pull_request": {"head": {"ref": "main", "sha": "c1"}}}
    events = [
        make.make_code_event(
            1,
            "PushEvent",
            {"ref": "feat/x", "head": "c1"},
            created_at="2026-02-15T23:59:59Z",
        ),
        make.make_code_event(
            2, "PushEvent", {"ref": "main", "commits": [{"sha": "c1"}, {"sha": "c2"}]}
        ),
        make.make_code_event(3, "PullRequestEvent", pull_request, user_id=2),
    ]
    lookups = [
        make.make_code_lookup(
            1, "commit", sha="c1", commit_stats={"additions": 7, "deletions": 2}
        )
    ]
    columns = "week_start branch_type owner events pull_requests contributors commits additions deletions"
    assert result(
        code_activity_weekly, columns, code_events=events, code_lookups=lookups
    ) == [
        (feb(9), "feature", "team", 1, 0, 1, 1, 7, 2),
        (feb(16), "other", "team", 2, 1, 2, 1, 0, 0),
    ]


def test_repository_growth_uses_latest_successful_lookup_per_day(result):
    def make_repo_lookup(day_and_time, stars, status=200):
        repo_stats = {"stargazers_count": stars, "forks_count": 1}
        return make.make_code_lookup(
            stars,
            "repository",
            f"2026-02-{day_and_time}",
            http_status=status,
            repo_stats=repo_stats,
        )

    lookups = [
        make_repo_lookup("03 01:00", 10),
        make_repo_lookup("03 02:00", 12),
        make_repo_lookup("04 01:00", 99, 500),
        make_repo_lookup("06 01:00", 11),
    ]
    rows = result(
        repository_growth,
        "fetch_date stars stars_gained days_covered",
        code_lookups=lookups,
    )
    assert rows == [(feb(3), 12, None, None), (feb(6), 11, -1, 3)]


def test_seven_day_rolling_average_ignores_days_without_reports(result):
    seconds_by_day = {1: 100, 7: 200, 8: 600}
    reports = [
        make_request(day, make.make_phone_report(total, usage_date=str(feb(day))))
        for day, total in seconds_by_day.items()
    ]
    reports.append(
        make_request(
            9,
            make.make_desktop_report(
                9, ("a", 30), ("b", 70), usage_date=str(feb(7)), device_id="phone"
            ),
        )
    )
    columns = "day phone_seconds desktop_seconds devices week_avg_seconds"
    rows = result(screen_time_daily, columns, screen_reports=reports)
    assert rows == [
        (feb(1), 100, 0, 1, 100.0),
        (feb(7), 200, 100, 2, 200.0),
        (feb(8), 600, 0, 1, 450.0),
    ]


def test_top_app_share_is_relative_to_total_usage_of_all_apps(result):
    apps = [
        ("y.Mail", 40),
        ("x.Mail", 20),
        ("d", 10),
        ("c", 10),
        ("B", 10),
        ("a", 10),
        ("idle", 0),
    ]
    reports = [make_request(1, make.make_desktop_report(9, *apps))]
    rows = result(top_apps_weekly, "rank app_name share", screen_reports=reports)
    assert rows == [
        (1, "Mail", 0.4),
        (2, "Mail", 0.2),
        (3, "B", 0.1),
        (4, "a", 0.1),
        (5, "c", 0.1),
    ]


def test_life_summary_avoids_fan_out_and_leaves_missing_metrics_null(result):
    def make_console_fetch(day, seconds):
        return profile(day, 1, 1) | {"title_stats": [make.make_game_total(seconds)]}

    records = {
        "play_fetches": [
            make_play_fetch(
                1,
                "2026-02-17",
                play("2026-02-16T01:00:00Z"),
                play("2026-02-16T02:00:00Z"),
            )
        ],
        "code_events": [
            make.make_code_event(
                1, "PushEvent", {"commits": [{"sha": "c1"}, {"sha": "c2"}]}
            )
        ],
        "console_fetches": [
            make_console_fetch(10, 100.0),
            make_console_fetch(17, 160.0),
        ],
        "title_details": [make.make_game_details()],
        "screen_reports": [
            make_request(
                1,
                make.make_desktop_report(
                    9, ("a", 30), ("b", 70), usage_date="2026-02-17"
                ),
            )
        ],
    }
    columns = (
        "day steps plays listening_seconds gaming_seconds code_events screen_seconds"
    )
    rows = result(daily_life_summary, columns, **records)
    assert rows == [
        (feb(16), None, 2, 360.0, 60.0, 1, None),
        (feb(17), None, None, None, None, None, 100),
    ]


def test_longest_streak_tie_resolves_to_latest_streak(result):
    plays = [
        play(f"{feb(day)}T0{hour}:00:00Z")
        for hour, day in enumerate((1, 2, 2, 4, 5, 7))
    ]
    fetches = [make_play_fetch(1, "2026-02-08", *plays)]
    assert result(
        activity_streaks,
        "first_day last_day days records is_longest",
        play_fetches=fetches,
    ) == [
        (feb(1), feb(2), 2, 3, False),
        (feb(4), feb(5), 2, 2, True),
        (feb(7), feb(7), 1, 1, False),
    ]


def test_duplicate_report_groups_by_key_and_excludes_quarantined_rows(result):
    points = [
        point(speed=1),
        point(speed=2),
        point(speed=3),
        point(speed=-5),
        point("2026-02-03T11:00:00Z"),
    ]
    rows = result(duplicate_report, "", location_batches=[batch(1, *points)])
    assert rows == [("location_silver", feb(3), 4, 2, 2, 3)]


def test_quarantine_summary_lists_rejection_reasons_for_every_job(result):
    records = {
        "location_batches": [batch(1, point(lat=91), point(lat=None))],
        "play_fetches": [make_play_fetch(1, "2026-02-04", play("soon"))],
        "artist_fetches": [make.make_artist(1, "2026-02-04", [], artist_id="")] * 2,
        "console_fetches": [
            profile(4, 1, 1, account=None) | {"title_stats": [{"title_id": "unknown"}]}
        ],
        "code_events": [make.make_code_event(1, "CreateEvent", repo=None)],
        "screen_reports": [
            make_request(1, make.make_phone_report(-1)),
            make_request(2, make.make_desktop_report(9, (None, 5))),
        ],
        "health_uploads": [
            make_upload(1, b"\xff"),
            make_upload(
                2, wrap_form_data(WORKOUT_HEADER, "Run,2026-02-02 07:00"), "workout"
            ),
        ],
    }
    assert result(
        quarantine_summary, "table_name reason records raw_rows", **records
    ) == [
        ("artist_history_silver", "null_artist_id", 1, 1),
        ("code_event_silver", "null_target_repo", 1, 1),
        ("console_play_silver", "no_title_details", 1, 1),
        ("console_profile_silver", "null_account_id", 1, 1),
        ("desktop_screen_silver", "null_bundle_id", 1, 1),
        ("health_silver", "no_base64_of_utf8", 1, 1),
        ("location_silver", "bad_coordinates", 2, 1),
        ("phone_screen_silver", "total_usage_seconds_range", 1, 1),
        ("plays_silver", "null_played_at", 1, 1),
        ("workout_silver", "null_end_pst", 1, 1),
    ]


def test_header_drift_lists_every_variant_even_without_data_rows(result):
    uploads = [
        make_upload(1, wrap_form_data("Date,Mood, mood,Mood,")),
        make_upload(2, wrap_form_data("Date,Mood"), received="2026-02-20"),
    ]
    assert result(
        csv_header_drift,
        "raw_name column_name uploads users last_seen",
        health_uploads=uploads,
    ) == [
        (" mood", "mood", 1, 1, at("2026-02-17 09:00")),
        ("Date", "date_time_pst", 2, 1, at("2026-02-20")),
        ("Mood", "mood", 2, 1, at("2026-02-20")),
    ]


def test_late_read_uses_next_day_folder_and_counts_late_and_early_rows(result):
    export = wrap_form_data(
        "Date,Mood", *(f"{feb(day)} 12:00:00,1" for day in (15, 16, 16, 17))
    )
    uploads = [
        make_upload(1, export),
        make_upload(2, export, received="2026-02-18"),
        make_upload(3, b"\xff", received="2026-02-19"),
    ]
    columns = "partition_date source_folder row_count late_rows early_rows"
    assert result(health_day_late_read, columns, health_uploads=uploads) == [
        (feb(16), "2026_02_17", 3, 1, 1),
        (feb(17), "2026_02_18", 3, 2, 0),
        (feb(18), "2026_02_19", 0, 0, 0),
    ]


def test_scd_change_closes_current_version_and_opens_new_one(result):
    genres_by_day = {2: ["pop"], 3: ["pop"], 5: ["pop", "folk"]}
    fetches = [
        make.make_artist(day, str(feb(day)), genres)
        for day, genres in genres_by_day.items()
    ]
    open_end_date = date(9999, 12, 31)
    columns = "run_date change genres start_date_scd end_date_scd"
    assert result(artist_history_changes, columns, artist_fetches=fetches) == [
        (feb(2), "new", ["pop"], date(1990, 1, 1), open_end_date),
        (feb(5), "closed", ["pop"], date(1990, 1, 1), feb(5)),
        (feb(5), "opened", ["pop", "folk"], feb(5), open_end_date),
    ]


def test_revised_reading_lowers_streaming_totals_only_for_affected_day(feeds_of, lake):
    header = "Date,Step Count (steps),Heart Rate [Max] (bpm)"
    table = lake.table(totals.HEALTH_TOTALS_KEY)
    initial_export = wrap_form_data(
        header,
        "2026-02-02 08:00:00,10,180",
        "2026-02-02 09:00:00,5,90",
        "2026-02-03 08:00:00,1,",
    )
    for upload in (
        make_upload(1, initial_export),
        make_upload(
            2, wrap_form_data(header, "2026-02-02 08:00:00,7,80"), received="2026-02-18"
        ),
    ):
        totals.ReadingsWithTotalsJob().run(feeds_of(health_uploads=[upload]), lake)
    rows = values(table.read(), "day", "readings", "steps", "max_heart_rate")
    assert rows == [(feb(2), 2, 12.0, 90.0), (feb(3), 1, 1.0, None)]
    assert values(table.history(), "version", "row_count", "rows_carried") == [
        (1, 2, 0),
        (2, 1, 0),
    ]


def test_sessions_are_deduplicated_and_fully_attributed_to_start_hour(feeds_of, lake):
    first_batch = [
        make.session(1, "2026-02-02 09:59:59", 86_400),
        make.session(2, "2026-02-02 10:00", 5),
    ]
    second_batch = [
        first_batch[0],
        make.session(3, "2026-02-02 09:00", 10),
        make.session(4, "2026-02-02 09:30", 86_401),
    ]
    for sessions in (first_batch, second_batch):
        totals.add_sessions(
            feeds_of(usage_sessions=sessions).read(USAGE_SESSIONS), lake
        )
    rows = values(
        lake.table(totals.HOURLY_USAGE_KEY).read(),
        "hour_start",
        "sessions",
        "seconds",
        "longest_seconds",
    )
    assert rows == [
        (at("2026-02-02 09:00"), 2, 86_410.0, 86_400.0),
        (at("2026-02-02 10:00"), 1, 5.0, 5.0),
    ]


def test_out_of_order_point_does_not_overwrite_position_or_fill_nulls(feeds_of, lake):
    first_batch = batch(
        1, point(after(60), lat=1), point(after(0), lat=2, device_id="watch")
    )
    for location_batch in (
        first_batch,
        batch(2, point(after(0), lat=3, battery_level=0.5), received="2026-02-20"),
    ):
        feeds = feeds_of(location_batches=[location_batch])
        positions.update_positions(feeds.read(LOCATION_BATCHES), feeds, lake)
    positions_df = lake.table(positions.POSITIONS_KEY).read()
    assert values(
        positions_df, "device_id", "latitude", "battery_level", "last_received_at"
    ) == [
        ("phone", 1.0, None, at("2026-02-20")),
        ("watch", 2.0, None, at("2026-02-04 06:00")),
    ]
