from __future__ import annotations

import math
from datetime import date

from daytrail.plans.console import bronze
from daytrail.plans.console.progress import playtime_between_snapshots
from daytrail.plans.console.silver import GAME_PROFILES_JOB, GAME_TOTALS_JOB
from tests.builders import at, get_executed_plan, values

PLAYED_AT = "2026-01-01T10:00:00Z"


def title(title_id, seconds=60.0, first_played_at=PLAYED_AT):
    timestamps = {
        "first_played_date_time": first_played_at,
        "last_played_date_time": PLAYED_AT,
    }
    return {"title_id": title_id, "play_duration": seconds, **timestamps}


def make_console_fetch(fetch_id, day, *titles, profile=None):
    fetched_at = at(f"2026-02-{day:02d}")
    return {
        "fetch_id": fetch_id,
        "user_id": 1,
        "fetched_at": fetched_at,
        "title_stats": titles,
        "profile": profile,
    }


def make_store_entry(title_id, *release_dates):
    details = [
        day and {"default_product": {"release_date": day}} for day in release_dates
    ]
    return {"title_id": title_id, "details": details}


STORE_ENTRIES = [
    make_store_entry("good", "1999-01-01", "2013-11-19T02:00:00+09:00"),
    make_store_entry("unreleased", "to be announced"),
    make_store_entry("ends in null", "1999-01-01", None),
]


def test_titles_require_valid_last_detail_and_parseable_timestamps(feeds_of, lake):
    titles = [title("good", 1.0), title("good", 2.0), title("good", 3.0, "pending")]
    invalid_titles = [
        title("unreleased"),
        title("ends in null"),
        title("unknown"),
        None,
    ]
    GAME_TOTALS_JOB.run(
        feeds_of(
            console_fetches=[make_console_fetch(1, 3, *titles, *invalid_titles)],
            title_details=STORE_ENTRIES,
        ),
        lake,
    )

    stored_df = GAME_TOTALS_JOB.read(lake)
    assert values(stored_df, "game_release_date", "play_duration_in_seconds") == [
        (date(2013, 11, 19), 2.0)
    ]
    assert values(GAME_TOTALS_JOB.quarantined(lake), "position", "reasons") == [
        (2, ["null_first_played_date_time"]),
        (3, ["null_game_release_date"]),
        *((position, ["no_title_details"]) for position in (4, 5, 6)),
    ]


def test_latest_daily_profile_is_kept_including_nulls(feeds_of):
    fetches = [
        make_console_fetch(
            1, 3, profile={"account_id": "x", "trophy_summary": {"level": 5}}
        ),
        make_console_fetch(2, 3, profile={"account_id": "x"}),
        make_console_fetch(3, 3),
    ]
    profiles_df = GAME_PROFILES_JOB.compute(feeds_of(console_fetches=fetches))
    assert values(profiles_df, "account_id", "trophy_level") == [("x", None)]


def test_playtime_skips_invalid_totals_and_handles_counter_reset(feeds_of):
    totals = [100.0, 160.0, None, math.nan, math.inf, -5.0, 200.0, 200.0, 30.0]
    fetches = [
        make_console_fetch(day, day, title("good", total))
        for day, total in enumerate(totals, start=1)
    ]
    playtime_df = playtime_between_snapshots(
        GAME_TOTALS_JOB.compute(
            feeds_of(console_fetches=fetches, title_details=STORE_ENTRIES)
        )
    )
    assert values(
        playtime_df, "processed_date", "seconds_played", "days_covered", "was_reset"
    ) == [
        (date(2026, 2, 2), 60.0, 1, False),
        (date(2026, 2, 7), 40.0, 5, False),
        (date(2026, 2, 9), 30.0, 1, True),
    ]


def test_bronze_load_is_idempotent_and_feeds_silver_job(feeds_of, lake):
    feeds = feeds_of(
        console_fetches=[make_console_fetch(1, 3, title("good"), title("good"), None)],
        title_details=STORE_ENTRIES,
    )
    for _ in range(2):
        bronze.store_console_bronze(feeds, lake)
    for get_dataset in (
        bronze.profile_folders,
        bronze.totals_folders,
        bronze.details_folders,
    ):
        assert get_dataset(lake).read().count() == 1
    from_bronze_df = GAME_TOTALS_JOB.compute(
        bronze.from_console_bronze(feeds_of(), lake)
    )
    assert values(from_bronze_df) == values(GAME_TOTALS_JOB.compute(feeds)) != []


def test_rerun_adds_revision_when_title_details_change(feeds_of, lake):
    fetches = [
        {
            "fetch_id": 1,
            "user_id": 1,
            "fetched_at": at("2026-02-17"),
            "title_stats": [{"title_id": "game"}],
        }
    ]
    for country in (None, "AA", "BB", "AA", "AA"):
        details = (
            [{"title_id": "game", "details": [{"country": country}]}] if country else []
        )
        bronze.store_console_bronze(
            feeds_of(console_fetches=fetches, title_details=details), lake
        )
    assert values(
        bronze.read_latest_title_details(lake), "revision", "detail.country"
    ) == [(4, "AA")]


def test_broadcasts_bronze_details_but_not_fetches(feeds_of, lake, settings):
    bronze.store_console_bronze(
        feeds_of(
            console_fetches=[make_console_fetch(1, 3, title("good"))],
            title_details=STORE_ENTRIES,
        ),
        lake,
    )
    settings({"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"})
    for broadcast_threshold in ("-1", "10m"):
        settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
        plan = get_executed_plan(
            GAME_TOTALS_JOB.valid_rows(bronze.from_console_bronze(feeds_of(), lake))
        )
        assert (
            "BroadcastHashJoin [struct(title_id" in plan
            and "SortMergeJoin [fetch_id" in plan
        )
