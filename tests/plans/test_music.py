from __future__ import annotations

from datetime import date

from daytrail.operators.history import (
    SCD_END_COL,
    SCD_INITIAL_START_DATE,
    SCD_OPEN_END_DATE,
    SCD_START_COL,
)
from daytrail.plans.music import bronze, listening
from daytrail.plans.music.artists import ARTIST_HISTORY_JOB
from daytrail.plans.music.plays import PLAYS_JOB
from tests.builders import make_artist, play, make_play_fetch, values


def history(lake):
    return values(
        ARTIST_HISTORY_JOB.read(lake), "artist_id", SCD_START_COL, SCD_END_COL, "genres"
    )


def test_plays_are_deduplicated_to_latest_valid_record(feeds_of, lake):
    played_at = "2024-05-20T12:00:00Z"
    song_id = "test_song_id"
    fetches = [
        make_play_fetch(
            1, "2024-05-20 15:00", play(played_at, song_id, popularity=10), None
        ),
        make_play_fetch(
            2,
            "2024-05-20 18:00",
            play(played_at, song_id, ("a", "b", "a"), popularity=11),
        ),
        make_play_fetch(
            3, "2024-05-20 21:00", play(played_at, song_id, popularity=101)
        ),
    ]
    report = PLAYS_JOB.run(feeds_of(play_fetches=fetches), lake)

    columns = (
        "play_history_id",
        "played_date",
        "duration_seconds",
        "no_of_available_markets",
        "artist_names",
    )
    expected = (
        "66e54dad71cafbf495827f0e83106529",
        date(2024, 5, 20),
        180.0,
        2,
        ["A", "B", "A"],
    )
    assert values(PLAYS_JOB.read(lake), *columns) == [expected]
    assert (report.duplicates_removed, report.quarantined_rows) == (1, 2)
    assert values(PLAYS_JOB.quarantined(lake).filter("record_id = 3"), "reasons") == [
        (["popularity_range"],)
    ]


def test_artists_without_same_day_fetch_are_recorded_as_missing(feeds_of, lake):
    feeds = feeds_of(
        play_fetches=[
            make_play_fetch(
                1, "2026-02-03 09:00", play(None, None, ("a", "b", "")), None
            )
        ],
        artist_fetches=[
            make_artist(2, "2026-02-03 08:00", ["early"]),
            make_artist(1, "2026-02-03 10:00", ["late"]),
            make_artist(3, "2026-02-04 10:00", [], "b"),
        ],
    )
    assert [bronze.store_artist_details(feeds, lake) for _ in range(2)] == [1, 0]
    assert values(bronze.artist_details(lake).read(), "artist_id", "genres") == [
        ("a", ["late"])
    ]
    assert values(bronze.get_missing_artists_store(lake).read(), "artist_id") == [
        ("b",)
    ]
    assert values(
        ARTIST_HISTORY_JOB.compute(bronze.from_artist_details(feeds, lake)), "artist_id"
    ) == [("a",)]


def test_daily_run_upserts_only_closed_and_new_versions(feeds_of, lake):
    initial = [
        make_artist(n, "2026-02-01", ["pop"], artist_id)
        for n, artist_id in enumerate("abd")
    ]
    updates = [
        make_artist(5, "2026-03-01", ["pop"]),
        make_artist(6, "2026-03-01", ["rock"], "b"),
        make_artist(7, "2026-03-01", None, "c"),
    ]
    reports = [
        ARTIST_HISTORY_JOB.run(feeds_of(artist_fetches=fetches), lake)
        for fetches in (initial, updates, updates)
    ]

    assert [report.write.row_count for report in reports] == [3, 3, 0]
    assert history(lake) == [
        ("a", SCD_INITIAL_START_DATE, SCD_OPEN_END_DATE, ["pop"]),
        ("b", SCD_INITIAL_START_DATE, date(2026, 3, 1), ["pop"]),
        ("b", date(2026, 3, 1), SCD_OPEN_END_DATE, ["rock"]),
        ("c", SCD_INITIAL_START_DATE, SCD_OPEN_END_DATE, []),
        ("d", SCD_INITIAL_START_DATE, SCD_OPEN_END_DATE, ["pop"]),
    ]


def test_scd_history_drops_same_day_reverts_and_inserts_late_arriving_versions(
    feeds_of, lake
):
    for fetch in (
        make_artist(1, "2026-02-01", ["pop"]),
        make_artist(2, "2026-02-09 08:00", ["rock"]),
    ):
        ARTIST_HISTORY_JOB.run(feeds_of(artist_fetches=[fetch]), lake)
    ARTIST_HISTORY_JOB.run(
        feeds_of(artist_fetches=[make_artist(3, "2026-02-09 08:00", ["pop"])]), lake
    )
    assert history(lake) == [("a", SCD_INITIAL_START_DATE, SCD_OPEN_END_DATE, ["pop"])]

    ARTIST_HISTORY_JOB.run(
        feeds_of(artist_fetches=[make_artist(4, "2026-02-05", ["jazz"])]), lake
    )
    assert history(lake) == [
        ("a", SCD_INITIAL_START_DATE, date(2026, 2, 5), ["pop"]),
        ("a", date(2026, 2, 5), date(2026, 2, 9), ["jazz"]),
        ("a", date(2026, 2, 9), SCD_OPEN_END_DATE, ["pop"]),
    ]


def test_change_detection_compares_genres_as_concatenated_string(feeds_of):
    genre_lists = [["a", "b"], ["a,b"], ["a", None, "b"], ["b", "a"]]
    fetches = [
        make_artist(n, f"2026-02-0{n}", genres, name=None)
        for n, genres in enumerate(genre_lists, start=1)
    ]
    missing_id_fetches = [
        make_artist(8, "2026-02-01", [], ""),
        make_artist(9, "2026-02-01", [], None),
    ]
    assert values(
        ARTIST_HISTORY_JOB.compute(
            feeds_of(artist_fetches=fetches + missing_id_fetches)
        ),
        SCD_START_COL,
        "name",
        "genres",
    ) == [
        (SCD_INITIAL_START_DATE, "Unknown", ["a", "b"]),
        (date(2026, 2, 4), "Unknown", ["b", "a"]),
    ]


def test_play_counts_once_per_artist_genre_as_of_play_date(feeds_of):
    plays = [
        play("2026-02-03T10:00:00Z", artists=("a", "b")),
        play("2026-02-04T10:00:00Z", artists=("a",)),
        play("2026-02-05T10:00:00Z", artists=()),
        play("2026-02-06T10:00:00Z", artists=("stranger",)),
    ]
    artist_fetches = [
        make_artist(1, "2026-02-01", ["pop", ""]),
        make_artist(2, "2026-02-04", ["rock"]),
        make_artist(3, "2026-02-01", ["pop", "r,b"], "b"),
    ]
    feeds = feeds_of(
        play_fetches=[make_play_fetch(1, "2026-02-07", *plays)],
        artist_fetches=artist_fetches,
    )
    genres = listening.genres_per_week(
        PLAYS_JOB.compute(feeds), ARTIST_HISTORY_JOB.compute(feeds)
    )
    assert values(genres, "genre", "plays") == [
        ("pop", 1),
        ("r,b", 1),
        ("rock", 1),
        ("unknown", 2),
    ]


def test_rerun_uses_latest_same_day_artist_fetch(feeds_of, lake):
    play_fetches = [
        make_play_fetch(1, "2026-02-17 03:00", play("2026-02-17T01:00:00Z"))
    ]
    for artist_fetch in (
        make_artist(1, "2026-02-17 04:00", ["pop"]),
        make_artist(2, "2026-02-17 05:00", ["folk"]),
    ):
        bronze.store_artist_details(
            feeds_of(play_fetches=play_fetches, artist_fetches=[artist_fetch]), lake
        )
    assert values(bronze.read_latest_artist_details(lake), "genres") == [(["folk"],)]


def test_scd_update_does_not_rewrite_closed_versions(feeds_of, lake):
    past_fetches = [
        make_artist(day, f"2026-02-0{day}", [f"genre {day}"]) for day in range(1, 6)
    ]
    ARTIST_HISTORY_JOB.run(
        feeds_of(artist_fetches=[*past_fetches, make_artist(8, "2026-02-01", [], "b")]),
        lake,
    )
    write_result = ARTIST_HISTORY_JOB.run(
        feeds_of(artist_fetches=[make_artist(9, "2026-02-09", ["pop"])]), lake
    ).write
    assert (
        write_result.row_count,
        write_result.rows_carried,
        ARTIST_HISTORY_JOB.read(lake).count(),
    ) == (2, 1, 7)
