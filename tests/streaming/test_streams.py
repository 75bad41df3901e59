"""Tests that streaming output matches batch output regardless of micro-batch boundaries or crashes."""

from __future__ import annotations

import os
import random
import time
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from daytrail.expected import build_expected_sql
from daytrail.plans.code.silver import CODE_EVENTS_JOB
from daytrail.plans.jobs import LANDING_JOBS
from daytrail.plans.location.landing import LOCATION_LANDING_JOB
from daytrail.plans.location.silver import POINTS_JOB
from daytrail.plans.music.artists import ARTIST_HISTORY_JOB
from daytrail.plans.screen.silver import DESKTOP_SCREEN_JOB, PHONE_SCREEN_JOB
from daytrail.sources.day_folders import DayPartitionedStore
from daytrail.sources.feeds import (
    CODE_LOOKUPS,
    GEOCODE_CACHE,
    HEALTH_UPLOADS,
    LOCATION_BATCHES,
    PLAY_FETCHES,
    USAGE_SESSIONS,
    Feed,
    Feeds,
)
from daytrail.sources.table import Table
from daytrail.streaming import totals
from daytrail.streaming.landing import count_requests_by_folder, start_landing
from daytrail.streaming.plays import play_log, start_play_log
from daytrail.streaming.positions import POSITIONS_KEY, start_last_position
from daytrail.streaming.runner import TriggerConfig, await_streams
from daytrail.streaming.silver import start_silver
from tests.builders import (
    make_compressible_batches,
    make_feed_table,
    play,
    make_play_fetch,
    values,
)
from tests.comparison import assert_same_rows, run_sql

ONE_FILE_PER_TRIGGER = TriggerConfig(max_files=1)


@pytest.fixture
def feeds(spark, data_dir, tmp_path) -> Feeds:
    """Return feeds with no input files yet, except for the lookup feeds."""
    source_feeds = Feeds(spark, data_dir)
    stream_feeds = Feeds(spark, str(tmp_path / "feeds"))
    for lookup in (GEOCODE_CACHE, CODE_LOOKUPS):
        stream_feeds = stream_feeds.reading(lookup, partial(source_feeds.read, lookup))
    return stream_feeds


def write_feed_files(feeds: Feeds, feed: Feed, *tables: pa.Table) -> None:
    """Add one Parquet file per table, with modification times increasing by one second."""
    feed_dir = Path(str(feeds.path(feed)))
    feed_dir.mkdir(parents=True, exist_ok=True)
    for index, table in enumerate(tables, start=len(list(feed_dir.iterdir()))):
        pq.write_table(table, feed_dir / f"{index}.parquet")
        os.utime(feed_dir / f"{index}.parquet", (time.time() - 100 + index,) * 2)


def split_feed_in_half(
    data_dir: str, feed: Feed, in_order: bool = False
) -> list[pa.Table]:
    table = pq.read_table(Path(data_dir) / f"{feed.name}.parquet").sort_by(feed.arrival)
    table = (
        table
        if in_order
        else table.take(random.Random(9).sample(range(len(table)), len(table)))
    )
    return [table[: len(table) // 2], table[len(table) // 2 :]]


def crash_and_restart(start_stream, monkeypatch) -> None:
    """Fail the stream right after its first write commits, then restart it to replay that micro-batch."""
    write_counter = count()

    def inject_failure(write_fn):
        def wrapper(*args, **kwargs):
            result = write_fn(*args, **kwargs)
            if next(write_counter) == 0:
                raise OSError("crash after writing")
            return result

        return wrapper

    for cls, method_name in (
        (Table, "swap"),
        (Table, "overwrite"),
        (DayPartitionedStore, "store"),
    ):
        monkeypatch.setattr(cls, method_name, inject_failure(getattr(cls, method_name)))
    with pytest.raises(StreamingQueryException, match="crash after writing"):
        await_streams(start_stream())
    await_streams(start_stream())


def assert_matches_sql(df, result_name: str, data_dir: str) -> None:
    expected = run_sql(build_expected_sql(result_name), data_dir)
    assert_same_rows(df.select(*expected.column_names), expected)


@pytest.mark.parametrize("landing", LANDING_JOBS, ids=lambda landing: landing.name)
def test_landing_matches_batch_after_crash(data_dir, feeds, lake, monkeypatch, landing):
    write_feed_files(feeds, landing.feed, *split_feed_in_half(data_dir, landing.feed))
    crash_and_restart(
        partial(start_landing, landing, feeds, lake, ONE_FILE_PER_TRIGGER), monkeypatch
    )
    assert_matches_sql(landing.receipts(lake), landing.name, data_dir)


def test_landing_backlog_limits_bytes_per_task(feeds, lake, monkeypatch, routed_bytes):
    monkeypatch.setattr("daytrail.operators.layout.TASK_BYTES", 100_000)
    write_feed_files(
        feeds,
        LOCATION_BATCHES,
        make_feed_table(LOCATION_BATCHES, make_compressible_batches(400, 5000)),
    )
    await_streams(start_landing(LOCATION_LANDING_JOB, feeds, lake))
    assert max(routed_bytes) < 150_000
    assert values(count_requests_by_folder(lake), "folder", "requests") == [
        ("2026_02_04", 400)
    ]


@pytest.mark.parametrize(
    "jobs",
    [
        [POINTS_JOB],
        [PHONE_SCREEN_JOB, DESKTOP_SCREEN_JOB],
        [ARTIST_HISTORY_JOB],
        [CODE_EVENTS_JOB],
    ],
    ids=lambda jobs: jobs[0].name,
)
def test_silver_tables_match_batch_after_crash(
    data_dir, feeds, lake, monkeypatch, jobs
):
    write_feed_files(feeds, jobs[0].feed, *split_feed_in_half(data_dir, jobs[0].feed))
    crash_and_restart(
        partial(start_silver, jobs, feeds, lake, ONE_FILE_PER_TRIGGER), monkeypatch
    )
    for job in jobs:
        assert_matches_sql(job.read(lake), job.name, data_dir)


@pytest.mark.parametrize(
    ("result", "start", "feed", "key"),
    [
        (
            "stream_health_totals",
            totals.start_health_totals,
            HEALTH_UPLOADS,
            totals.HEALTH_TOTALS_KEY,
        ),
        (
            "stream_hourly_app_usage",
            totals.start_hourly_app_usage,
            USAGE_SESSIONS,
            totals.HOURLY_USAGE_KEY,
        ),
        ("stream_last_position", start_last_position, LOCATION_BATCHES, POSITIONS_KEY),
    ],
    ids=["health_totals", "hourly_app_usage", "last_position"],
)
def test_live_tables_match_batch_after_crash(
    data_dir, feeds, lake, monkeypatch, result, start, feed, key
):
    write_feed_files(feeds, feed, *split_feed_in_half(data_dir, feed))
    crash_and_restart(partial(start, feeds, lake, ONE_FILE_PER_TRIGGER), monkeypatch)
    assert_matches_sql(lake.table(key).read(), result, data_dir)


def test_play_log_deduplicates_across_restarts(data_dir, feeds, lake):
    for batch in split_feed_in_half(data_dir, PLAY_FETCHES, in_order=True):
        write_feed_files(feeds, PLAY_FETCHES, batch)
        await_streams(start_play_log(feeds, lake))
    assert_matches_sql(play_log(lake), "stream_play_dedupe", data_dir)


def test_play_deduplication_state_is_retained_until_allowed_lateness_expires(
    feeds, lake
):
    first_played_at = "2026-02-01T12:00:00Z"
    week_later = "2026-02-08T12:00:00Z"
    fetches = [
        make_play_fetch(
            1,
            "2026-02-01 12:00",
            play(first_played_at, "repeated"),
            play("2026-02-01T12:00:01Z", "in the future"),
        ),
        make_play_fetch(2, "2026-02-08 12:00", play(week_later, "moves the watermark")),
        make_play_fetch(3, "2026-02-08 12:00"),
        make_play_fetch(
            4,
            "2026-02-08 12:00",
            play(first_played_at, "repeated"),
            play(first_played_at, "just in time"),
        ),
        make_play_fetch(
            5,
            "2026-03-01 12:00",
            play("2026-03-01T11:00:00Z", "newest"),
            play(first_played_at, "too old"),
        ),
    ]
    write_feed_files(
        feeds,
        PLAY_FETCHES,
        *(make_feed_table(PLAY_FETCHES, [fetch]) for fetch in fetches),
    )
    query = start_play_log(feeds, lake, ONE_FILE_PER_TRIGGER)
    await_streams(query)

    song_ids = [song_id for (song_id,) in values(play_log(lake), "song_id")]
    assert song_ids == ["just in time", "moves the watermark", "newest", "repeated"]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_start_silver_rejects_jobs_with_different_feeds(feeds, lake):
    with pytest.raises(ValueError, match="share one feed"):
        start_silver([POINTS_JOB, PHONE_SCREEN_JOB], feeds, lake)
