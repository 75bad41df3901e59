from __future__ import annotations

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from daytrail.days import DayRange
from daytrail.expected import build_expected_sql
from daytrail.plans.archive import get_bronze_archive
from daytrail.plans.health.silver import READINGS_JOB
from daytrail.plans.music.artists import ARTIST_HISTORY_JOB
from daytrail.plans.music.plays import PLAYS_JOB
from daytrail.plans.operations.bronze_steps import COLLECTOR_STEPS
from daytrail.plans.operations.environment import Environment
from daytrail.plans.operations.refresh import (
    bronze_silver_chain,
    refresh,
    read_run_history,
    summarize_silver_tables,
)
from daytrail.plans.screen.landing import SCREEN_TIME_LANDING_JOB
from daytrail.plans.screen.silver import PHONE_SCREEN_JOB
from daytrail.sources.feeds import ALL_FEEDS
from tests.builders import (
    make_artist,
    make_phone_report,
    play,
    make_play_fetch,
    make_request,
    make_upload,
    values,
    wrap_form_data,
)
from tests.comparison import assert_same_rows, run_sql

DAY = DayRange.only(date(2026, 2, 17))
JOBS = (PLAYS_JOB, ARTIST_HISTORY_JOB)


@pytest.fixture
def environment(feeds_of, lake):
    feeds = feeds_of(
        play_fetches=[
            make_play_fetch(
                1,
                "2026-02-17 03:00",
                play("2026-02-16T23:00:00Z"),
                play("2026-02-17T01:00:00Z"),
            ),
            make_play_fetch(2, "2026-02-17 06:00", None),
            make_play_fetch(3, "2026-02-18 03:00", play("2026-02-18T01:00:00Z")),
        ],
        artist_fetches=[make_artist(1, "2026-02-17 03:00", ["pop"])],
        health_uploads=[
            make_upload(
                1, wrap_form_data("Date,Step Count (steps)", "2026-02-16 08:00:00,5")
            )
        ],
    )
    return Environment(feeds, lake)


def get_job_statuses(outcomes):
    return {outcome.job: outcome.status for outcome in outcomes}


def test_refresh_archives_full_day_and_builds_silver_from_archive(environment):
    refresh(environment, DAY, (PLAYS_JOB, READINGS_JOB))
    assert values(
        get_bronze_archive(environment.lake, PLAYS_JOB.feed).read(), "fetch_id"
    ) == [(1,), (2,)]
    assert values(
        summarize_silver_tables(
            environment.lake, (PLAYS_JOB, READINGS_JOB, ARTIST_HISTORY_JOB)
        )
    ) == [
        ("artist_history_silver", 0, 0, None, None),
        ("health_silver", 1, 1, date(2026, 2, 16), date(2026, 2, 16)),
        ("plays_silver", 2, 2, date(2026, 2, 16), date(2026, 2, 17)),
    ]


def test_job_failure_is_isolated_and_restart_retries_only_failed_job(environment):
    def failing_reader(_days):
        raise OSError("the feed is unreachable")

    failing_env = replace(
        environment, feeds=environment.feeds.reading(PLAYS_JOB.feed, failing_reader)
    )
    assert get_job_statuses(refresh(failing_env, DAY, JOBS)) == {
        PLAYS_JOB.name: "error",
        ARTIST_HISTORY_JOB.name: "success",
    }
    assert get_job_statuses(refresh(environment, DAY, JOBS)) == {
        PLAYS_JOB.name: "success"
    }
    assert values(
        read_run_history(environment.lake).selectExpr(
            "job", "status", "error", "row_count", "size(preview)"
        )
    ) == [
        (ARTIST_HISTORY_JOB.name, "success", None, 1, 1),
        (PLAYS_JOB.name, "error", "OSError: the feed is unreachable", None, None),
        (PLAYS_JOB.name, "success", None, 2, 2),
    ]


def test_interrupted_run_resumes_and_completed_run_reruns_idempotently(environment):
    def interrupt(_outcome):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        refresh(environment, DAY, JOBS[:1], on_outcome=interrupt)
    assert get_job_statuses(refresh(environment, DAY, JOBS)) == {
        ARTIST_HISTORY_JOB.name: "success"
    }
    (rerun,) = refresh(environment, DAY, JOBS[:1])
    assert (rerun.job, rerun.status, rerun.batch_rows, rerun.row_count) == (
        PLAYS_JOB.name,
        "success",
        2,
        0,
    )
    assert PLAYS_JOB.read(environment.lake).count() == 2


def test_landing_failure_blocks_only_downstream_tables(environment):
    def failing_reader(_days):
        raise OSError("the feed is unreachable")

    failing_env = replace(
        environment, feeds=environment.feeds.reading(READINGS_JOB.feed, failing_reader)
    )
    statuses = get_job_statuses(
        refresh(failing_env, DAY, (PLAYS_JOB, READINGS_JOB), bronze=COLLECTOR_STEPS)
    )
    assert [job for job, status in statuses.items() if status == "error"] == [
        "health_landing",
        "health_silver",
    ]
    rerun = refresh(environment, DAY, (PLAYS_JOB, READINGS_JOB), bronze=COLLECTOR_STEPS)
    assert [(outcome.job, outcome.row_count) for outcome in rerun] == [
        ("health_landing", 1),
        ("health_silver", 1),
    ]


def test_late_report_is_loaded_by_scanning_only_its_usage_date_partition(
    feeds_of, lake
):
    reports = [
        make_request(1, make_phone_report(10, usage_date="2026-02-01"), "2026-02-01"),
        make_request(2, make_phone_report(20, usage_date="2026-02-09"), "2026-02-09"),
        make_request(
            3,
            make_phone_report(30, "2026-02-17T08:00:00", usage_date="2026-02-01"),
            "2026-02-17",
        ),
    ]
    environment = Environment(feeds_of(screen_reports=reports), lake)
    for arrival_range in DayRange.split_at(DAY.first):
        refresh(environment, arrival_range, [PHONE_SCREEN_JOB], bronze=COLLECTOR_STEPS)
    assert values(PHONE_SCREEN_JOB.read(lake), "total_usage_seconds") == [(20,), (30,)]
    late_df = SCREEN_TIME_LANDING_JOB.requests(lake, DAY)
    assert values(late_df, "request_id") == [(3,)] and all(
        "2026_02_01" in file for file in late_df.inputFiles()
    )


def test_bronze_silver_chain_matches_expected_totals_for_collected_feeds(
    spark, data_dir, tmp_path
):
    for feed in ALL_FEEDS:
        path = tmp_path / f"{feed.name}.parquet"
        if feed.name in ("screen_reports", "code_events", "artist_fetches"):
            pq.write_table(
                run_sql(build_expected_sql(f"collected_{feed.name}"), data_dir), path
            )
        else:
            path.symlink_to(f"{data_dir}/{path.name}")
    assert_same_rows(
        bronze_silver_chain(spark, data_dir),
        run_sql(build_expected_sql("silver_day_totals"), tmp_path),
    )
