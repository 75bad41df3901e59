from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from daytrail.days import DayRange
from daytrail.operators.validation import SchemaError
from daytrail.plans.code import bronze, checks
from daytrail.plans.code.silver import (
    CODE_EVENTS_JOB,
    PULL_REQUEST_EVENT,
    PUSH_EVENT,
    branch_type,
)
from daytrail.sources import feeds as feeds_module
from daytrail.sources.feeds import CODE_EVENTS, CODE_LOOKUPS
from tests.builders import at, make_code_event, make_code_lookup, evaluate, values


def test_branch_type_uses_first_matching_keyword(spark):
    cases = {
        "feat/x": "feature",
        "FIX/defeat": "feature",
        "prefix": "fix",
        "chore/x": "chore",
    }
    cases |= dict.fromkeys(["main", "", None], "other")
    assert evaluate(spark, branch_type, cases) == cases


def test_events_are_transformed_by_event_type(feeds_of):
    commits = [{"sha": "s1"}, {"sha": ""}, None, {"sha": "s2"}, {"sha": "s1"}]
    events = [
        make_code_event(
            1,
            PUSH_EVENT,
            {"ref": "refs/heads/a/refs/heads/b", "commits": commits, "head": "unused"},
        ),
        make_code_event(
            2, PUSH_EVENT, {"ref": "x/refs/heads/c", "commits": [], "head": "s3"}
        ),
        make_code_event(3, PUSH_EVENT, {"commits": [{"sha": ""}], "head": "unused"}),
        make_code_event(
            4,
            PULL_REQUEST_EVENT,
            {"ref": "", "pull_request": {"head": {"ref": "topic", "sha": "s1"}}},
        ),
        make_code_event(5, PULL_REQUEST_EVENT),
        make_code_event(6, "CreateEvent", {"ref": "v1"}),
        make_code_event(7, "DeleteEvent"),
        make_code_event(8, "WatchEvent", created_at="pending"),
        make_code_event(9, None),
    ]
    lookups = [
        make_code_lookup(1, "commit", sha="s1", commit_stats={"additions": 1}),
        make_code_lookup(
            2,
            "commit",
            sha="s1",
            commit_stats={"additions": 7},
            commit_files=[{}, None],
        ),
        make_code_lookup(
            3, "commit", sha="s1", commit_stats={"additions": 9}, http_status=500
        ),
        make_code_lookup(4, "commit", sha="s2", commit_stats={"additions": -1}),
        make_code_lookup(5, "commit", sha=None, commit_stats={"additions": 5}),
    ]
    silver_df = CODE_EVENTS_JOB.compute(
        feeds_of(code_events=events, code_lookups=lookups)
    )
    assert values(
        silver_df,
        "event_id",
        "commit_sha",
        "target_branch",
        "code_additions",
        "number_of_changed_files",
    ) == [
        ("e1", "s1", "a/b", 7, 2),
        ("e2", "s3", "x/refs/heads/c", 0, 0),
        ("e4", "s1", "topic", 7, 2),
        ("e5", None, None, 0, 0),
        ("e6", None, "v1", 0, 0),
    ]


def test_deduplication_keeps_latest_event(feeds_of):
    events = [
        make_code_event(
            1, "WatchEvent", event_id="e", created_at="2026-02-16T12:00:00Z"
        ),
        make_code_event(
            2, "WatchEvent", event_id="e", created_at="2026-02-16T10:00:00Z"
        ),
    ]
    assert values(
        CODE_EVENTS_JOB.compute(feeds_of(code_events=events)), "created_at"
    ) == [(at("2026-02-16 12:00"),)]


def test_nightly_run_stores_only_previous_day_events(feeds_of, lake):
    timestamps = [
        "2026-02-16T00:00:00Z",
        "2026-02-17T00:30:00+01:00",
        "2026-02-17T00:00:00Z",
        "",
        None,
        "pending",
    ]
    events = [
        make_code_event(n, "DeleteEvent", created_at=ts)
        for n, ts in enumerate(timestamps)
    ]
    feeds = feeds_of(code_events=events * 2)
    assert [bronze.store_daily_events(feeds, lake) for _ in range(2)] == [2, 0]
    assert values(bronze.daily_events(lake).read(), "record_id", "folder") == [
        (0, "2026_02_16"),
        (1, "2026_02_16"),
    ]
    assert values(bronze.get_event_quarantine(lake).read(), "record_id") == [(5,)]
    nightly_events_df = bronze.from_daily_events(feeds, lake).read(
        CODE_EVENTS, DayRange.only(date(2026, 2, 17))
    )
    assert values(nightly_events_df) == values(
        feeds.read(CODE_EVENTS).filter("record_id < 2").distinct()
    )


def test_day_fails_until_all_repositories_have_statistics(feeds_of, lake):
    events = [make_code_event(1, PUSH_EVENT)]
    late_lookup = make_code_lookup(1, "repository", "2026-02-18 00:10")
    failed_days = bronze.store_repository_statistics(
        feeds_of(code_events=events, code_lookups=[late_lookup]), lake
    )
    assert (failed_days, values(bronze.read_lookup_outcomes(lake), "found")) == (
        [date(2026, 2, 16)],
        [(False,)],
    )

    on_time_lookup = make_code_lookup(2, "repository", repo_stats={"forks_count": -3})
    assert (
        bronze.store_repository_statistics(
            feeds_of(code_events=events, code_lookups=[on_time_lookup]), lake
        )
        == []
    )
    assert values(bronze.read_lookup_outcomes(lake), "found", "forks_count") == [
        (True, -3)
    ]


def test_events_check_reports_empty_days_and_stores_failures_once(feeds_of, lake):
    invalid_event = make_code_event(1, None, event_id=None)
    later_event = make_code_event(2, "", fetched_at=at("2026-02-19"))
    events_df = feeds_of(code_events=[invalid_event, invalid_event, later_event]).read(
        CODE_EVENTS
    )
    checks.check_events(events_df, lake)
    assert values(checks.check_events(events_df, lake)) == [
        (date(2026, 2, 17), 2, 2, 2, 0, "failed", False),
        (date(2026, 2, 18), 0, 0, 0, 0, "empty_input", True),
        (date(2026, 2, 19), 1, 0, 0, 0, "passed", True),
    ]
    failures_df = lake.table(checks.EVENT_FAILURES_KEY).read()
    assert values(failures_df.distinct(), "record_id", "column_name") == [
        (1, "event_id"),
        (1, "event_type"),
    ]
    with pytest.raises(SchemaError, match="event_type is missing; event_id is int"):
        checks.check_events(
            events_df.drop("event_type").withColumn("event_id", F.lit(1)), lake
        )


def test_statistics_check_counts_all_duplicates_and_negative_values(feeds_of, lake):
    lookups = [
        make_code_lookup(
            1, "repository", repo_stats={"forks_count": -1, "watchers_count": -2}
        ),
        make_code_lookup(2, "repository"),
        make_code_lookup(3, "repository", repository=None),
        make_code_lookup(4, "repository", repository=None),
        make_code_lookup(5, "repository", http_status=404),
    ]
    results_df = checks.check_statistics(
        feeds_of(code_lookups=lookups).read(CODE_LOOKUPS), lake
    )
    assert values(results_df) == [(date(2026, 2, 17), 4, 2, 2, 2, "failed", False)]


def test_large_lookup_table_is_semi_joined_to_batch_before_ranking(
    feeds_of, monkeypatch
):
    monkeypatch.setattr(feeds_module, "BROADCAST_LOOKUP_BYTES", 0)
    lookups = [
        make_code_lookup(n, "commit", sha=f"c{n % 3}", commit_stats={"additions": n})
        for n in range(9)
    ]
    silver_df = CODE_EVENTS_JOB.compute(
        feeds_of(
            code_events=[make_code_event(1, PUSH_EVENT, {"head": "c1"})],
            code_lookups=lookups,
        )
    )
    assert values(silver_df, "commit_sha", "code_additions") == [("c1", 7)]
    assert (
        "LeftSemi"
        in silver_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .rpartition("WindowGroupLimit")[2]
    )


def test_rerun_uses_latest_lookup_from_same_night(feeds_of, lake):
    for stars in (1, 2, 2):
        lookup = make_code_lookup(
            stars, "repository", repo_stats={"stargazers_count": stars}
        )
        bronze.store_repository_statistics(
            feeds_of(
                code_events=[make_code_event(1, PUSH_EVENT)], code_lookups=[lookup]
            ),
            lake,
        )
    assert values(bronze.read_lookup_outcomes(lake), "stargazers_count") == [(2,)]
