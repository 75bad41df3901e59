from __future__ import annotations

import math
from datetime import date

import pytest

from daytrail.plans.usage.activity import desktop_active_time
from daytrail.plans.usage.backfill import (
    MANIFEST_KEY,
    backfill,
    get_sent_reports_store,
    filter_sessions_for_missing_days,
)
from daytrail.plans.usage.rollup import usage_rollup
from daytrail.sources.day_folders import DayPartitionedStore
from daytrail.sources.feeds import USAGE_HOSTS, USAGE_SESSIONS
from tests.builders import get_executed_plan, create_df, session, values


def test_rollup_counts_session_once_per_join_match_on_local_date(spark, feeds_of):
    host = {
        "host_id": 1,
        "user_id": 1,
        "utc_offset_minutes": -480,
        "sources": [
            {"source_no": 1, "device_id": "p"},
            {"source_no": 2, "device_id": None},
            None,
        ],
        "peers": [{"device_id": "p", "model": "Phone"}] * 2
        + [{"device_id": None, "model": "Never"}],
    }
    duplicate_session = session(1, "2026-02-04 07:59:59", 100, source_no=1)
    sessions = [
        duplicate_session,
        duplicate_session,
        session(2, "2026-02-04 08:00", 10, source_no=2),
        session(3, "2026-02-04 09:00", -2.5, source_no=None),
        session(4, "2026-02-04 09:00", -5, "backwards"),
        session(5, "2026-02-04 09:00", math.nan),
        session(6, "2026-02-04 09:00", 60, host_id=99),
    ]
    assert values(
        usage_rollup(
            spark, feeds_of(usage_hosts=[host], usage_sessions=sessions).directory
        )
    ) == [
        (1, date(2026, 2, 3), "org.editor", "Phone", 200.0, 3.33),
        (1, date(2026, 2, 4), "org.editor", "Mac", 7.5, 0.13),
    ]


def test_backfill_marks_days_processed_only_after_writing_reports(
    feeds_of, lake, monkeypatch
):
    host = {
        "host_id": 1,
        "user_id": 1,
        "processed_dates": ["2026-02-27", "2026-02-27", "2026-2-28", None],
    }
    feeds = feeds_of(
        usage_hosts=[host], usage_sessions=[session(1, "2026-03-01 10:00", 90)]
    )

    def raise_storage_error(*_args):
        raise OSError("storage is down")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="down"):
        patch.setattr(DayPartitionedStore, "store", raise_storage_error)
        backfill(feeds, lake, look_back_days=3)

    assert values(backfill(feeds, lake, look_back_days=3)) == [
        (1, date(2026, 2, 28), "empty", 0, 0.0),
        (1, date(2026, 3, 1), "sent", 1, 90.0),
    ]
    assert backfill(feeds, lake, look_back_days=3).count() == 0
    assert lake.table(MANIFEST_KEY).read().count() == 3
    assert values(
        get_sent_reports_store(lake).read(), "device_type", "data.total_usage_minutes"
    ) == [("mac", [1.5])]


def test_active_time_merges_overlapping_sessions_and_splits_at_midnight(
    spark, feeds_of
):
    sessions = [
        session(1, "2026-02-03 23:00", 7200),
        session(2, "2026-02-03 23:30", 1800, None),
        session(3, "2026-02-04 01:00", 60),
        session(4, "2026-02-04 05:00", 0.5),
        session(5, "2026-02-04 06:00", 86_401),
    ]
    assert values(
        desktop_active_time(spark, feeds_of(usage_sessions=sessions).directory)
    ) == [
        (1, date(2026, 2, 3), 5400.0, 3600.0, 1, 3600.0),
        (1, date(2026, 2, 4), 3660.5, 3660.5, 2, 3660.0),
    ]


def test_missing_local_day_filter_is_pushed_down_to_session_scan(
    spark, settings, feeds_of
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    starts = [
        "2026-02-10 07:59:59",
        "2026-02-10 08:00",
        "2026-02-11 07:59:59",
        "2026-02-11 08:00",
    ]
    feeds = feeds_of(
        usage_hosts=[{"host_id": 1, "utc_offset_minutes": -480}, {"host_id": 2}],
        usage_sessions=[
            *(session(n, start, 1) for n, start in enumerate(starts)),
            session(9, starts[1], 1, host_id=2),
        ],
    )
    missing_days_df = create_df(
        spark, [(1, date(2026, 2, 10))], "host_id long, usage_date date"
    )
    hosts_df = feeds.read(USAGE_HOSTS)
    sessions_df = feeds.read(USAGE_SESSIONS)
    filtered_df = filter_sessions_for_missing_days(
        missing_days_df, hosts_df, sessions_df
    )
    assert values(filtered_df, "session_id") == [(1,), (2,)]
    assert (
        "GreaterThanOrEqual(start_s"
        in get_executed_plan(filtered_df).partition("PushedFilters")[2]
    )
    assert "FileScan" not in get_executed_plan(
        filter_sessions_for_missing_days(
            missing_days_df.limit(0), hosts_df, sessions_df
        )
    )
