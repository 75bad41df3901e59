"""Tests for the screen time silver jobs. The invalid reports in this module are synthetic."""

from __future__ import annotations

from daytrail.plans.screen.silver import DESKTOP_SCREEN_JOB, PHONE_SCREEN_JOB
from tests.builders import (
    ABSENT,
    at,
    make_desktop_report,
    make_phone_report,
    make_request,
    values,
)


def test_phone_usage_seconds_accepts_numbers_and_integer_strings(feeds_of):
    raw_seconds = [120.9, " 36 ", ABSENT, None, "1.5", "1e3", -1, True]
    feeds = feeds_of(
        screen_reports=[
            make_request(n, make_phone_report(value), user_id=n)
            for n, value in enumerate(raw_seconds)
        ]
    )
    assert values(
        PHONE_SCREEN_JOB.compute(feeds), "user_id", "total_usage_seconds"
    ) == [(0, 120), (1, 36), (2, 0)]


def test_keeps_latest_phone_report_and_breaks_ties_by_earliest_arrival(feeds_of):
    reports = [
        make_request(1, make_phone_report(3600, "Feb 16, 2026 at 6:00 PM")),
        make_request(
            3,
            make_phone_report(7200, "2026-02-16T20:00:00-08:00", usage_date=""),
            "2026-02-17 05:00",
        ),
        make_request(
            2, make_phone_report(9999, "Feb 16, 2026 at 8:00 PM"), "2026-02-17 06:00"
        ),
        make_request(
            4, make_phone_report(1, "Feb 16, 2026 at 9:00 PM", usage_date="yesterday")
        ),
    ]
    df = PHONE_SCREEN_JOB.compute(feeds_of(screen_reports=reports))
    assert values(df, "usage_date", "total_usage_seconds", "updated_at") == [
        ("2026-02-16", 7200, at("2026-02-16 20:00"))
    ]


def test_quarantines_invalid_desktop_entries_and_keeps_first_valid_per_app(
    feeds_of, lake
):
    apps = [
        ("org.web.Browser", -1),
        ("org.web.Browser", 10.9),
        ("org.web.Browser", 20),
        ("shell", ABSENT),
        ("odd.", 1),
    ]
    report = make_desktop_report(20, *apps, (None, 5), ("text", "5"))
    DESKTOP_SCREEN_JOB.run(
        feeds_of(screen_reports=[make_request(1, report), make_request(2, "{")]), lake
    )

    stored_rows = values(
        DESKTOP_SCREEN_JOB.read(lake), "app_name", "total_usage_seconds"
    )
    assert stored_rows == [("", 1), ("Browser", 10), ("shell", 0)]
    assert values(
        DESKTOP_SCREEN_JOB.quarantined(lake), "record_id", "position", "reasons"
    ) == [
        (1, 0, ["total_usage_seconds_range"]),
        (1, 5, ["null_bundle_id"]),
        (1, 6, ["null_total_usage_seconds"]),
        (2, -1, ["no_json_object"]),
    ]


def test_newer_desktop_report_overwrites_day_even_if_empty(feeds_of, lake):
    steps = [
        (make_desktop_report(18, ("a", 1), ("b", 2)), [("a", 1), ("b", 2)]),
        (make_desktop_report(19, ("b", 3)), [("b", 3)]),
        (make_desktop_report(21), []),
        (make_desktop_report(20, ("stale", 4)), []),
    ]
    for request_id, (report, expected) in enumerate(steps):
        DESKTOP_SCREEN_JOB.run(
            feeds_of(screen_reports=[make_request(request_id, report)]), lake
        )
        assert (
            values(DESKTOP_SCREEN_JOB.read(lake), "bundle_id", "total_usage_seconds")
            == expected
        )
