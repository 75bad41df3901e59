from __future__ import annotations

from datetime import date, datetime

from daytrail.functions import times
from tests.builders import at, evaluate


def test_iso_instant_applies_offsets_and_rejects_invalid_timestamps(spark):
    valid_cases = {
        "2026-02-03T21:05:00": at("2026-02-03 21:05"),
        "2026-02-03T21:05:00Z": at("2026-02-03 21:05"),
        "2026-02-03T21:05:00.123456-08:00": at("2026-02-04 05:05:00.123456"),
        "2024-02-29T00:10:00.5+05:30": at("2024-02-28 18:40:00.5"),
    }
    invalid_inputs = [
        None,
        "",
        "pending",
        "2026-02-03",
        "2026-02-30T10:00:00Z",
        "2026-02-03 21:05:00",
        "2026-2-3T21:05:00Z",
        "2026-02-03T24:00:00Z",
        "2026-02-03T21:05:60Z",
        "2026-02-03T21:05Z",
        "2026-02-03T21:05:00.1234567Z",
        "2026-02-03T21:05:00+0800",
        "2026-02-03T21:05:00Z\n",
        " 2026-02-03T21:05:00Z",
        "0000-01-01T00:00:00Z",
    ]
    cases = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, times.iso_instant, cases) == cases


def test_iso_wall_clock_discards_offset(spark):
    cases = {
        "2026-02-16T16:12:00-08:00": at("2026-02-16 16:12"),
        "2026-02-16T16:12:00-8": None,
    }
    assert evaluate(spark, times.iso_wall_clock, cases) == cases


def test_parses_phone_timestamps(spark):
    cases = {
        "Feb 16, 2026 at 4:12 PM": at("2026-02-16 16:12"),
        "Feb 3, 2026 at 12:05\u202fAM": at("2026-02-03 00:05"),
        "Dec 31, 2025 at 12:00 PM": at("2025-12-31 12:00"),
        "Feb 30, 2026 at 4:12 PM": None,
        "Foo 3, 2026 at 4:12 PM": None,
        "Feb 3, 2026 at 13:57 PM": None,
        "February 3, 2026 at 4:12 PM": None,
    }
    assert evaluate(spark, times.phone_wall_clock, cases) == cases


def test_dates_and_local_times_require_exact_format(spark):
    dates = {
        "2026-02-03": date(2026, 2, 3),
        "2026-2-3": None,
        "2026-02-30": None,
        "2026-02-03 ": None,
        "2026": None,
    }
    assert evaluate(spark, times.iso_date, dates) == dates
    seconds = {
        "2026-02-03 04:05:06": datetime(2026, 2, 3, 4, 5, 6),
        "2026-02-03 04:05": None,
    }
    assert evaluate(spark, times.local_second, seconds) == seconds
    minutes = {
        "2026-02-03 04:05": datetime(2026, 2, 3, 4, 5),
        "2026-02-03 04:05:06": None,
        "2026-02-03 4:05": None,
    }
    assert evaluate(spark, times.local_minute, minutes) == minutes


def test_weeks_start_on_monday(spark):
    cases = {"2026-02-01": date(2026, 1, 26), "2026-02-02": date(2026, 2, 2)}
    assert evaluate(spark, times.week_start, cases) == cases
