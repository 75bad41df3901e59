"""The readings and malformed exports in this file are synthetic test data."""

from __future__ import annotations

from datetime import date

import pytest

from daytrail.days import DayRange
from daytrail.plans.health import silver, workouts
from daytrail.plans.health.checks import check_uploads
from daytrail.plans.health.silver import READINGS_JOB, WORKOUTS_JOB
from daytrail.plans.health.uploads import unpivot_uploads
from daytrail.plans.location.silver import POINTS_JOB
from daytrail.sources.feeds import HEALTH_UPLOADS
from tests.builders import batch, point, make_upload, values, wrap_form_data

STEPS_HEADER = "Date/Time,Step Count (steps)"
EIGHT = "2026-02-16 08:00:00"
NINE = "2026-02-16 09:00:00"


def make_workout_upload(*intervals):
    lines = (
        f"{workout_type},2026-02-16 {start},2026-02-16 {end}"
        for workout_type, start, end in intervals
    )
    return make_upload(9, wrap_form_data("Type,Start,End", *lines), "workout")


def test_unpivot_uses_header_of_each_upload(feeds_of):
    uploads = [
        make_upload(
            1,
            wrap_form_data(
                "Date,Temp (ºF),temp_f,,Note", 'x,1,2,3," a, ""b"" ",surplus', "", "y"
            ),
        ),
        make_upload(2, " \nDate/Time;x,Temp (ºF)\n1,2", "workout"),
        make_upload(3, wrap_form_data("Date,A", "cut,off", closed=False)),
        make_upload(4, wrap_form_data("Date,A", "x,1"), "Health"),
    ]
    cells_df = unpivot_uploads(feeds_of(health_uploads=uploads).read(HEALTH_UPLOADS))
    assert values(cells_df, "request_id", "line_no", "column_name", "value") == [
        (1, 1, "date_time_pst", "x"),
        (1, 1, "note", ' a, "b" '),
        (1, 1, "temp_f", "1"),
        (1, 3, "date_time_pst", "y"),
        (2, 1, "date_time;x", "1"),
        (2, 1, "temp_ºf", "2"),
    ]


def test_invalid_number_rejects_upload_and_invalid_timestamp_rejects_row(
    feeds_of, lake
):
    uploads = [
        make_upload(
            1,
            wrap_form_data(
                STEPS_HEADER, f"{EIGHT},15.5", "2026-02-30 08:00:00,1", f"{NINE},"
            ),
        ),
        make_upload(
            2, wrap_form_data(STEPS_HEADER, "2026-02-16 10:00:00,1", "never,n/a")
        ),
        make_upload(
            3, wrap_form_data(STEPS_HEADER, "2026-02-16 11:00:00,1", closed=False)
        ),
        make_upload(4, b"\xff"),
        make_upload(5, wrap_form_data(STEPS_HEADER)),
        make_upload(
            6,
            wrap_form_data(STEPS_HEADER, "2026-02-15 08:00:00,1"),
            received="2026-02-16 09:00",
        ),
    ]
    report = READINGS_JOB.run(
        feeds_of(health_uploads=uploads), lake, DayRange.only(date(2026, 2, 16))
    )

    assert values(READINGS_JOB.read(lake), "step_count_steps") == [(None,), (15.5,)]
    assert (report.write.row_count, report.earliest, report.latest) == (2, EIGHT, NINE)
    assert values(
        READINGS_JOB.quarantined(lake), "record_id", "position", "reasons"
    ) == [
        (1, 2, ["null_date_time_pst"]),
        (2, -1, ["bad_number"]),
        (3, -1, ["no_header"]),
        (4, -1, ["no_base64_of_utf8"]),
    ]


def test_deduplication_keeps_first_reading_from_latest_upload_day(feeds_of):
    uploads = [
        make_upload(1, wrap_form_data(STEPS_HEADER, f"{EIGHT},1")),
        make_upload(
            3,
            wrap_form_data(STEPS_HEADER, f"{EIGHT},2", f"{EIGHT},3"),
            received="2026-02-18 07:00",
        ),
        make_upload(
            2, wrap_form_data(STEPS_HEADER, f"{EIGHT},4"), received="2026-02-18 08:00"
        ),
    ]
    assert values(
        READINGS_JOB.compute(feeds_of(health_uploads=uploads)), "step_count_steps"
    ) == [(2.0,)]


def test_schema_evolution_adds_new_columns(feeds_of, lake):
    first_upload = make_upload(
        1, wrap_form_data("Date,Mood,User Id", f"{EIGHT},3,99", f"{NINE},good,99")
    )
    second_upload = make_upload(
        2,
        wrap_form_data("Date,O2.max (%),Request Id,Zinc", f"{EIGHT},97.5,5,1"),
        received="2026-02-18",
    )
    for upload in (first_upload, second_upload):
        READINGS_JOB.run(feeds_of(health_uploads=[upload]), lake)

    stored_df = lake.table(READINGS_JOB.table_key).read()
    assert READINGS_JOB.added_columns(stored_df.columns) == [
        "mood",
        "o2.max_%",
        "request_id",
        "zinc",
    ]
    assert values(
        READINGS_JOB.undeclared_values(lake), "column_name", "user_id", "text", "value"
    ) == [
        ("mood", 1, "good", None),
        ("o2.max_%", 1, "97.5", 97.5),
        ("request_id", 1, "5", 5.0),
        ("zinc", 1, "1", 1.0),
    ]


def test_schema_evolution_has_no_column_limit(feeds_of, lake):
    wide_upload = make_upload(
        1, wrap_form_data(",".join(["Date", *(f"junk {n}" for n in range(250))]), EIGHT)
    )
    for upload in (
        wide_upload,
        make_upload(2, wrap_form_data("Date,VO2 Max", f"{NINE},41")),
    ):
        READINGS_JOB.run(feeds_of(health_uploads=[upload]), lake)
    stored_df = lake.table(READINGS_JOB.table_key).read()
    assert len(READINGS_JOB.added_columns(stored_df.columns)) == 251
    assert values(stored_df, "vo2_max") == [(None,), ("41",)]


@pytest.mark.parametrize("batches", [[(0, 1)], [(0,), (1,)], [(1,), (0, 1)]], ids=str)
def test_micro_sign_and_greek_mu_produce_distinct_columns(feeds_of, lake, batches):
    lines = [
        ("Date,Folate (\u00b5g)", f"{EIGHT},1"),
        ("Date,Folate (\u03bcg)", f"{NINE},2"),
    ]
    for upload_ids in batches:
        READINGS_JOB.run(
            feeds_of(
                health_uploads=[
                    make_upload(n, wrap_form_data(*lines[n])) for n in upload_ids
                ]
            ),
            lake,
        )
    actual = values(READINGS_JOB.undeclared_values(lake), "column_name", "value")
    assert actual == [("folate_\u00b5g", 1.0), ("folate_\u03bcg", 2.0)]


def test_unknown_columns_fail_only_strict_check(feeds_of):
    full_header = ",".join(
        ["Type", "Start", "End", "Duration", *silver.WORKOUT_METRICS]
    )
    bodies = [
        wrap_form_data(full_header),
        wrap_form_data(f"{full_header},Zeta,Alpha,alpha,"),
        wrap_form_data(full_header, "Run,,,,1e3, 1,-2.5"),
    ]
    uploads = [make_upload(n, body, "workout") for n, body in enumerate(bodies)]
    results_df = check_uploads(feeds_of(health_uploads=uploads).read(HEALTH_UPLOADS))
    assert values(results_df.drop("data_type")) == [
        (0, [], [], 0, True, True),
        (1, [], ["alpha", "zeta"], 0, True, False),
        (2, [], [], 2, False, False),
    ]


def test_workouts_deduplicate_by_start_minute_and_share_overlapping_readings(feeds_of):
    reversed_interval = ("Odd", "09:30", "07:00")
    intervals = [
        ("Run", "08:00", "09:00"),
        ("Swim", "08:00", "08:30"),
        ("Walk", "07:00", "09:01"),
        reversed_interval,
    ]
    heart_rate_upload = make_upload(
        1, wrap_form_data("Date,Heart Rate [Avg] (bpm)", f"{EIGHT},110", f"{NINE},140")
    )
    feeds = feeds_of(
        health_uploads=[heart_rate_upload, make_workout_upload(*intervals)]
    )
    intensity_df = workouts.intensity(
        WORKOUTS_JOB.compute(feeds), READINGS_JOB.compute(feeds)
    )
    assert values(
        intensity_df,
        "type",
        "readings",
        "mean_bpm",
        "moderate_readings",
        "hard_readings",
    ) == [
        ("Odd", 0, None, 0, 0),
        ("Run", 1, 110.0, 1, 0),
        ("Walk", 2, 125.0, 1, 1),
    ]


def test_workout_start_matches_nearest_point_within_30_minutes(feeds_of):
    gps_fixes = [
        ("09:59:50", "b"),
        ("09:59:50", "a"),
        ("09:59:10", "0"),
        ("10:00:10", "0"),
        ("14:30:00", "edge"),
    ]
    points = [
        point(f"2026-02-16T{time}Z", device_id=device)
        for time, device in [*gps_fixes, ("17:29:59.9", "far")]
    ]
    intervals = [
        ("Tie", "02:00", "03:00"),
        ("Edge", "06:00", "07:00"),
        ("Lost", "10:00", "11:00"),
    ]
    feeds = feeds_of(
        health_uploads=[make_workout_upload(*intervals)],
        location_batches=[batch(1, *points)],
    )
    start_locations_df = workouts.starting_places(
        WORKOUTS_JOB.compute(feeds), POINTS_JOB.compute(feeds)
    )
    assert values(start_locations_df, "type", "device_id") == [
        ("Edge", "edge"),
        ("Lost", None),
        ("Tie", "a"),
    ]
