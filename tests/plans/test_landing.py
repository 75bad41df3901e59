"""The malformed request bodies in this file are synthetic test data."""

from __future__ import annotations

from daytrail.plans.health.landing import HEALTH_LANDING_JOB
from daytrail.plans.health.silver import READINGS_JOB
from daytrail.plans.landing import LandingReport
from daytrail.plans.location.landing import LOCATION_LANDING_JOB
from daytrail.plans.screen.landing import SCREEN_TIME_LANDING_JOB
from daytrail.sources.feeds import HEALTH_UPLOADS, LOCATION_BATCHES, SCREEN_REPORTS
from tests.builders import (
    ABSENT,
    batch,
    make_compressible_batches,
    make_desktop_report,
    make_phone_report,
    point,
    make_request,
    make_upload,
    values,
    wrap_form_data,
)


def test_gps_landing_stores_or_rejects_whole_batches_idempotently(feeds_of, lake):
    bodies = [
        {"current": {}},
        {"locations": None},
        {"locations": "[1]"},
        '{"locations": [',
        "[]",
        None,
    ]
    requests = [
        batch(0, point(), None, 7),
        *(make_request(n, body) for n, body in enumerate(bodies, start=1)),
    ]
    raw_df = feeds_of(location_batches=requests).read(LOCATION_BATCHES)

    assert LOCATION_LANDING_JOB.land(raw_df, lake) == LandingReport(
        stored=2, rejected=5
    )
    assert LOCATION_LANDING_JOB.land(raw_df, lake) == LandingReport(
        stored=0, rejected=0
    )
    assert values(
        LOCATION_LANDING_JOB.receipts(lake),
        "request_id",
        "folder",
        "locations_count",
        "reason",
    ) == [
        (0, "2026_02_04", 3, None),
        (1, "2026_02_04", 0, None),
        *((n, None, None, "locations_no_list") for n in (2, 3)),
        *((n, None, None, "no_json_object") for n in (4, 5, 6)),
    ]
    assert values(LOCATION_LANDING_JOB.requests(lake)) == values(
        raw_df.filter("request_id < 2")
    )


def test_screen_reports_are_partitioned_by_device_type_and_usage_date(feeds_of, lake):
    bodies = [
        make_desktop_report(
            20, ("a", 100), ("b", 200.5), ("c", "9"), device_type="Mac"
        ),
        make_desktop_report(20, data=None),
        make_phone_report(" -500.5 "),
        make_phone_report(ABSENT, device_type="Tablet", usage_date="2026-01-02"),
        make_phone_report("5 min"),
        make_phone_report(5, usage_date=""),
        make_phone_report(5, device_type=None),
    ]
    feeds = feeds_of(
        screen_reports=[make_request(n, body) for n, body in enumerate(bodies)]
    )
    SCREEN_TIME_LANDING_JOB.land(feeds.read(SCREEN_REPORTS), lake)

    receipts_df = SCREEN_TIME_LANDING_JOB.receipts(lake)
    assert values(
        receipts_df, "request_id", "folder", "app_count", "total_seconds", "reason"
    ) == [
        (0, "mac/2026_02_16", 3, 300.5, None),
        (1, "mac/2026_02_16", 0, 0.0, None),
        (2, "iphone/2026_02_04", 1, -500.5, None),
        (3, "tablet/2026_01_02", 1, 0.0, None),
        (4, "iphone/2026_02_04", 1, None, None),
        (5, None, None, None, "bad_usage_date"),
        (6, None, None, None, "bad_device_type"),
    ]
    assert receipts_df.filter("processed_at is not null").count() == 5


def test_uploads_are_stored_decoded_and_feed_silver_job(feeds_of, lake):
    body = wrap_form_data(
        'Date/Time,"Note, long",Step Count (steps)', "2026-02-16 08:00:00,º,12"
    )
    uploads = [
        make_upload(0, body),
        make_upload(1, "", "Other"),
        make_upload(2, b"\xff\xfe"),
        make_upload(3, body, None),
    ]
    feeds = feeds_of(health_uploads=uploads)
    HEALTH_LANDING_JOB.land(feeds.read(HEALTH_UPLOADS), lake)

    columns = ("request_id", "folder", "column_count", "row_count", "text", "reason")
    assert values(HEALTH_LANDING_JOB.receipts(lake), *columns) == [
        (0, "health/2026_02_17", 3, 3, body, None),
        (1, "Other/2026_02_17", 0, 0, "", None),
        (2, None, None, None, None, "no_base64_of_utf8"),
        (3, None, None, None, None, "no_data_type"),
    ]
    assert values(
        READINGS_JOB.compute(HEALTH_LANDING_JOB.feeding(feeds_of(), lake)),
        "step_count_steps",
    ) == [(12.0,)]


def test_bytes_per_task_are_bounded_for_highly_compressed_input(
    feeds_of, lake, monkeypatch, routed_bytes
):
    monkeypatch.setattr("daytrail.operators.layout.TASK_BYTES", 100_000)
    feeds = feeds_of(location_batches=make_compressible_batches(400, 5000))
    assert LOCATION_LANDING_JOB.run(feeds, lake) == LandingReport(
        stored=400, rejected=0
    )
    assert max(routed_bytes) < 150_000
    assert values(LOCATION_LANDING_JOB.requests(lake)) == values(
        feeds.read(LOCATION_BATCHES)
    )
