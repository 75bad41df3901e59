"""Tests for behavior shared by all silver jobs."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from daytrail.days import DayRange
from daytrail.expected import build_expected_sql
from daytrail.operators.validation import SchemaError
from daytrail.plans.health.silver import READINGS_JOB
from daytrail.plans.jobs import SILVER_JOBS
from daytrail.plans.location.silver import POINTS_JOB
from daytrail.plans.music.plays import PlaysJob
from daytrail.plans.screen.silver import PHONE_SCREEN_JOB
from daytrail.plans.silver import read_load_history
from daytrail.sources.feeds import Feeds
from daytrail.sources.request_files import RequestFileSource
from tests.builders import make_phone_report, point, values, wrap_form_data
from tests.comparison import assert_same_rows, run_sql

parametrize_silver_jobs = pytest.mark.parametrize(
    "job", SILVER_JOBS, ids=lambda job: job.name
)


@parametrize_silver_jobs
def test_overlapping_out_of_order_loads_match_full_load(spark, data_dir, lake, job):
    feeds = Feeds(spark, data_dir)
    job.run(feeds, lake, DayRange(first=date(2026, 2, 10)))
    job.run(feeds, lake, DayRange(last=date(2026, 2, 14)))

    assert_same_rows(job.read(lake), run_sql(build_expected_sql(job.name), data_dir))
    assert_same_rows(job.quarantined(lake), job.rejections(feeds))
    assert values(read_load_history(lake), "job", "write.version") == [
        (job.name, 1),
        (job.name, 2),
    ]


@parametrize_silver_jobs
def test_empty_input_creates_empty_table_with_schema(feeds_of, lake, job):
    report = job.run(feeds_of(), lake)
    assert (report.valid_rows, report.earliest, report.write.preview) == (0, None, [])
    assert (job.read(lake).dtypes, job.read(lake).count()) == (
        list(job.schema.columns.items()),
        0,
    )


def test_strict_schema_rejects_unknown_column_before_write(feeds_of, lake):
    class ExtraColumnJob(PlaysJob):
        def finish(self, df, feeds):
            return df.withColumn("surprise", F.lit(1))

    with pytest.raises(SchemaError, match="surprise"):
        ExtraColumnJob().run(feeds_of(), lake)
    assert not lake.table(ExtraColumnJob.table_key).exists()


def test_jobs_read_request_files_in_nested_day_directories(
    spark, feeds_of, lake, tmp_path
):
    # The truncated JSON and the unrelated text file are synthetic test cases.
    files = {
        "location/2026_02_16/user_id=7/a.json": json.dumps(
            {"locations": [point(speed=3)]}, indent=2
        ),
        "location/2026_02_16/cut.json": '{"locations": [',
        "location/2026_02_16/readme.txt": "no request",
        "location/2026_02_17/b.json": json.dumps({"locations": [point(speed=4)]}),
        "screen/iphone/2026_02_16/deep/er/a.json": json.dumps(
            make_phone_report("3600")
        ),
        "uploads/health/2026_02_16/a.csv": wrap_form_data(
            "Date,Step Count (steps)", "2026-02-15 08:00:00,1"
        ),
        "uploads/health/2026_02_17/a.csv": wrap_form_data(
            "Date,Step Count (steps)", "2026-02-16 08:00:00,2"
        ),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    feeds = (
        feeds_of()
        .reading(
            POINTS_JOB.feed, RequestFileSource(spark, str(tmp_path / "location")).json
        )
        .reading(
            PHONE_SCREEN_JOB.feed,
            RequestFileSource(spark, str(tmp_path / "screen"), default_user_id=5).json,
        )
        .reading(
            READINGS_JOB.feed, RequestFileSource(spark, str(tmp_path / "uploads")).csv
        )
    )
    for job in (POINTS_JOB, PHONE_SCREEN_JOB, READINGS_JOB):
        job.run(feeds, lake, DayRange.only(date(2026, 2, 16)))

    assert values(POINTS_JOB.read(lake), "user_id", "speed") == [(7, 3.0)]
    assert values(POINTS_JOB.quarantined(lake), "arrival_date", "reasons") == [
        (date(2026, 2, 16), ["bad_batch"])
    ]
    assert values(PHONE_SCREEN_JOB.read(lake), "user_id", "total_usage_seconds") == [
        (5, 3600)
    ]
    assert values(READINGS_JOB.read(lake), "activity_date", "step_count_steps") == [
        ("2026-02-16", 2.0)
    ]
    assert feeds.read(POINTS_JOB.feed, DayRange.only(date(2020, 1, 1))).count() == 0
