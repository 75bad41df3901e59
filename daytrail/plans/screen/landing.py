"""Land pushed screen time reports in bronze, partitioned by device type and usage date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.functions.json_values import as_number, as_string, default_if_absent
from daytrail.functions.text import decimal_number
from daytrail.functions.times import iso_date
from daytrail.plans.landing import LandingJob
from daytrail.plans.screen.reports import DESKTOP, parse_reports
from daytrail.sources.feeds import SCREEN_REPORTS


class ScreenTimeLandingJob(LandingJob):
    """Partitions reports by usage date, so late-arriving reports land with the others for that date."""

    name = "screen_time_landing"
    feed = SCREEN_REPORTS
    kind_column = "device_type"
    by_arrival_day = False
    record_schema = f"""
        {SCREEN_REPORTS.schema}, device_type string, usage_date date,
        app_count bigint, total_seconds double, processed_at timestamp"""

    def route(self, requests: DataFrame) -> DataFrame:
        raw_date = F.col("report.usage_date")
        seconds = F.col("report.usage_seconds")
        apps = F.col("report.data")
        usage_date = default_if_absent(
            raw_date, F.to_date("received_at"), iso_date(as_string(raw_date))
        )
        phone_total = default_if_absent(
            seconds,
            0.0,
            F.coalesce(as_number(seconds), decimal_number(F.trim(as_string(seconds)))),
        )
        desktop_total = F.aggregate(
            apps,
            F.lit(0.0),
            lambda total, app: total
            + F.zeroifnull(as_number(app["total_usage_seconds"])),
        )
        is_desktop = F.col("device_type") == DESKTOP
        rejection_reason = (
            F.when(F.isnull("report"), "no_json_object")
            .when(F.isnull("device_type"), "bad_device_type")
            .when(usage_date.isNull(), "bad_usage_date")
        )
        return parse_reports(requests).select(
            *requests.columns,
            "device_type",
            usage_date.alias("usage_date"),
            F.when(is_desktop, F.zeroifnull(F.array_size(apps)))
            .otherwise(1)
            .cast("bigint")
            .alias("app_count"),
            F.when(is_desktop, F.zeroifnull(desktop_total))
            .otherwise(phone_total)
            .alias("total_seconds"),
            F.current_timestamp().alias("processed_at"),
            usage_date.alias("day"),
            rejection_reason.alias("reason"),
        )


SCREEN_TIME_LANDING_JOB = ScreenTimeLandingJob()


def screen_time_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all screen time reports and return one row per request with its folder and totals, or rejection status."""
    return SCREEN_TIME_LANDING_JOB.build(spark, data_dir).select(
        "request_id",
        "user_id",
        "status",
        "device_type",
        "usage_date",
        "folder",
        "app_count",
        "total_seconds",
    )
