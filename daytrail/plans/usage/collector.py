"""Load desktop usage logs end to end into the screen time table, as if each desktop had sent its missing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytrail.functions.json_values import row_as_json
from daytrail.operators.lookup import semi_join
from daytrail.plans.screen.landing import SCREEN_TIME_LANDING_JOB
from daytrail.plans.screen.silver import DESKTOP_SCREEN_JOB
from daytrail.plans.usage.backfill import backfill
from daytrail.session import cached
from daytrail.sources.feeds import USAGE_HOSTS, Feeds
from daytrail.sources.lake import Lake

_BODY_FIELDS = (
    "device_type",
    "device_id",
    "device_name",
    "usage_date",
    "updated_at",
    "data",
)


def reports_to_requests(reports_df: DataFrame, hosts_df: DataFrame) -> DataFrame:
    """Convert reports to push requests with deterministic IDs that are stable across restarts.

    Hosts sharing a user and device ID get timestamps one microsecond apart, so the lowest host ID takes precedence.
    """
    offset_micros = (
        F.row_number().over(
            Window.partitionBy("user_id", "device_id").orderBy("host_id")
        )
        - 1
    )
    return reports_df.join(
        hosts_df.select("host_id", offset_micros.alias("turn")), "host_id"
    ).select(
        F.xxhash64("host_id", "usage_date").alias("request_id"),
        "user_id",
        F.timestamp_micros(F.unix_micros("updated_at") + F.col("turn")).alias(
            "received_at"
        ),
        row_as_json(_BODY_FIELDS).alias("body"),
    )


def collect_desktop_usage(feeds: Feeds, lake: Lake) -> DataFrame:
    """Backfill, land and load the missing reports. Days are marked as processed only after all steps succeed."""

    def land_and_load(reports_df: DataFrame) -> None:
        with cached(
            reports_to_requests(reports_df, feeds.read(USAGE_HOSTS)), fill=False
        ) as requests_df:
            SCREEN_TIME_LANDING_JOB.land(requests_df, lake)
            usage_dates = {
                day for (day,) in reports_df.select("usage_date").distinct().collect()
            }
            landed_df = semi_join(
                SCREEN_TIME_LANDING_JOB.filed_under(lake, usage_dates),
                requests_df.select("request_id"),
            )
            DESKTOP_SCREEN_JOB.load(landed_df, feeds, lake)

    return backfill(feeds, lake, deliver=land_and_load)


def desktop_collector_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill desktop screen time for unreported days and return the stored table."""
    lake = Lake.scratch(spark, "desktop_collector_chain")
    collect_desktop_usage(Feeds(spark, data_dir), lake)
    return DESKTOP_SCREEN_JOB.read(lake)
