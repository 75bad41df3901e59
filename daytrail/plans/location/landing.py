"""Ingest pushed GPS batches into bronze, partitioned by arrival date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.functions.json_values import (
    default_if_absent,
    array_length,
    parse_json_object,
    variant_struct_type,
)
from daytrail.operators.columns import compute_once
from daytrail.plans.landing import LandingJob
from daytrail.sources.feeds import LOCATION_BATCHES


class LocationLandingJob(LandingJob):
    """Accepts a JSON object whose ``locations`` is an array or absent. Individual points are not validated."""

    name = "location_landing"
    feed = LOCATION_BATCHES
    record_schema = f"{LOCATION_BATCHES.schema}, locations_count bigint"

    def route(self, requests: DataFrame) -> DataFrame:
        locations = F.col("batch.locations")
        count = default_if_absent(locations, 0, array_length(locations)).cast("bigint")
        reason = F.when(F.isnull("batch"), "no_json_object").when(
            F.isnull("locations_count"), "locations_no_list"
        )
        return (
            compute_once(
                requests,
                ["*"],
                batch=parse_json_object(
                    F.col("body"), variant_struct_type("locations")
                ),
            )
            .withColumn("locations_count", count)
            .withColumns({"reason": reason, "day": F.to_date("received_at")})
            .drop("batch")
        )


LOCATION_LANDING_JOB = LocationLandingJob()


def location_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all GPS batches and return each request's status and, if stored, its folder and point count."""
    receipts = LOCATION_LANDING_JOB.build(spark, data_dir)
    return receipts.select(
        "request_id", "user_id", "status", "folder", "locations_count"
    )
