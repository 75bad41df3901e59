"""Decode pushed health and workout exports and land them in bronze, partitioned by data type and arrival date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.functions.csv_text import split_cells, split_lines
from daytrail.functions.text import base64_text, encode_base64
from daytrail.operators.columns import compute_once
from daytrail.plans.landing import LandingJob
from daytrail.sources.feeds import HEALTH_UPLOADS

# Number of form-data wrapper lines before the CSV header.
WRAPPER_LINES = 4


class HealthLandingJob(LandingJob):
    """Stores each export's text unchanged. Row and column counts are estimates that assume the standard wrapper."""

    name = "health_landing"
    feed = HEALTH_UPLOADS
    kind_column = "data_type"
    record_schema = """
        request_id bigint, user_id bigint, received_at timestamp, data_type string,
        column_count bigint, row_count bigint, text string"""

    def route(self, requests: DataFrame) -> DataFrame:
        decoded = compute_once(requests, ["*"], text=base64_text(F.col("body")))
        header = F.get("lines", WRAPPER_LINES)
        line_count = F.size("lines") - (F.element_at("lines", -1) == "").cast("int")
        rejection_reason = (
            F.when(F.isnull("data_type"), "no_data_type")
            .when(F.isnull("body"), "no_body")
            .when(F.isnull("text"), "no_base64_of_utf8")
        )
        return compute_once(decoded, ["*"], lines=split_lines(F.col("text"))).select(
            "request_id",
            "user_id",
            "received_at",
            "data_type",
            F.when(header != "", F.size(split_cells(header)))
            .otherwise(0)
            .cast("bigint")
            .alias("column_count"),
            F.greatest(line_count - WRAPPER_LINES - 1, F.lit(0))
            .cast("bigint")
            .alias("row_count"),
            "text",
            F.when(rejection_reason.isNotNull(), F.col("body")).alias("body"),
            F.to_date("received_at").alias("day"),
            rejection_reason.alias("reason"),
        )

    def _restore_body(self, records: DataFrame) -> DataFrame:
        return records.withColumn("body", encode_base64(F.col("text")))


HEALTH_LANDING_JOB = HealthLandingJob()


def health_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all health and workout exports and return each request's status, folder, and column and row counts."""
    receipts = HEALTH_LANDING_JOB.build(spark, data_dir)
    return receipts.select(
        "request_id", "user_id", "status", "folder", "column_count", "row_count"
    )
