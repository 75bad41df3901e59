"""Parse screen time report payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytrail.functions.json_values import (
    as_string,
    default_if_absent,
    parse_json_object,
)
from daytrail.functions.times import iso_wall_clock, phone_wall_clock
from daytrail.operators.columns import compute_once

PHONE = "iphone"
DESKTOP = "mac"

_REPORT_SCHEMA = """
    struct<
        device_type: variant, device_id: variant, device_name: variant,
        usage_date: variant, updated_at: variant, usage_seconds: variant,
        data: array<struct<bundle_id: variant, total_usage_seconds: variant>>>"""


def parse_reports(requests: DataFrame) -> DataFrame:
    """Parse the body into a ``report`` struct of variants (null unless it is a JSON object) and add ``device_type``.

    The device type is lowercased and defaults to ``PHONE``, since phones may omit it.
    """
    parsed_df = compute_once(
        requests, ["*"], report=parse_json_object(F.col("body"), _REPORT_SCHEMA)
    )
    raw_type = F.col("report.device_type")
    return parsed_df.withColumn(
        "device_type", default_if_absent(raw_type, PHONE, F.lower(as_string(raw_type)))
    )


def parse_report_time(text: Column) -> Column:
    """Parse an ISO or phone-format timestamp. Time zones are ignored, as reports are only compared within a device."""
    return F.coalesce(iso_wall_clock(text), phone_wall_clock(text))
