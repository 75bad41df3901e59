"""Flatten GeoJSON batches from GPS trackers into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.days import ALL_DAYS, DayRange
from daytrail.functions.geo import is_valid_coordinate
from daytrail.functions.json_values import (
    as_number,
    as_string,
    as_string_array,
    default_if_absent,
    parse_json_object,
    variant_struct_type,
)
from daytrail.functions.times import iso_instant
from daytrail.operators.columns import compute_once
from daytrail.sources.feeds import LOCATION_BATCHES, Feeds

# Data types of the tracker fields other than timestamp, device ID and coordinates.
READING_TYPES = {
    "speed": "double",
    "motion": "string",
    "battery_state": "string",
    "battery_level": "double",
    "altitude": "double",
    "horizontal_accuracy": "double",
    "vertical_accuracy": "double",
    "speed_accuracy": "double",
    "course": "double",
    "course_accuracy": "double",
    "wifi": "string",
}

# The tracker's sentinel values for "unknown". Used as defaults for missing keys, but not for explicit nulls.
UNKNOWN_VALUES = {
    "speed": -1.0,
    "speed_accuracy": -1.0,
    "course": -1.0,
    "course_accuracy": -1.0,
    "wifi": "",
}

_REQUEST_COLUMNS = ("request_id", "user_id", "received_at")
_BATCH_SCHEMA = f"""
    struct<locations: array<struct<
        geometry: struct<coordinates: array<variant>>,
        properties: {variant_struct_type("timestamp", "device_id", *READING_TYPES)}>>>"""


def explode_batches(batches: DataFrame) -> DataFrame:
    """Explode batches into one row per element. An unparseable batch yields one row with a null ``position``.

    ``defect`` is ``bad_batch`` for an unparseable batch, ``bad_coordinates`` for an element with invalid
    coordinates, and null otherwise.
    """
    parsed = compute_once(
        batches,
        _REQUEST_COLUMNS,
        locations=parse_json_object(F.col("body"), _BATCH_SCHEMA)["locations"],
    )
    exploded = parsed.filter("locations is null or size(locations) > 0").select(
        *_REQUEST_COLUMNS, F.posexplode_outer("locations").alias("position", "feature")
    )
    coordinates = F.col("feature.geometry.coordinates")
    points = compute_once(
        exploded,
        [
            *_REQUEST_COLUMNS,
            "position",
            *(_parse_reading(name).alias(name) for name in READING_TYPES),
        ],
        device_id=as_string(F.col("feature.properties.device_id")),
        timestamp=iso_instant(as_string(F.col("feature.properties.timestamp"))),
        latitude=as_number(F.get(coordinates, 1)),
        longitude=as_number(F.get(coordinates, 0)),
    )
    defect = (
        F.when(F.isnull("position"), "bad_batch")
        .when(is_valid_coordinate(F.col("latitude"), F.col("longitude")), None)
        .otherwise("bad_coordinates")
    )
    return points.withColumns({"date": F.to_date("timestamp"), "defect": defect})


def _parse_reading(name: str) -> Column:
    value = F.col(f"feature.properties.{name}")
    parsed = as_number(value) if READING_TYPES[name] == "double" else as_string(value)
    if name == "motion":
        parsed = F.coalesce(F.array_join(as_string_array(value), ","), parsed)
    return (
        default_if_absent(value, UNKNOWN_VALUES[name], parsed)
        if name in UNKNOWN_VALUES
        else parsed
    )


def features(feeds: Feeds, days: DayRange = ALL_DAYS) -> DataFrame:
    """Return all points with valid coordinates that arrived on the given days, including duplicates."""
    points = explode_batches(feeds.read_for_parsing(LOCATION_BATCHES, days))
    return points.filter("defect is null").select(
        "request_id",
        "position",
        "user_id",
        "received_at",
        "device_id",
        "timestamp",
        "date",
        "latitude",
        "longitude",
        *READING_TYPES,
    )


def location_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GPS points as typed rows, before silver validation and deduplication, for inspecting tracker data."""
    return features(Feeds(spark, data_dir))
