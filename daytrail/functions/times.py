"""Strict parsers for source timestamp formats, plus calendar helpers.

Spark's built-in parsers accept far more formats than the sources use, so each parser first validates the string
against a regex. Unparseable input returns null. The session time zone is UTC (see ``daytrail.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

DAY_FOLDER_FORMAT = "yyyy_MM_dd"
ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HH_MM_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_HH_MM_SS_PATTERN = rf"{_HH_MM_PATTERN}:[0-5]\d"
_ISO_LOCAL_DATETIME_PATTERN = rf"{_DATE_PATTERN}T{_HH_MM_SS_PATTERN}(?:\.\d{{1,6}})?"
_ISO_ZONE_PATTERN = rf"(?:Z|[+-]{_HH_MM_PATTERN})?"
_PHONE_TIME_PATTERN = (
    r"[A-Z][a-z]{2} \d\d?, (?!0000)\d{4} at (?:0?[1-9]|1[0-2]):[0-5]\d [AP]M"
)


def _extract_full_match(text: Column, pattern: str, ignored_suffix: str = "") -> Column:
    """Return the string without its suffix if it fully matches ``pattern`` plus ``ignored_suffix``, else null."""
    return F.nullif(
        F.regexp_extract(text, rf"\A({pattern}){ignored_suffix}\z", 1), F.lit("")
    )


def iso_instant(text: Column) -> Column:
    """The instant of an ISO time such as ``2026-02-03T21:05:00.5-08:00``; no zone means UTC."""
    return _extract_full_match(
        text, _ISO_LOCAL_DATETIME_PATTERN + _ISO_ZONE_PATTERN
    ).try_cast("timestamp")


def iso_wall_clock(text: Column) -> Column:
    """Parse the wall-clock time of an ISO 8601 timestamp as UTC. Any offset is discarded, not applied."""
    return _extract_full_match(
        text, _ISO_LOCAL_DATETIME_PATTERN, _ISO_ZONE_PATTERN
    ).try_cast("timestamp")


def phone_wall_clock(text: Column) -> Column:
    """Parse a wall-clock time like ``Feb 3, 2026 at 9:05 PM`` as UTC, allowing a narrow no-break space before AM/PM."""
    normalized = F.regexp_replace(text, "\u202f(?=[AP]M)", " ")
    return F.try_to_timestamp(
        _extract_full_match(normalized, _PHONE_TIME_PATTERN),
        F.lit("MMM d, yyyy 'at' h:mm a"),
    )


def iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return _extract_full_match(text, _DATE_PATTERN).try_cast("date")


def local_second(text: Column) -> Column:
    """Parse a ``timestamp_ntz`` in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    return _extract_full_match(text, f"{_DATE_PATTERN} {_HH_MM_SS_PATTERN}").try_cast(
        "timestamp_ntz"
    )


def local_minute(text: Column) -> Column:
    """Parse a ``timestamp_ntz`` in strict ``yyyy-MM-dd HH:mm`` format."""
    return _extract_full_match(text, f"{_DATE_PATTERN} {_HH_MM_PATTERN}").try_cast(
        "timestamp_ntz"
    )


def day_folder(day: Column | str) -> Column:
    """Format a date as its bronze folder name."""
    return F.date_format(day, DAY_FOLDER_FORMAT)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(F.to_date(day), "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def time_bucket(timestamp: Column | str, bucket_seconds: Column | int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)
