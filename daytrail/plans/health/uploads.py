"""Parse CSV uploads. Columns and their spelling vary between exports, so each is parsed using its own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.functions.csv_text import (
    column_names,
    first_match_position,
    split_cells,
    split_lines,
    unwrap_form_data,
)
from daytrail.functions.text import DECIMAL_PATTERN, base64_text, null_if_empty
from daytrail.operators.columns import compute_once
from daytrail.sources.feeds import HEALTH_UPLOADS, Feeds

HEALTH = "health"
WORKOUT = "workout"

# Prefix patterns for an export's CSV header and form-data boundary lines.
HEADER_START = "Date,|Date/Time,|Type,"
BOUNDARY_START = "--Boundary"

# Time columns are renamed to include their time zone.
TIME_COLUMN_NAMES = {"date": "date_time_pst", "start": "start_pst", "end": "end_pst"}
HEALTH_TIME_COLUMN_NAMES = {**TIME_COLUMN_NAMES, "date_time": "date_time_pst"}

_UPLOAD_COLUMNS = ("request_id", "user_id", "received_at", "data_type")


def _normalise_header(header: Column) -> Column:
    """Normalise the header's column names, also stripping degree signs for health exports."""
    health_names = column_names(header, HEALTH_TIME_COLUMN_NAMES, ignored="º")
    return F.when(F.col("data_type") == HEALTH, health_names).otherwise(
        column_names(header, TIME_COLUMN_NAMES)
    )


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Decode and parse health and workout uploads, returning one row per upload.

    ``decodable`` indicates whether the body could be decoded as text. ``header`` holds the raw column names,
    ``names`` the normalised names, and ``lines`` the cells of each data line; all three are null if no
    header is found.
    """
    supported = uploads.filter(F.col("data_type").isin(HEALTH, WORKOUT))
    decoded = compute_once(
        supported, _UPLOAD_COLUMNS, all_lines=split_lines(base64_text(F.col("body")))
    )
    unwrapped = compute_once(
        decoded,
        _UPLOAD_COLUMNS,
        kept=unwrap_form_data(F.col("all_lines"), HEADER_START, BOUNDARY_START),
    )
    with_header_position = compute_once(
        unwrapped,
        ["*"],
        header_no=F.nullifzero(first_match_position(F.col("kept"), r"\S")),
    )
    header = split_cells(F.try_element_at("kept", "header_no"))
    return compute_once(
        with_header_position, ["*"], header=header, names=_normalise_header(header)
    ).select(
        *_UPLOAD_COLUMNS,
        F.isnotnull("kept").alias("decodable"),
        "header",
        "names",
        F.transform(
            F.slice("kept", F.col("header_no") + 1, F.size("kept")), split_cells
        ).alias("lines"),
    )


def distinct_column_names() -> Column:
    """Return the distinct non-empty column names of a parsed upload."""
    return F.array_distinct(F.array_remove("names", ""))


def find_column_indexes(target_names: Column) -> Column:
    """Return the zero-based index of each name's first occurrence in a parsed upload's header, or -1 if missing."""
    return F.transform(
        target_names, lambda name: (F.array_position("names", name) - 1).cast("int")
    )


def cell_at(cells: Column, index: Column) -> Column:
    """Return the cell at ``index``, or null if it is empty, the column is missing or the line is too short."""
    return null_if_empty(F.get(cells, index))


def count_invalid_numbers(lines: Column, indexes: Column) -> Column:
    """Count the non-empty cells at the given column indexes, across all lines, that are not decimal numbers."""

    def count_in_line(cells: Column) -> Column:
        return F.size(
            F.filter(
                indexes, lambda index: ~cell_at(cells, index).rlike(DECIMAL_PATTERN)
            )
        )

    return F.aggregate(
        lines, F.lit(0).cast("bigint"), lambda acc, cells: acc + count_in_line(cells)
    )


def unpivot_uploads(uploads: DataFrame) -> DataFrame:
    """Unpivot parseable uploads into one row per non-empty cell. For duplicate column names, the first is used."""
    column_indexes = F.map_from_arrays(
        distinct_column_names(), find_column_indexes(distinct_column_names())
    )
    return (
        compute_once(
            parse_uploads(uploads), [*_UPLOAD_COLUMNS, "lines"], columns=column_indexes
        )
        .select(
            *_UPLOAD_COLUMNS,
            "columns",
            F.posexplode_outer("lines").alias("line_index", "cells"),
        )
        .select("*", F.explode_outer("columns").alias("column_name", "place"))
        .withColumns(
            {
                "line_no": F.col("line_index") + 1,
                "value": cell_at(F.col("cells"), F.col("place")),
            }
        )
        .filter("value is not null")
        .select("request_id", "line_no", "column_name", "user_id", "data_type", "value")
    )


def upload_csv_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-empty upload cells in long format, including unknown columns, for data exploration."""
    return unpivot_uploads(Feeds(spark, data_dir).read_for_parsing(HEALTH_UPLOADS))
