"""Expressions for parsing CSV files embedded in a string column, each with its own header."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from daytrail.functions.text import string_array_literal

_QUOTED_CELL = r'"(?:[^"]++|"")*+"'


def split_lines(text: Column) -> Column:
    """Split a string on LF or CRLF line breaks."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells. Quoted cells may contain commas and are unquoted; other quotes are preserved."""
    raw_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_CELL}|[^,]*),"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_cells, _unquote_cell)).otherwise(
        F.split(line, ",")
    )


def _unquote_cell(cell: Column) -> Column:
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.rlike(rf"\A{_QUOTED_CELL}\z"), unquoted).otherwise(cell)


def first_match_position(lines: Column, pattern: str) -> Column:
    """Return the 1-based index of the first line matching ``pattern``, or 0 if none match."""
    return F.array_position(
        F.transform(lines, lambda line: line.rlike(pattern)), True
    ).cast("int")


def unwrap_form_data(
    lines: Column, header_pattern: str, boundary_pattern: str
) -> Column:
    """Extract the file's lines from a multipart form-data body.

    The result starts at the first line beginning with ``header_pattern`` (or the first line) and stops before the
    last boundary line (or at the end). A body truncated before its closing boundary therefore yields no lines.
    """
    start = F.greatest(
        first_match_position(lines, rf"\A(?:{header_pattern})"), F.lit(1)
    )
    end = F.size(lines) - first_match_position(
        F.reverse(lines), rf"\A(?:{boundary_pattern})"
    )
    return F.slice(lines, start, F.greatest(end - start + 1, F.lit(0)))


def column_names(
    header: Column, renames: Mapping[str, str], ignored: str = ""
) -> Column:
    """A header's cells as column names: ``Heart Rate [Avg] (bpm)`` gives ``heart_rate_avg_bpm``.

    The ``ignored`` text is dropped first, and ``new_names`` replace some of the results. Cells hold no line
    breaks, so the whole header is converted at once, with one cell per line.
    """
    lowercased = F.lower(F.replace(F.array_join(header, "\n"), F.lit(ignored)))
    normalized = F.regexp_replace(
        F.regexp_replace(lowercased, r"[ ()/\-\[\]_]+", "_"), r"(?md)^_|_$", ""
    )
    rename_map = F.map_from_arrays(
        string_array_literal(renames), string_array_literal(renames.values())
    )
    return F.transform(
        F.split(normalized, "\n"),
        lambda name: F.coalesce(F.try_element_at(rename_map, name), name),
    )
