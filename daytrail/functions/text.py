"""Hash keys, number parsing and other string expression helpers."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A[+-]?\d+(?:\.\d+)?\z"
INTEGER_PATTERN = r"\A[+-]?\d+\z"


def hash_key(*columns: Column | str) -> Column:
    """Build a surrogate key: the MD5 hex digest of the columns joined with ``_``, or null if any column is null."""
    delimited = [part for column in columns for part in (F.lit("_"), column)]
    return F.md5(F.concat(*delimited[1:]))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def decimal_number(text: Column) -> Column:
    """Parse digits with an optional sign and fractional part as a double; return null for any other string."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a bigint; return null for any other string."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def decode_base64(encoded: Column) -> Column:
    """Decode padded standard base64; return null for invalid input."""
    is_valid = (F.octet_length(encoded) % 4 == 0) & encoded.rlike(
        r"\A[A-Za-z0-9+/]*+={0,2}\z"
    )
    return F.unbase64(F.when(is_valid, encoded))


def base64_text(encoded: Column) -> Column:
    """Decode padded standard base64 to a string; return null for invalid base64 or invalid UTF-8."""
    return F.try_validate_utf8(decode_base64(encoded).cast("string"))


def encode_base64(content: Column) -> Column:
    """Encode a string or binary column as standard base64, removing the line breaks that Spark inserts."""
    return F.replace(F.base64(content), F.lit("\r\n"))


def column_named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant string array, passed to Spark as a single JSON literal."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")
