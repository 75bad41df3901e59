"""Typed access to JSON payloads through Spark's variant type.

``from_json`` cannot distinguish a missing key from a null, and coerces ``12`` to ``"12"``. Variants preserve both
distinctions: a variant field is SQL null only if its key is missing, and the ``as_*`` functions return null
on a JSON type mismatch.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from daytrail.functions.times import ISO_MICROS_FORMAT

UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}

# Spark's faster try_parse_json rejects strings with more characters than this. The from_json limit is configurable.
_FAST_PARSER_MAX_LENGTH = 20_000_000
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_STRING_OPTIONS,
}
_MICROS_TIMESTAMP_OPTIONS = {
    "timestampFormat": ISO_MICROS_FORMAT,
    "timestampNTZFormat": ISO_MICROS_FORMAT.rstrip("X"),
}


def variant_struct_type(*field_names: str) -> str:
    """Build the DDL string for a struct with one variant field per name."""
    return "struct<" + ", ".join(f"`{name}`: variant" for name in field_names) + ">"


def parse_json_object(
    text: Column, struct_type: str = "struct<any: variant>"
) -> Column:
    """Parse a string as ``struct_type``, or return null unless it is exactly one well-formed JSON object.

    A nested value that does not match the schema becomes null without affecting sibling fields.
    """
    return _parse_single_value(text, struct_type)


def is_valid_json(text: Column) -> Column:
    """Check whether a string is exactly one well-formed JSON value."""
    return _parse_single_value(text, "variant").isNotNull()


def _parse_single_value(text: Column, value_type: str) -> Column:
    """Parse a single JSON value, returning null if there is trailing content.

    Spark's parser stops after the first value and ignores the rest. The string is therefore parsed as
    ``[text, sentinel]``: the sentinel, a hash of the string, is the second element only if nothing follows the value.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    is_oversized = F.octet_length(text) > _FAST_PARSER_MAX_LENGTH
    pair = F.when(
        is_oversized, F.from_json(wrapped, "variant", _STRICT_OPTIONS)
    ).otherwise(F.try_parse_json(wrapped))
    validated = F.filter(
        F.array(pair),
        lambda parsed: F.try_variant_get(parsed, "$[1]", "string") == sentinel,
    )
    return F.try_variant_get(F.get(validated, 0), "$[0]", value_type)


def row_as_json(columns: Iterable[Column | str]) -> Column:
    """Serialize columns of any type to a JSON object, preserving microsecond timestamp precision."""
    return F.to_json(F.struct(*columns), _MICROS_TIMESTAMP_OPTIONS)


def as_string(value: Column) -> Column:
    """Extract a JSON string. Other JSON types return null because they cannot be cast to binary."""
    return value.try_cast("binary").cast("string")


def as_number(value: Column) -> Column:
    """Extract a JSON number as a double. Other JSON types return null because their serialized form is not numeric."""
    return F.to_json(value).try_cast("double")


def as_integer(value: Column) -> Column:
    """Extract a JSON number as a bigint, truncating toward zero."""
    return as_number(value).try_cast("bigint")


def as_string_array(value: Column) -> Column:
    """Extract a JSON array as strings, with null for each non-string element."""
    return value.try_cast("array<binary>").cast("array<string>")


def array_length(value: Column) -> Column:
    """Return the length of a JSON array."""
    return F.array_size(value.try_cast("array<binary>"))


def default_if_absent(
    value: Column, default: Column | str | float, otherwise: Column
) -> Column:
    """Return ``default`` if the key is missing, else ``otherwise``. An explicit JSON null counts as present."""
    return F.when(value.isNull(), default).otherwise(otherwise)
