"""Run reference queries in DuckDB and compare their results with Spark's."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring order. Floats use a tolerance because summation order can vary."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    sorted_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    columns = [field.name for field in sorted_fields]
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns), strict=False
    ):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row, strict=True)
            if not _values_equal(a, b)
        }
        assert (
            not mismatches
        ), f"(actual, expected) {mismatches} in the row {actual_row}"
    assert actual.num_rows == expected.num_rows


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple[Any, ...]]:
    rows = zip(
        *(
            [_normalize_value(value) for value in table[name].to_pylist()]
            for name in columns
        ),
        strict=True,
    )
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: Any) -> tuple[str, float]:
    return (
        ("", value)
        if isinstance(value, float) and not math.isnan(value)
        else (repr(value), 0.0)
    )


def _normalize_value(value: Any) -> Any:
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _values_equal(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b
