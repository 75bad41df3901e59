from __future__ import annotations

import math
from dataclasses import replace

import pytest

from daytrail.operators.validation import (
    SchemaError,
    TableSchema,
    in_range,
    not_null,
    one_of,
    reasons,
    summarize_rule_results,
)
from tests.builders import create_df, values

SCHEMA = TableSchema(
    columns={"name": "string", "level": "double"},
    rules=(*not_null("name"), one_of("name", "x", "y"), in_range("level", 0, 1)),
    unique=("name",),
)


@pytest.fixture
def rows(spark):
    records = [
        (1, 1, "x", 0.0),
        (2, 1, "x", 1.0),
        (3, 2, "x", None),
        (4, 1, None, 1.5),
        (5, 1, "z", math.nan),
    ]
    return create_df(
        spark,
        [*records, (6, 1, None, 0.5)],
        "id int, day int, name string, level double",
    )


def test_all_schema_errors_are_reported_together(spark):
    invalid_df = create_df(spark, [(1, 2)], "level int, extra int")
    with pytest.raises(
        SchemaError,
        match="name is missing; level is int, not double; extra is not declared",
    ):
        replace(SCHEMA, strict=True).conform(invalid_df)


def test_non_strict_schema_with_coerce_keeps_extra_columns_and_casts_types(spark):
    input_df = create_df(spark, [(2, 1, "x")], "`odd.name` int, level int, name string")
    conformed_df = replace(SCHEMA, coerce=True).conform(input_df)
    assert conformed_df.dtypes == [
        ("name", "string"),
        ("level", "double"),
        ("odd.name", "int"),
    ]


def test_row_has_one_reason_per_failed_rule(rows):
    reasons_by_id = dict(values(rows.select("id", reasons(SCHEMA.rules))))
    assert [reasons_by_id[n] for n in (3, 4, 5)] == [
        [],
        ["null_name", "level_range"],
        ["unknown_name", "level_range"],
    ]


def test_failure_cases_list_all_rule_violations_and_duplicates_within_group(rows):
    assert values(SCHEMA.failure_cases(rows, ["id"], within=["day"])) == [
        (1, "name", "unique", "x"),
        (2, "name", "unique", "x"),
        (4, "level", "range", "1.5"),
        (4, "name", "not_null", None),
        (5, "level", "range", "NaN"),
        (5, "name", "one_of", "z"),
        (6, "name", "not_null", None),
    ]


def test_summary_has_one_row_per_rule_even_for_empty_input(spark, rows):
    summary_df = summarize_rule_results(rows, SCHEMA.rules)
    assert values(summary_df, "rule", "failed_rows") == [
        ("not_null", 2),
        ("one_of", 1),
        ("range", 2),
    ]
    assert (
        values(
            summarize_rule_results(SCHEMA.empty(spark), SCHEMA.rules),
            "checked_rows",
            "passed",
        )
        == [(0, True)] * 3
    )
