"""The malformed JSON, base64 and CSV inputs in this file are synthetic test data."""

from __future__ import annotations

from pyspark.sql import functions as F

from daytrail.functions import csv_text, json_values, text
from tests.builders import evaluate, wrap_form_data


def parse_body(body):
    return json_values.parse_json_object(body, json_values.variant_struct_type("a"))


def extract_field(body):
    return parse_body(body)["a"]


def test_hash_key_joins_parts_with_underscores(spark):
    cases = {"2024-05-20T12:00:00Z": "66e54dad71cafbf495827f0e83106529", None: None}
    assert (
        evaluate(
            spark,
            lambda timestamp: text.hash_key(timestamp, F.lit("test_song_id")),
            cases,
        )
        == cases
    )


def test_decimal_number_rejects_whitespace_and_exponents(spark):
    cases = {"12": 12.0, "-0.5": -0.5, "+3.25": 3.25} | dict.fromkeys(
        ["1e3", " 1", "1,5", "NaN", "", "1\n", "1d"]
    )
    assert evaluate(spark, text.decimal_number, cases) == cases


def test_base64_decoding_requires_padding_and_valid_utf8(spark):
    cases = {"aGk=": "hi", "": "", "wro=": "º"} | dict.fromkeys(
        ["aGk", "a===", "aG k=", "aGk=aGk=", "//4=", None]
    )
    assert evaluate(spark, text.base64_text, cases) == cases


def test_base64_round_trips_long_text(spark):
    cases = {"º,x\r\n" * 100_000: True}
    assert (
        evaluate(
            spark, lambda col: text.base64_text(text.encode_base64(col)) == col, cases
        )
        == cases
    )


def test_json_parsing_requires_single_well_formed_object(spark):
    invalid = [
        None,
        "",
        "[]",
        "null",
        "7",
        '"x"',
        '{"a":',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '[{"a":1}]',
    ]
    trailing_content = [
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1}]',
        '{"a":1},{}',
        '{"a":1}{}',
        '{"a":1},5]',
    ]
    cases = {"{}": True, ' {"a": 1}\n': True} | dict.fromkeys(
        invalid + trailing_content, False
    )
    assert evaluate(spark, lambda body: parse_body(body).isNotNull(), cases) == cases


def test_json_type_mismatch_returns_null(spark):
    bodies = [
        '{"a":1.5}',
        '{"a":-2e2}',
        '{"a":"7"}',
        '{"a":true}',
        '{"a":[1]}',
        '{"a":{}}',
        '{"a":null}',
        '{"A":1}',
    ]
    null_cases = dict.fromkeys([*bodies, '{"a":"NaN"}'])
    number_cases = null_cases | {'{"a":1.5}': 1.5, '{"a":-2e2}': -200.0}
    assert (
        evaluate(
            spark, lambda body: json_values.as_number(extract_field(body)), number_cases
        )
        == number_cases
    )
    string_cases = null_cases | {'{"a":"7"}': "7", '{"a":"NaN"}': "NaN"}
    assert (
        evaluate(
            spark, lambda body: json_values.as_string(extract_field(body)), string_cases
        )
        == string_cases
    )


def test_missing_key_differs_from_null_and_duplicate_key_uses_last_value(spark):
    def get_number_or_default(body):
        return json_values.default_if_absent(
            extract_field(body), -1.0, json_values.as_number(extract_field(body))
        )

    cases = {
        "{}": -1.0,
        '{"a":null}': None,
        '{"a":1,"a":2}': 2.0,
        '{"a":1,"a":"x"}': None,
    }
    assert evaluate(spark, get_number_or_default, cases) == cases


def test_commas_are_preserved_only_in_fully_quoted_cells(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"1,5","say ""hi""",""': ["1,5", 'say "hi"', ""],
        'name="x", "y"': ['name="x"', ' "y"'],
        '"open,end': ['"open', "end"],
        "": [""],
    }
    assert evaluate(spark, csv_text.split_cells, cases) == cases


def test_unwrap_form_data_keeps_lines_from_header_to_last_boundary(spark):
    def unwrap(upload):
        return csv_text.unwrap_form_data(
            csv_text.split_lines(upload), "Date,", "--Boundary"
        )

    cases = {
        wrap_form_data("Date,A", "x,1"): ["Date,A", "x,1", ""],
        wrap_form_data("Date,A", "x,1", closed=False): [],
        "Other,A\nx,1\ry": ["Other,A", "x,1\ry"],
    }
    assert evaluate(spark, unwrap, cases) == cases


def test_header_cells_become_snake_case_names(spark):
    def parse_header(line):
        return csv_text.column_names(
            csv_text.split_cells(line), {"date_time": "moment"}, ignored="º"
        )

    cases = {
        "Date/Time, Heart Rate [Avg] (bpm) ,Temp - Wrist (ºF)": [
            "moment",
            "heart_rate_avg_bpm",
            "temp_wrist_f",
        ],
        "(),,a__b,Oxygen (%)": ["", "", "a_b", "oxygen_%"],
    }
    assert evaluate(spark, parse_header, cases) == cases


def test_json_parsing_is_strict_for_very_long_strings(spark):
    def parse_padded_body(suffix):
        body = F.concat(
            F.lit('{"padding": "'), F.repeat(F.lit("x"), 21_000_000), suffix
        )
        return json_values.as_number(parse_body(body)["a"])

    cases = {
        '", "a": 1, "a": 2}': 2.0,
        '", "a": 2} 3': None,
        "\", 'a': 2}": None,
        '", "a": 2, "b": NaN}': None,
    }
    assert evaluate(spark, parse_padded_body, cases) == cases
