"""Tests for request file ingestion. The corrupt files in this module are synthetic."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import functions as F

from daytrail.days import DayRange
from daytrail.plans.health.silver import READINGS_JOB
from daytrail.plans.location.silver import POINTS_JOB
from daytrail.plans.request_files import load_request_files, read_file_quarantine
from daytrail.plans.screen.silver import PHONE_SCREEN_JOB
from daytrail.sources.feeds import LOCATION_BATCHES
from daytrail.sources.request_files import RequestFileSource
from tests.builders import (
    get_executed_plan,
    point,
    make_request,
    values,
    wrap_form_data,
)

EXPORT = wrap_form_data("Date,Step Count (steps)", "2026-02-16 08:00:00,2").encode()


def put(root, files):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)


def test_date_partitions_are_found_at_any_depth_and_user_id_is_not_parsed_as_data_type(
    spark, tmp_path
):
    paths = [
        "user_id=7/health/2026_02_17/a.csv",
        "health/user_id=8/2026_02_17/a b.csv",
        "eu/[old]/v2/workout/2026_02_17/user_id=9/late/a.csv",
        "health/2026_02_18/a.csv",
    ]
    root = tmp_path / "2020_01_01" / "user_id=1" / "uploads"
    put(root, dict.fromkeys(paths, EXPORT))
    files_df = RequestFileSource(spark, str(root)).csv(DayRange.only(date(2026, 2, 17)))
    assert values(files_df, "user_id", "data_type") == [
        (7, "health"),
        (8, "health"),
        (9, "workout"),
    ]
    assert values(files_df.select(F.to_date("received_at"), "reason").distinct()) == [
        (date(2026, 2, 17), None)
    ]


def test_round_trip_preserves_body_and_path_metadata(spark, feeds_of, tmp_path):
    requests = [
        make_request(-(2**63), '{"a": "é"}\r\n', "2026-02-16 23:59:59.999999", 5),
        make_request(2, "{}", "2026-02-17"),
    ]
    df = feeds_of(location_batches=requests).read(LOCATION_BATCHES)
    source = RequestFileSource(spark, str(tmp_path))
    assert [
        source.write(df, F.lit("gps"), F.col("body"), ".json") for _ in range(2)
    ] == [2, 2]
    assert values(source.json(), *df.columns) == values(df)


def test_unreadable_files_are_quarantined_and_valid_files_are_loaded(
    feeds_of, lake, tmp_path
):
    valid_body = json.dumps({"locations": [point(speed=3)]}).encode()
    files = {
        "location/2026_02_17/good.json": valid_body,
        "location/2026_02_17/cut.json": valid_body[:20],
        "location/2026_02_17/empty.json": b"",
        "location/2026_02_17/rotten.json": valid_body,
        "location/2026_02_17/.rotten.json.crc": b"crc\0\0\0\2\0" + bytes(4),
        "health/health/2026_02_17/good.csv": EXPORT,
        "health/health/2026_02_17/latin.csv": b"caf\xe9",
    }
    put(tmp_path / "files", files)
    for _ in range(2):
        load_request_files(str(tmp_path / "files"), feeds_of(), lake)

    assert [
        job.read(lake).count() for job in (POINTS_JOB, READINGS_JOB, PHONE_SCREEN_JOB)
    ] == [1, 1, 0]
    assert values(
        read_file_quarantine(lake).select(
            F.substring_index("path", "/", -1), "length", "reason"
        )
    ) == [
        ("cut.json", 20, "no_json_object"),
        ("empty.json", 0, "empty_or_unopenable"),
        ("latin.csv", 4, "no_utf8"),
        ("rotten.json", 0, "empty_or_unopenable"),
    ]


def test_files_are_listed_and_read_on_executors_without_file_list_in_plan(
    spark, tmp_path
):
    bodies = {
        n: json.dumps({"filler": "x" * (3_000_000 if n < 12 else n)})
        for n in range(300)
    }
    put(
        tmp_path,
        {
            f"gps/2026_02_1{n % 3}/request_id={n}.json": body.encode()
            for n, body in bodies.items()
        },
    )
    files_df = (
        RequestFileSource(spark, str(tmp_path))
        .json()
        .select("request_id", F.length("body"))
    )
    assert files_df.inputFiles() == [] and "LocalTableScan" not in get_executed_plan(
        files_df
    )
    assert values(files_df) == [(n, len(body)) for n, body in bodies.items()]


def test_file_paths_and_filtering_match_spark_binary_file_reader(spark, tmp_path):
    paths = [
        "a b%20#?[1]{2}^`|+&@;'.json",
        "_kept=1/a.json",
        "_temporary/a.json",
        ".a.json",
        "_a.json",
        "a.txt",
    ]
    partition_dir = tmp_path / "my files" / "2026_02_30" / "2026_02_17"
    put(partition_dir, dict.fromkeys(paths, b"{}"))
    spark.range(1, numPartitions=1).select(F.repeat(F.lit("x"), 2000)).write.json(
        str(partition_dir / "with_checksums")
    )
    expected_df = spark.read.load(
        str(partition_dir),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.json",
    )
    files_df = RequestFileSource(spark, str(tmp_path / "my files")).json()
    assert values(files_df, "path", "length") == values(
        expected_df, "_metadata.file_path", "length"
    )
    assert files_df.count() == 3

    missing_root_df = RequestFileSource(spark, str(tmp_path / "missing")).json()
    assert (missing_root_df.count(), missing_root_df.dtypes) == (0, files_df.dtypes)
