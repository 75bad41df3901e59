"""End-to-end tests that build and maintain a data lake using only the CLI."""

from __future__ import annotations

import json
from functools import partial

import pytest
from pyspark.sql import functions as F

from daytrail.cli import MAX_DISPLAY_ROWS, main
from daytrail.expected import build_expected_sql
from daytrail.plans.location.cache import MISSES_KEY
from daytrail.plans.location.resolvers import label_with_coordinates
from daytrail.plans.location.silver import ADDRESS_SOURCE_COLUMN, POINTS_JOB
from daytrail.plans.operations.gold import GOLD_TABLES
from daytrail.sources.feeds import GEOCODE_CACHE
from daytrail.sources.lake import Lake
from tests.comparison import assert_same_rows, run_sql

ALL_ARRIVALS = ("--first", "2026-01-01", "--last", "2026-03-01")
EARLY_ARRIVALS = ("--first", "2026-01-01", "--last", "2026-02-22")
LATE_ARRIVALS = ("--first", "2026-02-23", "--last", "2026-03-01")
RESULTS_WITHOUT_SQL = (
    "gps_accuracy_quantiles",
    "health_metric_quantiles",
    "visited_areas",
)


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return tmp_path_factory.mktemp("deployment")


@pytest.fixture(scope="module")
def run(spark, small_data_dir, home):
    """Return a CLI runner for an environment with current silver tables and gold tables several days behind."""
    config_path = home / "config.json"
    paths = {
        "feeds": {"staging": small_data_dir},
        "lake": {"staging": str(home / "lake")},
    }
    config_path.write_text(json.dumps({"paths": {"platform": paths}}))

    def run_command(*args):
        return main(
            [
                "--config",
                str(config_path),
                "--environment",
                "staging",
                "--as-of",
                "2026-03-02",
                *args,
            ]
        )

    for args in (
        ("refresh", *EARLY_ARRIVALS),
        ("gold", *EARLY_ARRIVALS),
        ("refresh", *LATE_ARRIVALS),
    ):
        assert run_command(*args) == 0
    return run_command


def test_gold_tables_built_from_stored_silver_match_reference_sql(
    spark, small_data_dir, home, run
):
    assert run("gold", *LATE_ARRIVALS) == 0
    lake = Lake(spark, str(home / "lake"))
    run_reference_sql = partial(run_sql, data_dir=small_data_dir)
    for table in GOLD_TABLES:
        if table.name in RESULTS_WITHOUT_SQL:
            assert lake.table(table.key).read().count() > 0
        else:
            assert_same_rows(
                lake.table(table.key).read(),
                run_reference_sql(build_expected_sql(table.name)),
            )


def test_sql_command_joins_tables_and_feeds(run, capsys):
    query = "select count(*) > 0 as any_plays from silver_music_plays join play_fetches using (user_id)"
    assert run("sql", query) == 0
    assert "true" in capsys.readouterr().out


def test_sql_command_writes_full_result_to_output(spark, run, tmp_path):
    assert (
        run(
            "sql",
            "select * from silver_music_plays",
            "--output",
            str(tmp_path / "plays"),
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "plays")).count()
        == spark.table("silver_music_plays").count()
        > MAX_DISPLAY_ROWS
    )


def test_geocoding_cache_misses_backfills_all_addresses(spark, home, run, tmp_path):
    lake = Lake(spark, str(home / "lake"))
    geocoded_path = str(tmp_path / "answers.parquet")
    schema = (
        GEOCODE_CACHE.fields("geocoding_data")
        .add("latitude", "double")
        .add("longitude", "double")
    )
    assert run("addresses", *ALL_ARRIVALS) == 0
    label_with_coordinates(lake.table(MISSES_KEY).read()).to(schema).write.parquet(
        geocoded_path
    )
    assert (
        lake.table(POINTS_JOB.table_key)
        .read()
        .filter(F.isnull(ADDRESS_SOURCE_COLUMN))
        .count()
        > 0
    )
    assert run("addresses", "--answers", geocoded_path) == 0
    assert (
        lake.table(POINTS_JOB.table_key)
        .read()
        .filter(F.isnull(ADDRESS_SOURCE_COLUMN))
        .count()
        == 0
    )


@pytest.mark.parametrize(
    ("arguments", "exit_code", "printed"),
    [
        (["land", *ALL_ARRIVALS], 0, "health_landing"),
        (["bronze", "--last", "2026-01-01"], 0, ""),
        (["check", "--last", "2026-01-01"], 0, "null_ids"),
        (["backfill", "--load"], 0, "empty"),
        (["rejections", *ALL_ARRIVALS], 0, "bad_coordinates"),
        (
            ["refresh", "--source", "collected", "--jobs", "code_event_silver"],
            0,
            "code_events_bronze",
        ),
        (["files", "no/such/folder"], 0, "workout_silver: 0 rows written"),
        (["addresses", *ALL_ARRIVALS], 0, "hit_rate"),
        (["stream", "play_log", "last_position"], 0, ""),
        (["maintain"], 0, "quarantine/plays_silver"),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_command_exit_code_and_output(run, capsys, arguments, exit_code, printed):
    assert run(*arguments) == exit_code
    assert printed in capsys.readouterr().out
