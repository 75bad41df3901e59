from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from daytrail.expected import compose_sql
from daytrail.plans.location.silver import POINTS_JOB
from daytrail.plans.music.plays import PLAYS_JOB
from daytrail.plans.overview import monitoring
from daytrail.plans.overview.data_catalog import data_catalog
from daytrail.plans.screen.silver import PHONE_SCREEN_JOB
from daytrail.sources.feeds import ALL_FEEDS
from tests.builders import (
    batch,
    make_phone_report,
    play,
    make_play_fetch,
    point,
    make_request,
    values,
)
from tests.comparison import assert_same_rows, run_sql


def test_catalog_describes_every_column_and_registers_feeds_as_views(spark, data_dir):
    tables = {
        feed.name: pq.read_table(Path(data_dir) / f"{feed.name}.parquet")
        for feed in ALL_FEEDS
    }
    expected = [
        (
            name,
            position,
            column,
            table.num_columns,
            table.num_rows,
            table[column].null_count,
        )
        for name, table in tables.items()
        for position, column in enumerate(table.column_names, start=1)
    ]
    columns = (
        "table_name",
        "position",
        "column_name",
        "column_count",
        "row_count",
        "null_count",
    )
    assert values(data_catalog(spark, data_dir), *columns) == sorted(expected)

    catalog_count_df = spark.sql(
        "select distinct row_count from data_catalog where table_name = 'usage_hosts'"
    )
    assert values(catalog_count_df) == values(
        spark.sql("select count(*) from usage_hosts")
    )


def test_freshness_counts_gaps_at_window_boundaries_and_excludes_today(feeds_of):
    arrivals = {
        1: ["2026-01-31", "2026-02-10", "2026-03-01 23:59"],
        2: ["2026-01-30", "2026-03-02"],
        3: ["2026-03-02"],
    }
    batches = [
        batch(0, received=time, user_id=user_id)
        for user_id, times in arrivals.items()
        for time in times
    ]
    freshness_df = monitoring.compute_freshness(feeds_of(location_batches=batches))
    assert values(freshness_df.drop("source", "last_arrival")) == [
        (1, 1, 27, 18),
        (2, 31, 30, 30),
    ]


def test_arrival_delay_distribution_covers_all_records_per_table(feeds_of):
    points = [
        point(f"2026-02-0{day}T1{hour}:00:00Z") for hour, day in enumerate((1, 3, 3, 4))
    ]
    fetch = make_play_fetch(
        1, "2026-02-03", play("2026-02-04T10:00:00Z"), play("pending")
    )
    feeds = feeds_of(location_batches=[batch(1, *points)], play_fetches=[fetch])
    assert values(
        monitoring.compute_arrival_delays([POINTS_JOB, PLAYS_JOB], feeds)
    ) == [
        ("location_silver", 0, 1, 0.25),
        ("location_silver", 1, 2, 0.75),
        ("location_silver", 3, 1, 1.0),
        ("plays_silver", -1, 1, 1.0),
    ]


def test_arrival_delays_ignore_redeliveries_but_count_revisions_as_late(feeds_of):
    batches = [
        batch(n, point("2026-02-03T10:00:00Z"), received=f"2026-02-0{n}")
        for n in (3, 5, 9)
    ]
    update_times = {
        16: "2026-02-16T09:00:00",
        17: "2026-02-16T23:00:00",
        20: "2026-02-16T23:00:00",
    }
    reports = [
        make_request(day, make_phone_report(day, time), f"2026-02-{day}")
        for day, time in update_times.items()
    ]
    delays_df = monitoring.compute_arrival_delays(
        [POINTS_JOB, PHONE_SCREEN_JOB],
        feeds_of(location_batches=batches, screen_reports=reports),
    )
    assert values(delays_df) == [
        ("location_silver", 0, 1, 1.0),
        ("phone_screen_silver", 1, 1, 1.0),
    ]


def test_arrival_delays_count_each_stored_point_once(spark, data_dir):
    delays_df = monitoring.arrival_delays(spark, data_dir).filter(
        "table_name = 'location_silver'"
    )
    expected = run_sql(
        compose_sql(
            "SELECT count(*) AS records FROM location_silver", ["location_silver"]
        ),
        data_dir,
    )
    assert_same_rows(delays_df.selectExpr("sum(records) as records"), expected)


def test_rejected_record_counts_once_per_reason(feeds_of):
    feeds = feeds_of(
        location_batches=[batch(1, point("", speed=-2), point(speed=-3), point())]
    )
    assert values(
        monitoring.count_rejections_per_day(POINTS_JOB, POINTS_JOB.rejections(feeds))
    ) == [
        ("location_silver", date(2026, 2, 4), "null_timestamp", 1, 1),
        ("location_silver", date(2026, 2, 4), "speed_range", 2, 1),
    ]


def test_quarantine_summary_matches_failure_cases(spark, data_dir):
    query = """
        SELECT 'location_silver' AS table_name, received_at::DATE AS arrival_date, reason,
            count(*) AS records, count(DISTINCT request_id) AS raw_rows
        FROM location_failure_cases JOIN location_batches USING (request_id) GROUP BY ALL"""
    summary_df = monitoring.quarantine_summary(spark, data_dir).filter(
        "table_name = 'location_silver'"
    )
    assert_same_rows(
        summary_df, run_sql(compose_sql(query, ["location_failure_cases"]), data_dir)
    )
