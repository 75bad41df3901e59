"""Compare the bucketed operators with a sequential scan of each key's sorted rows."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from daytrail.operators.intervals import range_join, merge_overlaps
from daytrail.operators.sequences import (
    with_next,
    with_previous,
    with_run_start,
    with_session_start,
)
from tests.builders import at, create_df, values

GAP = timedelta(seconds=60)
SCHEMA = "key int, time timestamp, value int"


@pytest.fixture(scope="module")
def tracks() -> list[list[tuple]]:
    """Build time series starting before 1970, with steps around the gap threshold. Key 2 is one run spanning many buckets."""
    rng = random.Random(2)
    result = []
    for key, step_seconds in enumerate(
        [[1, 59.5, 60, 60.000001, 61, 900], [0.25, 30, 60, 240], [60, 45]]
    ):
        time, rows = at("1969-12-31 23:00"), []
        for _ in range(300):
            time += timedelta(seconds=rng.choice(step_seconds))
            rows.append((key, time, 0 if key == 2 else rng.choice([0, 0, 0, 0, 9])))
        result.append(rows)
    return result


def create_shuffled_df(spark, tracks):
    rows = [row for track in tracks for row in track]
    return create_df(spark, random.Random(3).sample(rows, len(rows)), SCHEMA)


def expected_run_starts(tracks, starts_new_run) -> list[tuple]:
    expected = []
    for track in tracks:
        start = track[0][1]
        for previous_row, row in pairwise([track[0], *track]):
            if row[1] - previous_row[1] > GAP or starts_new_run(previous_row, row):
                start = row[1]
            expected.append((row[0], row[1], start))
    return expected


def test_previous_and_next_rows_are_found_across_buckets(spark, tracks):
    expected_pairs = [
        (a[0], a[1], b[1])
        for track in tracks
        for a, b in pairwise(track)
        if b[1] - a[1] <= GAP
    ]
    df = create_shuffled_df(spark, tracks)
    lag_df = with_previous(df, ["key"], "time", ["value"], GAP.seconds)
    lead_df = with_next(df, ["key"], "time", [], GAP.seconds)
    assert (
        values(lag_df.filter("previous is not null"), "key", "previous.time", "time")
        == expected_pairs
    )
    assert (
        values(lead_df.filter("next is not null"), "key", "time", "next.time")
        == expected_pairs
    )
    assert lag_df.count() == lead_df.count() == df.count()


def test_run_start_propagates_through_runs_of_any_length(spark, tracks):
    is_value_jump = F.abs(F.col("value") - F.col("previous.value")) > 5
    runs_df = with_run_start(
        create_shuffled_df(spark, tracks),
        ["key"],
        "time",
        GAP.seconds,
        ["value"],
        is_value_jump,
    )
    assert values(runs_df, "key", "time", "run_start") == expected_run_starts(
        tracks, lambda a, b: abs(a[2] - b[2]) > 5
    )


def test_rows_with_equal_timestamps_share_a_session(spark, tracks):
    tracks_with_ties = [sorted(track + track[::7]) for track in tracks]
    sessions_df = with_session_start(
        create_shuffled_df(spark, tracks_with_ties), ["key"], "time", GAP.seconds
    )
    assert values(sessions_df, "key", "time", "session_start") == expected_run_starts(
        tracks_with_ties, lambda a, b: False
    )


def test_range_join_matches_points_to_containing_intervals(spark):
    rng = random.Random(4)
    base_time = at("2026-02-01")
    points = [
        (rng.randrange(3), base_time + timedelta(minutes=10 * rng.randrange(900)))
        for _ in range(400)
    ]
    starts = [
        (rng.randrange(4), base_time + timedelta(minutes=10 * rng.randrange(900)))
        for _ in range(80)
    ]
    durations = [-30, 0, 10, 60, 200, 32 * 60, 32 * 60 + 10, 90 * 24 * 60]
    intervals = [
        (key, start, start + timedelta(minutes=rng.choice(durations)))
        for key, start in starts
    ]
    intervals.append((0, at("0001-01-02"), at("9999-12-30")))

    joined_df = range_join(
        create_df(spark, points, "key int, time timestamp"),
        create_df(spark, intervals, "key int, start timestamp, end timestamp"),
        ["key"],
        "time",
        "start",
        "end",
    )
    expected = [
        (k, t, start, end)
        for k, t in points
        for key, start, end in intervals
        if k == key and start <= t < end
    ]
    assert values(joined_df, "key", "time", "start", "end") == sorted(expected)


def test_overlapping_and_adjacent_intervals_merge_across_slices(spark):
    rng = random.Random(5)
    starts = [(rng.randrange(2), float(rng.randrange(3000))) for _ in range(400)]
    intervals = [
        (key, start, start + rng.choice([0.5, 1, 2, 5, 5, 90])) for key, start in starts
    ]

    expected = []
    for key, start, end in sorted(intervals):
        if expected and expected[-1][0] == key and start <= expected[-1][2]:
            _, merged_start, merged_end, total_length = expected.pop()
            expected.append(
                (key, merged_start, max(merged_end, end), total_length + end - start)
            )
        else:
            expected.append((key, start, end, end - start))

    intervals_df = create_df(spark, intervals, "key int, start double, end double")
    assert (
        values(merge_overlaps(intervals_df, ["key"], "start", "end", slice_width=20))
        == expected
    )
