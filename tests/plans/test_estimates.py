"""Compare approximate reports with exact counts and ranks."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from daytrail.expected import compose_sql
from daytrail.plans.health.readings import health_metric_quantiles
from daytrail.plans.health.silver import HEALTH_METRICS
from daytrail.plans.location.movement import gps_accuracy_quantiles
from daytrail.plans.music.listening import approx_artist_reach
from daytrail.plans.usage.activity import estimate_active_users, approx_active_users
from tests.builders import play, make_play_fetch, values
from tests.comparison import run_sql


def query_exact_rows(query, data_dir, dependencies=()):
    return sorted(
        tuple(row.values())
        for row in run_sql(compose_sql(query, dependencies), data_dir).to_pylist()
    )


def assert_counts_are_close(estimated_rows, exact_rows, key_length):
    """Assert that at least 99% of estimates are within max(5%, 2) of the exact count, and all within max(15%, 4)."""
    assert [row[:key_length] for row in estimated_rows] == [
        row[:key_length] for row in exact_rows
    ]
    for column in range(key_length, len(exact_rows[0])):
        pairs = [
            (estimate[column], exact[column])
            for estimate, exact in zip(estimated_rows, exact_rows, strict=True)
        ]
        assert sum(
            abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
        ) >= 0.99 * len(pairs)
        assert all(
            estimate >= 1 and abs(estimate - exact) <= max(0.15 * exact, 4)
            for estimate, exact in pairs
        )


def assert_quantiles_are_close(estimates, quantiles, sorted_values):
    """Assert that each estimate occurs in the group and has a rank error of at most 1%."""
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert estimate in sorted_values
        assert bisect_left(sorted_values, estimate) <= (quantile + 0.01) * len(
            sorted_values
        )
        assert bisect_right(sorted_values, estimate) >= (quantile - 0.01) * len(
            sorted_values
        )


def test_artist_reach(spark, large_data_dir):
    query = """
        SELECT artist.id, count(DISTINCT user_id), count(DISTINCT (user_id, item.played_at, item.track.id))
        FROM play_fetches, unnest(played_items) AS items(item), unnest(item.track.artists) AS artists(artist)
        WHERE item.played_at IS NOT NULL AND item.track.id IS NOT NULL AND artist.id <> ''
        GROUP BY ALL"""
    estimated_rows = values(approx_artist_reach(spark, large_data_dir))
    assert_counts_are_close(
        estimated_rows, query_exact_rows(query, large_data_dir), key_length=1
    )


def test_artist_reach_ignores_duplicates_and_missing_keys(spark, feeds_of):
    items = [
        play("unreadable", artists=("a", "a", "")),
        play(None),
        play("later", None),
        None,
    ]
    fetches = [
        make_play_fetch(n, "2026-02-03", *items, user_id=n % 2) for n in range(4)
    ]
    assert values(
        approx_artist_reach(spark, feeds_of(play_fetches=fetches).directory)
    ) == [("a", 2, 2)]


def test_active_users(spark, data_dir):
    query = """
        WITH uses AS (
            SELECT DISTINCT value_string AS app, DATE '2001-01-01' + floor(start_s / 86400)::INT AS day, user_id
            FROM usage_sessions WHERE stream_name = '/app/usage' AND start_s BETWEEN 0 AND 4e9
        )
        SELECT app, today.day, count(DISTINCT today.user_id), count(DISTINCT week.user_id)
        FROM uses AS today JOIN uses AS week USING (app)
        WHERE week.day BETWEEN today.day - 6 AND today.day
        GROUP BY ALL"""
    assert_counts_are_close(
        values(approx_active_users(spark, data_dir)),
        query_exact_rows(query, data_dir),
        key_length=2,
    )


def test_active_users_at_high_cardinality(spark):
    day = F.col("id") % 9
    sessions_df = spark.range(900_000).select(
        (F.floor(F.col("id") / 9) + day * 50_000).alias("user_id"),
        (day * 86_400.0).alias("start_s"),
        F.lit("/app/usage").alias("stream_name"),
        F.lit("app").alias("value_string"),
    )
    estimated_rows = values(estimate_active_users(sessions_df))
    exact_rows = [
        (*row[:2], 100_000, 100_000 + 50_000 * min(day_index, 6))
        for day_index, row in enumerate(estimated_rows)
    ]
    assert len(estimated_rows) == 9
    assert_counts_are_close(estimated_rows, exact_rows, key_length=2)


def test_gps_accuracy_quantiles(spark, data_dir):
    query = """
        SELECT date, coalesce(nullif(motion, ''), 'unknown'), list(horizontal_accuracy ORDER BY horizontal_accuracy)
        FROM location_silver WHERE horizontal_accuracy >= 0 GROUP BY ALL"""
    groups = query_exact_rows(query, data_dir, ["location_silver"])
    for row, (*key, sorted_values) in zip(
        values(gps_accuracy_quantiles(spark, data_dir)), groups, strict=True
    ):
        assert row[:4] == (*key, len(sorted_values), sorted_values[-1])
        assert_quantiles_are_close(row[4:], (0.5, 0.9, 0.99), sorted_values)


def test_health_metric_quantiles(spark, data_dir):
    query = f"""
        SELECT user_id, metric, list(value ORDER BY value)
        FROM health_silver UNPIVOT (value FOR metric IN {HEALTH_METRICS}) GROUP BY ALL"""
    groups = query_exact_rows(query, data_dir, ["health_silver"])
    for row, (*key, sorted_values) in zip(
        values(health_metric_quantiles(spark, data_dir)), groups, strict=True
    ):
        assert row[:5] == (
            *key,
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        assert_quantiles_are_close(row[5:], (0.05, 0.5, 0.95), sorted_values)
