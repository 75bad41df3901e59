from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from daytrail.days import DayRange
from daytrail.functions.json_values import parse_json_object
from daytrail.session import (
    cached,
    materialize,
    configure_session,
    run_concurrently,
    new_scratch_path,
    get_shared_dir,
)
from tests.builders import at, get_executed_plan, create_df, values


def test_scratch_paths_and_checkpoints_use_shared_dir(spark):
    assert materialize(spark.range(5)).count() == 5
    shared_dir = get_shared_dir(spark)
    assert shared_dir.removeprefix("file:") in spark.sparkContext.getCheckpointDir()
    assert new_scratch_path(spark, "job").startswith(shared_dir)
    assert new_scratch_path(spark, "job") != new_scratch_path(spark, "job")


def test_configure_session_preserves_caller_tuning(spark):
    caller_session = spark.newSession()
    original_conf = caller_session.conf.getAll
    changed_keys = {
        key
        for key, value in configure_session(caller_session).conf.getAll.items()
        if original_conf.get(key) != value
    }
    configure_session(spark)
    assert changed_keys <= {
        "spark.sql.session.timeZone",
        "spark.sql.variant.allowDuplicateKeys",
    }


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            [spark.range(3).count, lambda: 1 / 0, spark.range(3).count],
            at_once=1,
        )


def test_dataframe_cached_in_worker_thread_is_read_from_cache(spark):
    def parse_and_cache():
        raw_df = spark.range(3).selectExpr(
            """concat('{"a": 0, "a": ', id, '}') as body"""
        )
        with cached(
            raw_df.select(
                parse_json_object(F.col("body"), "struct<a: int>")["a"].alias("a")
            )
        ) as parsed_df:
            return values(parsed_df), get_executed_plan(parsed_df.filter("a > 0"))

    with cached(spark.range(1)):
        ((rows, plan),) = run_concurrently(spark, [parse_and_cache])
    assert rows == [(0,), (1,), (2,)]
    assert "InMemoryRelation" in plan


def test_day_range_includes_full_start_and_end_days(spark):
    timestamps = [
        "2026-02-01 23:59:59.999999",
        "2026-02-02",
        "2026-02-03 23:59:59.999999",
        "2026-02-04",
    ]
    day_range = DayRange(date(2026, 2, 1), date(2026, 2, 2)).shifted(1)
    df = create_df(
        spark, [(at(timestamp),) for timestamp in timestamps], "time timestamp"
    )
    assert values(df.filter(day_range.covers(F.col("time")))) == [
        (at(timestamps[1]),),
        (at(timestamps[2]),),
    ]
    assert DayRange.before(date(2026, 3, 2), 30) == DayRange(
        date(2026, 1, 31), date(2026, 3, 1)
    )
    with pytest.raises(ValueError, match="ends before"):
        DayRange(date(2026, 2, 2), date(2026, 2, 1))
