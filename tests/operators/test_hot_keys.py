"""Data skew tests: a hot key must not change results or send all of its rows to a single task."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from daytrail.operators.columns import compute_once
from daytrail.operators.lookup import lookup
from daytrail.operators.ranking import keep_latest, top_n_per_key
from daytrail.plans.location.silver import POINTS_JOB
from daytrail.sources.feeds import Feeds
from tests.builders import get_executed_plan, create_df, values


def create_skewed_df(spark):
    key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 500)
    return spark.range(60_000, numPartitions=12).select(
        "id", key.alias("key"), F.md5(F.col("id").cast("string"))
    )


def test_ranking_applies_partial_window_group_limit_before_shuffle(spark):
    skewed_df = create_skewed_df(spark)
    for result_df in (
        keep_latest(skewed_df, ["key"], ["id"]),
        top_n_per_key(skewed_df, ["key"], ["id"], 10),
    ):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
            get_executed_plan(result_df),
        )


def test_lookup_on_large_aggregated_table_uses_skew_join(spark, settings):
    settings(
        {
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    lookup_df = (
        spark.range(1000)
        .groupBy((F.col("id") % 500).alias("key"))
        .agg(F.max("id").alias("found"))
    )
    enriched_df = lookup(create_skewed_df(spark), lookup_df, ["key"])
    assert "skew=true" in get_executed_plan(enriched_df)
    assert enriched_df.filter("found = key + 500").count() == 60_000


def test_lookup_feed_is_broadcast_only_below_file_size_threshold(
    spark, small_data_dir, settings, monkeypatch
):
    settings({"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"})
    broadcast_join_df = POINTS_JOB.compute(Feeds(spark, small_data_dir))
    monkeypatch.setattr("daytrail.sources.feeds.BROADCAST_LOOKUP_BYTES", 100)
    shuffle_join_df = POINTS_JOB.compute(Feeds(spark, small_data_dir))
    assert "Broadcast" in get_executed_plan(broadcast_join_df)
    assert "Broadcast" not in get_executed_plan(shuffle_join_df)
    assert values(broadcast_join_df) == values(shuffle_join_df)


def test_skewed_partition_is_written_by_multiple_tasks(spark, lake, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "400k"})
    table = lake.table("silver/skewed")
    table.overwrite(
        create_skewed_df(spark)
        .toDF("id", "key", "text")
        .withColumn("day", F.col("key") % 5),
        ["day"],
    )
    assert table.snapshot().files().filter("day = 0").count() >= 3
    assert table.read().count() == 60_000


def test_lookup_does_not_match_null_join_keys(spark):
    df = create_df(spark, [(1, None), (1, "x")], "a int, b string")
    lookup_df = create_df(
        spark, [(1, None, "wrong"), (1, "x", "right")], "a int, b string, found string"
    )
    assert values(lookup(df, lookup_df, ["a", "b"])) == [
        (1, None, None),
        (1, "x", "right"),
    ]


def test_compute_once_prevents_inlining_into_filters(spark):
    df = compute_once(
        spark.range(100), ["id"], digest=F.sha1(F.col("id").cast("string"))
    )
    assert (
        get_executed_plan(df.filter("digest > '4' and digest < 'c'")).count("sha1(")
        == 1
    )
